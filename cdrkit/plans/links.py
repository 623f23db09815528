"""Link analysis of call statements: who talks to whom, where subscribers go, how busy they are.

All jobs read ``call_records``. Group keys that can be very hot (one subscriber
holds a large share of all rows) are handled by partial aggregation, bucketed
top-k and hour-level sub-partitions rather than by sorting a whole subscriber in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.functions.carriers import carrier_code
from cdrkit.functions.parsing import duration_or_null, is_padded_time, padded_date, padded_timestamp
from cdrkit.operators.calls import without_data_sessions
from cdrkit.operators.graph import connected_components
from cdrkit.operators.topk import top_k_per_group
from cdrkit.schema import OUTGOING
from cdrkit.plans.records import normalized_number
from cdrkit.session import scratch_path
from cdrkit.sinks.files import stored_table
from cdrkit.sources.tables import read_table


def _present(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def top_contacts_per_subscriber(calls: DataFrame, k: int = 5) -> DataFrame:
    """Each subscriber's k most frequent contacts (ties: smaller number first)."""
    pairs = (calls.filter(F.col("user_number").isNotNull() & _present("other_number"))
             .groupBy("user_number", "other_number").agg(F.count(F.lit(1)).alias("calls")))
    ranked = top_k_per_group(pairs, ["user_number"], "other_number",
                             [F.col("calls").desc(), F.col("other_number")], k)
    return ranked.select("user_number", "rank", "other_number", "calls")


def located_calls(calls: DataFrame) -> DataFrame:
    """Rows with a subscriber, a padded valid date and time, and a non-empty cell."""
    ok = (F.col("user_number").isNotNull() & padded_date("call_date").isNotNull()
          & is_padded_time("call_time") & _present("lai") & _present("ci"))
    return calls.filter(ok).select(
        "user_number", padded_date("call_date").alias("call_day"), "call_time",
        F.concat_ws("-", "lai", "ci").alias("cell"), "lai", "ci", "call_date")


def cell_trajectory(calls: DataFrame) -> DataFrame:
    """Per subscriber and day: cells in time order, consecutive repeats merged.

    Runs are merged inside each hour (a window over one subscriber-hour), then
    the hour segments are joined, dropping a segment's first cell when it
    repeats the previous segment's last one.
    """
    rows = (located_calls(calls).groupBy("user_number", "call_day", "call_time", "cell")
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_hour", F.substring("call_time", 1, 2)))
    w = Window.partitionBy("user_number", "call_day", "_hour").orderBy("call_time", "cell")
    runs = rows.withColumn("_prev", F.lag("cell").over(w))
    starts = F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col("cell")),
                    F.struct("call_time", "cell"))
    segments = (runs.groupBy("user_number", "call_day", "_hour")
                .agg(F.array_sort(F.collect_list(starts)).alias("_s"), F.sum("_n").alias("_n")))
    per_day = (segments.groupBy("user_number", "call_day")
               .agg(F.array_sort(F.collect_list(F.struct("_hour", F.col("_s").alias("s")))).alias("_hours"),
                    F.sum("_n").alias("calls")))

    def stitch(acc, seg):
        cells = F.transform(seg["s"], lambda x: x["cell"])
        repeat = (F.size(acc) > 0) & (F.element_at(acc, -1) == F.element_at(cells, 1))
        return F.when(repeat, F.concat(acc, F.slice(cells, 2, F.size(cells)))).otherwise(F.concat(acc, cells))

    path = F.aggregate("_hours", F.array().cast("array<string>"), stitch)
    return per_day.select("user_number", "call_day", path.alias("path"),
                          F.size(path).cast("int").alias("stops"), F.col("calls").cast("bigint"))


def cell_dwell_time(calls: DataFrame) -> DataFrame:
    """Per subscriber, day and cell: calls there and seconds until the subscriber's next call.

    Rows are those of :func:`cell_trajectory`, ordered by call time (ties by
    cell). Each call's gap to the next call of the same subscriber-day is
    credited to the call's cell (the day's last call gets 0), an estimate of the
    time spent near that tower. Gaps are computed inside hour sub-partitions;
    each hour's last call takes the next non-empty hour's first call time from a
    per-day table of at most 24 rows, so no task sorts a whole subscriber-day.
    """
    rows = located_calls(calls).select(
        "user_number", "call_day", "cell", F.substring("call_time", 1, 2).alias("_hour"),
        F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         padded_timestamp(F.col("call_day").cast("string"), "call_time")).alias("_t"))
    within = Window.partitionBy("user_number", "call_day", "_hour").orderBy("_t", "cell")
    hours = rows.groupBy("user_number", "call_day", "_hour").agg(F.min("_t").alias("_first"))
    next_hour = (hours.withColumn("_next", F.lead("_first").over(
        Window.partitionBy("user_number", "call_day").orderBy("_hour"))).drop("_first"))
    gaps = (rows.withColumn("_lead", F.lead("_t").over(within))
            .join(next_hour, ["user_number", "call_day", "_hour"])
            .withColumn("_gap", F.coalesce("_lead", "_next", "_t") - F.col("_t")))
    return (gaps.groupBy("user_number", "call_day", "cell")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("_gap").cast("bigint").alias("dwell_seconds")))


def daily_number_activity(calls: DataFrame) -> DataFrame:
    """Per subscriber and day: calls, outgoing calls, talk seconds, distinct contacts, first/last call."""
    day = padded_date("call_date")
    rows = calls.filter(F.col("user_number").isNotNull() & day.isNotNull())
    ts = F.when(is_padded_time("call_time"), padded_timestamp("call_date", "call_time"))
    return (rows.groupBy("user_number", day.alias("call_day"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(F.col("event_type_one") == OUTGOING, 1)).alias("outgoing"),
                 F.coalesce(F.sum(duration_or_null("call_duration")), F.lit(0)).cast("bigint").alias("total_seconds"),
                 F.count_distinct(F.when(_present("other_number"), F.col("other_number"))).alias("contacts"),
                 F.min(ts).alias("first_call"), F.max(ts).alias("last_call")))


def contact_components(calls: DataFrame) -> DataFrame:
    """Connected groups of the who-called-whom graph over 11-digit numbers."""
    eleven = lambda c: F.coalesce(F.col(c).rlike(r"^[0-9]{11}\z"), F.lit(False))
    vertices = (calls.select(F.explode(F.array(F.when(eleven("user_number"), F.col("user_number")),
                                                F.when(eleven("other_number"), F.col("other_number"))))
                             .alias("vertex"))
                .filter(F.col("vertex").isNotNull()).distinct())
    edges = (calls.filter(eleven("user_number") & eleven("other_number")
                          & (F.col("user_number") != F.col("other_number")))
             .select(F.col("user_number").alias("u"), F.col("other_number").alias("v")))
    labels = stored_table(connected_components(vertices, edges), scratch_path(calls.sparkSession, "labels"))
    # stored, so that the join below can split the rows of one giant component
    sizes = stored_table(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")),
                         scratch_path(calls.sparkSession, "component-sizes"))
    return labels.join(sizes, "component").select(F.col("vertex").alias("number"), "component", "size")


def approx_distinct_numbers_per_cell(calls: DataFrame, log2_registers: int = 14) -> DataFrame:
    """HLL estimate of distinct subscribers per (lai, ci), within about 1 %.

    Sketches start sparse, so a cell with few subscribers costs few bytes.
    """
    return (calls.filter(_present("lai") & _present("ci"))
            .groupBy("lai", "ci").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_number", log2_registers)).alias("subscribers")))


QUANTILES = [0.5, 0.9, 0.99]


def approx_duration_quantiles(calls: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per subscriber carrier (values present in the data)."""
    rows = (without_data_sessions(calls)
            .select(carrier_code("user_number").alias("operator"),
                    duration_or_null("call_duration").alias("d"))
            .filter(F.col("d").isNotNull()))
    per_op = rows.groupBy("operator").agg(F.percentile_approx("d", list(quantiles), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_op.select("operator", F.posexplode("_v").alias("_i", "value")).select(
        "operator", F.element_at(qs, F.col("_i") + 1).alias("q"), F.col("value").cast("bigint"))


def heavy_hitter_numbers(calls: DataFrame, k: int = 20, tracked: int = 10000) -> DataFrame:
    """Most-called other numbers, from one pass with a frequent-items sketch."""
    top = (calls.filter(_present("other_number"))
           .agg(F.expr(f"approx_top_k(other_number, {k}, {tracked})").alias("_t")))
    return top.select(F.explode("_t").alias("_e")).select(
        F.col("_e.item").alias("other_number"), F.col("_e.count").cast("bigint").alias("calls"))


def _subscriber() -> F.Column:
    """The subscriber's canonical mobile number, or the text as it is where it has none."""
    return F.coalesce(normalized_number(F.col("user_number")), F.col("user_number"))


def handset_sharing(calls: DataFrame, min_subscribers: int = 2) -> DataFrame:
    """Handsets (IMEI) used by several subscribers: distinct numbers and calls per IMEI.

    Spellings of one mobile number, with or without its country code, count once.

    Distinct (imei, number) pairs are counted first, so a busy handset costs one
    row per number in the final shuffle.
    """
    used = calls.filter(_present("imei") & F.col("user_number").isNotNull()).withColumn("user_number", _subscriber())
    pairs = used.groupBy("imei", "user_number").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("imei").agg(F.count(F.lit(1)).alias("subscribers"),
                                      F.sum("_n").cast("bigint").alias("calls"))
            .filter(F.col("subscribers") >= min_subscribers))


def subscriber_identity_changes(calls: DataFrame) -> DataFrame:
    """Per subscriber, each (IMSI, IMEI) pair used, with its first and last call day and calls.

    Several pairs for one number point to a SIM or handset swap.
    """
    day = padded_date("call_date")
    rows = calls.filter(F.col("user_number").isNotNull() & _present("imsi") & _present("imei") & day.isNotNull())
    return (rows.withColumn("user_number", _subscriber()).groupBy("user_number", "imsi", "imei")
            .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("calls")))


# --- jobs over a folder of tables --------------------------------------------------

def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_records")


def top_contacts_per_subscriber_job(spark, folder): return top_contacts_per_subscriber(_calls(spark, folder))
def cell_trajectory_job(spark, folder): return cell_trajectory(_calls(spark, folder))
def daily_number_activity_job(spark, folder): return daily_number_activity(_calls(spark, folder))
def contact_components_job(spark, folder): return contact_components(_calls(spark, folder))
def approx_distinct_numbers_per_cell_job(spark, folder): return approx_distinct_numbers_per_cell(_calls(spark, folder))
def approx_duration_quantiles_job(spark, folder): return approx_duration_quantiles(_calls(spark, folder))
def heavy_hitter_numbers_job(spark, folder): return heavy_hitter_numbers(_calls(spark, folder))
def handset_sharing_job(spark, folder): return handset_sharing(_calls(spark, folder))
def subscriber_identity_changes_job(spark, folder): return subscriber_identity_changes(_calls(spark, folder))
def cell_dwell_time_job(spark, folder): return cell_dwell_time(_calls(spark, folder))


# --- the same results in SQL over views named after the tables -------------------

_LOCATED = """
  SELECT user_number, CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) AS call_day, call_time,
         lai || '-' || ci AS cell
  FROM call_records
  WHERE user_number IS NOT NULL AND regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(call_date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND lai <> '' AND ci <> ''"""

TOP_CONTACTS_PER_SUBSCRIBER_SQL = """
WITH p AS (SELECT user_number, other_number, count(*) AS calls FROM call_records
           WHERE user_number IS NOT NULL AND other_number <> '' GROUP BY user_number, other_number)
SELECT user_number, CAST(rank AS INTEGER) AS rank, other_number, calls FROM (
  SELECT *, row_number() OVER (PARTITION BY user_number ORDER BY calls DESC, other_number) AS rank FROM p)
WHERE rank <= 5
"""

CELL_TRAJECTORY_SQL = f"""
WITH r AS ({_LOCATED}),
o AS (SELECT *, lag(cell) OVER (PARTITION BY user_number, call_day ORDER BY call_time, cell) AS prev FROM r)
SELECT user_number, call_day,
       list(cell ORDER BY call_time, cell) FILTER (WHERE prev IS NULL OR prev <> cell) AS path,
       CAST(count(*) FILTER (WHERE prev IS NULL OR prev <> cell) AS INTEGER) AS stops,
       count(*) AS calls
FROM o GROUP BY user_number, call_day
"""

DAILY_NUMBER_ACTIVITY_SQL = """
WITH r AS (SELECT *, CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) AS call_day,
                  CASE WHEN regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                       THEN try_strptime(call_date || ' ' || call_time, '%Y-%m-%d %H:%M:%S') END AS ts
           FROM call_records
           WHERE user_number IS NOT NULL AND regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(call_date, '%Y-%m-%d') IS NOT NULL)
SELECT user_number, call_day, count(*) AS calls,
       count(*) FILTER (WHERE event_type_one = '主叫') AS outgoing,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(call_duration, '[0-9]{1,18}')
                              THEN CAST(call_duration AS BIGINT) END), 0) AS BIGINT) AS total_seconds,
       count(DISTINCT CASE WHEN other_number <> '' THEN other_number END) AS contacts,
       min(ts) AS first_call, max(ts) AS last_call
FROM r GROUP BY user_number, call_day
"""

CONTACT_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (SELECT user_number AS a, other_number AS b FROM call_records
      WHERE regexp_full_match(user_number, '[0-9]{11}') AND regexp_full_match(other_number, '[0-9]{11}')
        AND user_number <> other_number),
s AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
v AS (SELECT user_number AS n FROM call_records WHERE regexp_full_match(user_number, '[0-9]{11}')
      UNION SELECT other_number FROM call_records WHERE regexp_full_match(other_number, '[0-9]{11}')),
reach(n, r) AS (SELECT n, n FROM v UNION SELECT reach.n, s.b FROM reach JOIN s ON s.a = reach.r),
c AS (SELECT n, min(r) AS component FROM reach GROUP BY n)
SELECT n AS number, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""

_SUBSCRIBER = """coalesce(regexp_extract(regexp_replace(user_number, '[ -]', '', 'g'),
    '^(\\+86|0086)?(1[0-9]{10})$', 2), '')"""
_SUBSCRIBER = f"(CASE WHEN {_SUBSCRIBER} = '' THEN user_number ELSE {_SUBSCRIBER} END)"

HANDSET_SHARING_SQL = f"""
SELECT imei, count(DISTINCT {_SUBSCRIBER}) AS subscribers, count(*) AS calls
FROM call_records WHERE imei <> '' AND user_number IS NOT NULL
GROUP BY imei HAVING count(DISTINCT {_SUBSCRIBER}) >= 2
"""

SUBSCRIBER_IDENTITY_CHANGES_SQL = f"""
WITH r AS (SELECT {_SUBSCRIBER} AS user_number, imsi, imei, CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) AS d
           FROM call_records
           WHERE user_number IS NOT NULL AND imsi <> '' AND imei <> ''
             AND regexp_full_match(call_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT user_number, imsi, imei, min(d) AS first_day, max(d) AS last_day, count(*) AS calls
FROM r WHERE d IS NOT NULL GROUP BY user_number, imsi, imei
"""

CELL_DWELL_TIME_SQL = f"""
WITH r AS ({_LOCATED}),
t AS (SELECT *, epoch(strptime(CAST(call_day AS VARCHAR) || ' ' || call_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM r),
g AS (SELECT *, coalesce(lead(ts) OVER (PARTITION BY user_number, call_day ORDER BY ts, cell), ts) - ts AS gap FROM t)
SELECT user_number, call_day, cell, count(*) AS calls, CAST(sum(gap) AS BIGINT) AS dwell_seconds
FROM g GROUP BY user_number, call_day, cell
"""
