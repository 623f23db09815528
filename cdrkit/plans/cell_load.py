"""How busy network cells are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.functions.parsing import code_or_null, is_digits, timestamp_by_formats
from cdrkit.plans.call_graph import READ_TIMES_SQL, call_time_text, plain_number
from cdrkit.sources.tables import read_table

DAY = 86400


def cell_uses(calls: DataFrame) -> DataFrame:
    """(lai, ci, phone, day, since, until): when a phone used a cell, in seconds of the day, cut at midnight.

    Rows without a readable time, number, cell or a length above 0 are left out.
    """
    seconds = F.when(is_digits("call_duration", 1, 9), F.col("call_duration").try_cast("long"))
    start = F.unix_seconds(timestamp_by_formats(call_time_text())["time"].cast("timestamp"))
    rows = calls.select(code_or_null("lai").alias("lai"), code_or_null("ci").alias("ci"), plain_number("user_number").alias("phone"),
                        start.alias("start"), (start + seconds).alias("end"))
    rows = rows.filter("lai IS NOT NULL AND ci IS NOT NULL AND phone != '' AND end > start")
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY)))
    return rows.withColumn("_day", day).select(
        "lai", "ci", "phone", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        F.greatest(F.col("start") - F.col("_day") * DAY, F.lit(0)).alias("since"),
        F.least(F.col("end") - F.col("_day") * DAY, F.lit(DAY)).alias("until"))


def cell_peak_load(calls: DataFrame) -> DataFrame:
    """(lai, ci, day, peak, peak_from, busy_seconds) for every cell and day with a call.

    ``peak`` is the greatest number of different phones that used the cell at one moment, first
    reached at ``peak_from``; ``busy_seconds`` counts the seconds with at least one phone. A phone with
    overlapping calls counts once.

    Calls are summed up per second of the day before they are put in order, so no group that is sorted has
    more rows than a day has seconds, however busy its cell or phone.
    """
    phone, cell = ["lai", "ci", "day", "phone"], ["lai", "ci", "day"]
    uses = cell_uses(calls).groupBy(*phone, "since").agg(F.max("until").alias("until"))
    earlier = F.max("until").over(Window.partitionBy(*phone).orderBy("since").rowsBetween(Window.unboundedPreceding, -1))
    # what an earlier call of the phone already covers is cut off
    uses = uses.withColumn("since", F.greatest("since", F.coalesce(earlier, F.lit(0)))).filter("until > since")
    steps = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))))
    moments = uses.select(*cell, steps.alias("step")).groupBy(*cell, "step.at").agg(F.sum("step.change").alias("change"))
    order = Window.partitionBy(*cell).orderBy("at")
    levels = moments.select(*cell, "at", F.sum("change").over(order).alias("phones"), F.lead("at").over(order).alias("next"))
    best = levels.groupBy(*cell).agg(F.max(F.struct("phones", (-F.col("at")).alias("first"))).alias("top"),
                                     F.sum(F.when(F.col("phones") > 0, F.col("next") - F.col("at"))).alias("busy_seconds"))
    midnight = F.col("day").cast("timestamp_ntz")
    return best.select(*cell, F.col("top.phones").alias("peak"),
                       F.timestamp_add("SECOND", (-F.col("top.first")).cast("int"), midnight).alias("peak_from"), "busy_seconds")


# --- jobs over a folder of tables --------------------------------------------------

def cell_peak_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return cell_peak_load(read_table(spark, folder, "call_records"))


# --- the same results in SQL over views named after the tables -------------------

CELL_PEAK_LOAD_SQL = READ_TIMES_SQL + """,
uses AS (SELECT DISTINCT TRY_CAST(lai AS BIGINT) AS lai, TRY_CAST(ci AS BIGINT) AS ci, moment AS since,
                regexp_replace(replace(replace(user_number, ' ', ''), '-', ''), '^(\\+86|0086)', '') AS phone,
                moment + to_seconds(CAST(call_duration AS BIGINT)) AS until
         FROM call_records JOIN times ON text = call_date || ' ' || call_time
         WHERE regexp_full_match(lai, '[0-9]{1,18}') AND regexp_full_match(ci, '[0-9]{1,18}')
           AND regexp_full_match(call_duration, '[0-9]{1,9}') AND CAST(call_duration AS BIGINT) > 0),
days AS (SELECT lai, ci, phone, CAST(d AS DATE) AS day, greatest(since, d) AS since, least(until, d + INTERVAL 1 DAY) AS until
         FROM (SELECT *, unnest(generate_series(date_trunc('day', since), until - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS d
               FROM uses WHERE phone <> '')),
-- the number of phones only rises where a use starts
loads AS (SELECT a.lai, a.ci, a.day, a.since, count(DISTINCT b.phone) AS phones
          FROM (SELECT DISTINCT lai, ci, day, since FROM days) a
          JOIN days b ON a.lai = b.lai AND a.ci = b.ci AND a.day = b.day AND b.since <= a.since AND b.until > a.since GROUP BY ALL),
gaps AS (SELECT lai, ci, day, until, greatest(since, coalesce(max(until) OVER (PARTITION BY lai, ci, day ORDER BY since, until
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), since)) AS since FROM days),
busy AS (SELECT lai, ci, day, CAST(sum(greatest(epoch(until) - epoch(since), 0)) AS BIGINT) AS busy_seconds FROM gaps GROUP BY ALL)
SELECT lai, ci, day, max(phones) AS peak, arg_max(since, (phones, -epoch(since))) AS peak_from, any_value(busy_seconds) AS busy_seconds
FROM loads JOIN busy USING (lai, ci, day) GROUP BY lai, ci, day
"""
