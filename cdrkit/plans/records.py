"""Cleaning, classification and per-number statistics over raw call records.

``call_records`` holds one row per workbook data row, every field as text. These
jobs read it as it is, accept only the exact text shapes they document, and keep
repeated rows unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.functions.carriers import carrier_code, carrier_sql_case, legacy_carrier_code
from cdrkit.functions.ids import row_fingerprint
from cdrkit.functions.keys import natural_key, record_salt, salted_key
from cdrkit.functions.parsing import (digits_only, duration_or_null, epoch_millis,
                                      epoch_seconds, padded_date)
from cdrkit.operators.grouping import cogroup_lists, sorted_value_lists
from cdrkit.schema import (BILL_COLUMNS, BILL_FILE_MARK, CALL_COLUMNS, CALL_FILE_MARK,
                           OUTGOING)
from cdrkit.session import scratch_path
from cdrkit.sources.tables import read_table

RECORD_COLUMNS = ["source_file", "sheet", "row_no", "file_time"] + CALL_COLUMNS


def _present(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


# --- classification ----------------------------------------------------------

def number_carriers(calls: DataFrame) -> DataFrame:
    """Every distinct number text among user_number and other_number, with both carrier codes."""
    numbers = (calls.select(F.explode(F.array("user_number", "other_number")).alias("number"))
               .filter(F.col("number").isNotNull()).distinct())
    return numbers.select("number", carrier_code("number").alias("carrier_code"),
                          legacy_carrier_code("number").alias("legacy_code"))


def route_source_files(calls: DataFrame) -> DataFrame:
    """Kind of each workbook (calls, bills or ignored) from its name, its target and row count."""
    files = calls.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    name = F.col("source_file")
    kind = (F.when(name.contains(CALL_FILE_MARK), "calls")
            .when(name.contains(BILL_FILE_MARK), "bills").otherwise("ignored"))
    target = (F.when(name.contains(CALL_FILE_MARK), digits_only(name))
              .when(name.contains(BILL_FILE_MARK), name))
    return files.select("source_file", kind.alias("kind"), target.alias("target"), "rows")


def normalized_number(number: F.Column) -> F.Column:
    """Canonical 11-digit mobile number: '+86'/'0086' prefix, spaces and hyphens removed; else null."""
    stripped = F.regexp_replace(F.regexp_replace(number, "[ -]", ""), r"^(\+86|0086)", "")
    return F.when(stripped.rlike(r"^1[0-9]{10}\z"), stripped)


def number_kind(number: F.Column) -> F.Column:
    """'mobile', 'service' (3 to 6 digits, such as 95533 or 10086), 'landline' (0 + 9 to 11 digits) or 'other'."""
    return (F.when(normalized_number(number).isNotNull(), "mobile")
            .when(number.rlike(r"^[1-9][0-9]{2,5}\z"), "service")
            .when(number.rlike(r"^0[0-9]{9,11}\z"), "landline")
            .otherwise("other"))


def normalized_numbers(calls: DataFrame) -> DataFrame:
    """Every distinct number text with its canonical mobile form, kind and carrier code."""
    numbers = (calls.select(F.explode(F.array("user_number", "other_number")).alias("number"))
               .filter(F.col("number").isNotNull()).distinct())
    canon = normalized_number(F.col("number"))
    return numbers.select("number", canon.alias("normalized"), number_kind(F.col("number")).alias("kind"),
                          carrier_code(canon).alias("carrier_code"))


# --- row selections ------------------------------------------------------------

def exclude_event_type(calls: DataFrame, value: str = OUTGOING, limit: int | None = None) -> DataFrame:
    """Cell and subscriber of calls whose direction is present and differs from ``value``."""
    kept = (calls.filter(F.col("event_type_one").isNotNull() & (F.col("event_type_one") != value))
            .select(F.col("source_file").alias("ticket_id"), "row_no", "lai", "ci", "user_number"))
    if limit is not None:
        kept = kept.orderBy("ticket_id", "row_no", "lai", "ci", "user_number").limit(limit)
    return kept


def drop_blank_rows(calls: DataFrame) -> DataFrame:
    """Drop rows without a first cell, or whose eighteen call fields are all null or empty."""
    all_empty = F.lit(True)
    for c in CALL_COLUMNS:
        all_empty = all_empty & (F.coalesce(F.col(c), F.lit("")) == "")
    return calls.filter(F.col("record_type_one").isNotNull() & ~all_empty).select(*RECORD_COLUMNS)


DEFAULT_RECODING = {"主叫": "outgoing", "被叫": "incoming", "语音": "voice", "短信": "sms",
                    "GPRS": "data"}


def recode_call_values(calls: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Replace whole values equal to a mapping key, in every call column."""
    mapping = DEFAULT_RECODING if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    cols = [F.coalesce(F.try_element_at(lookup, F.col(c)), F.col(c)).alias(c) if mapping
            else F.col(c) for c in CALL_COLUMNS]
    return calls.select("source_file", "row_no", *cols)


def rename_bill_columns(calls: DataFrame) -> DataFrame:
    """Bill statement rows with the bill vocabulary of column names, by position."""
    bills = calls.filter(F.col("source_file").contains(BILL_FILE_MARK))
    return bills.select("source_file", "row_no",
                        *[F.col(c).alias(b) for c, b in zip(CALL_COLUMNS, BILL_COLUMNS)])


def quarantine_late_calls(calls: DataFrame, days: int = 30) -> DataFrame:
    """Rows whose padded call date is more than ``days`` days before their file's arrival day."""
    dated = calls.select("source_file", "row_no", padded_date("call_date").alias("call_day"),
                         F.to_date("file_time").alias("file_day"))
    late = dated.withColumn("days_late", F.datediff("file_day", "call_day").cast("int"))
    return late.filter(F.col("days_late") > days)


def split_late_calls(calls: DataFrame, days: int = 30) -> tuple[DataFrame, DataFrame]:
    """(late rows with all columns, rows to keep loading) -- the two sides of the quarantine."""
    late_flag = F.coalesce(F.datediff(F.to_date("file_time"), padded_date("call_date")) > days,
                           F.lit(False))
    return calls.filter(late_flag), calls.filter(~late_flag)


def write_quarantine(calls: DataFrame, quarantine_path: str, load_path: str, days: int = 30) -> None:
    """Write late rows to the quarantine table and the other rows to the load table."""
    late, keep = split_late_calls(calls, days)
    late.write.mode("append").parquet(quarantine_path)
    keep.write.mode("append").parquet(load_path)


# --- formatting ------------------------------------------------------------------

def call_epoch_seconds(calls: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Epoch seconds and milliseconds (as text, '' when unparsable) of each call's date and time."""
    return calls.select("source_file", "row_no",
                        epoch_seconds("call_date", "call_time", zone).alias("epoch_seconds"),
                        epoch_millis("call_date", "call_time", zone).alias("epoch_millis"))


def format_call_lines(calls: DataFrame, template: str = "%s called %s on %s at %s") -> DataFrame:
    """One sentence per call, from user_number, other_number, call_date and call_time."""
    args = [F.coalesce(F.col(c), F.lit("null")) for c in
            ("user_number", "other_number", "call_date", "call_time")]
    return calls.select("source_file", "row_no", F.format_string(template, *args).alias("line"))


def salted_keys(calls: DataFrame, buckets: int = 999, compact: bool = False) -> DataFrame:
    """A salted row key per record; the salt is a hash of the whole record."""
    salt = record_salt([F.col(c) for c in calls.columns], buckets)
    return calls.select(
        "source_file", "row_no",
        natural_key("user_number", "call_date", "call_time").alias("natural_key"),
        salted_key(salt, "user_number", "call_date", "call_time", compact).alias("salted_key"))


# --- durations and counts ----------------------------------------------------------

def top_longest_calls(calls: DataFrame, n: int = 10) -> DataFrame:
    """The n longest calls by parsed duration (ties: source_file, then row_no)."""
    parsed = (calls.select("source_file", "row_no", "sheet", "user_number",
                           duration_or_null("call_duration").alias("duration"))
              .filter(F.col("duration").isNotNull()))
    order = [F.col("duration").desc(), "source_file", "row_no", "sheet"]
    top = parsed.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "source_file", "row_no", "user_number", "duration")


def average_call_duration(calls: DataFrame) -> DataFrame:
    """Total, count and mean of parsed durations (mean null when there are none)."""
    d = duration_or_null("call_duration")
    agg = calls.agg(F.sum(d).alias("total"), F.count(d).alias("count"))
    return agg.select(F.col("total").cast("bigint").alias("total"), "count",
                      F.when(F.col("count") > 0, F.col("total") / F.col("count")).alias("mean"))


def total_duration_by_number(calls: DataFrame) -> DataFrame:
    """Sum of parsed durations per exact user_number text (0 when none parses)."""
    return (calls.filter(F.col("user_number").isNotNull())
            .groupBy("user_number")
            .agg(F.coalesce(F.sum(duration_or_null("call_duration")), F.lit(0))
                 .cast("bigint").alias("total_seconds")))


def calls_by_number(calls: DataFrame) -> DataFrame:
    """Rows per exact other_number text (empty text is its own key)."""
    return (calls.filter(F.col("other_number").isNotNull())
            .groupBy("other_number").agg(F.count(F.lit(1)).alias("calls")))


def numbers_per_cell(calls: DataFrame) -> DataFrame:
    """Every subscriber number seen in each (lai, ci), duplicates kept, sorted."""
    cells = calls.filter(_present("lai") & _present("ci")).select("lai", "ci", "user_number")
    return sorted_value_lists(cells, ["lai", "ci"], "user_number", "numbers")


def cell_number_counts(calls: DataFrame) -> DataFrame:
    """Calls per (lai, ci) and subscriber number: one row per number, however busy the cell."""
    return (calls.filter(_present("lai") & _present("ci") & F.col("user_number").isNotNull())
            .groupBy("lai", "ci", F.col("user_number").alias("number")).agg(F.count(F.lit(1)).alias("calls")))


def partner_counts(calls: DataFrame) -> DataFrame:
    """Calls a number made to and got from each partner: one row per pair, however busy the number."""
    made = calls.select(F.col("user_number").alias("number"), F.col("other_number").alias("partner"), F.lit(1).alias("_out"))
    got = calls.select(F.col("other_number").alias("number"), F.col("user_number").alias("partner"), F.lit(0).alias("_out"))
    return (made.unionByName(got).filter(_present("number") & _present("partner")).groupBy("number", "partner")
            .agg(F.sum("_out").alias("called"), F.sum(1 - F.col("_out")).alias("called_by")))


def cogroup_numbers(calls: DataFrame) -> DataFrame:
    """For each number: the numbers it called and the numbers that called it, side by side."""
    out = (calls.filter(_present("user_number"))
           .select(F.col("user_number").alias("number"), F.col("other_number").alias("partner")))
    inc = (calls.filter(_present("other_number"))
           .select(F.col("other_number").alias("number"), F.col("user_number").alias("partner")))
    return cogroup_lists(out, inc, "number", "partner", "called", "called_by")


def common_contacts(calls: DataFrame, a: str = "13955500017", b: str | None = None) -> DataFrame:
    """Other numbers contacted by both subscribers a and b.

    Without ``b``, b is the busiest subscriber other than a (ties: smallest text),
    found by an aggregate that stays in Spark.
    """
    pairs = calls.filter(_present("other_number")).select("user_number", "other_number")
    if b is None:
        busiest = (calls.filter(F.col("user_number").isNotNull() & (F.col("user_number") != a))
                   .groupBy("user_number").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), "user_number").limit(1).select("user_number"))
        side_b = pairs.join(busiest, "user_number", "left_semi")
    else:
        side_b = pairs.filter(F.col("user_number") == b)
    side_a = pairs.filter(F.col("user_number") == a)
    return side_a.select("other_number").intersect(side_b.select("other_number"))


# --- repeated rows and key collisions -------------------------------------------

def dedupe_call_records(calls: DataFrame) -> DataFrame:
    """One row per distinct full row with its number of copies.

    Grouping is on the file position plus a hash of the whole row, so only four
    narrow columns are shuffled while fully equal rows still collapse together.
    """
    return (calls.groupBy("source_file", "sheet", "row_no", row_fingerprint(calls).alias("_h"))
            .agg(F.count(F.lit(1)).alias("copies")).drop("_h"))


def natural_key_collisions(calls: DataFrame) -> DataFrame:
    """Natural keys (user_date_time) held by at least two distinct rows, and by how many files."""
    distinct_rows = calls.select(
        natural_key("user_number", "call_date", "call_time").alias("natural_key"),
        "source_file", "sheet", "row_no", row_fingerprint(calls).alias("_h")).distinct()
    return (distinct_rows.groupBy("natural_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"))
            .filter(F.col("rows") >= 2))


# --- jobs over a folder of tables --------------------------------------------------

def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_records")


def number_carriers_job(spark, folder): return number_carriers(_calls(spark, folder))
def normalized_numbers_job(spark, folder): return normalized_numbers(_calls(spark, folder))
def route_source_files_job(spark, folder): return route_source_files(_calls(spark, folder))
def exclude_event_type_job(spark, folder): return exclude_event_type(_calls(spark, folder))
def drop_blank_rows_job(spark, folder): return drop_blank_rows(_calls(spark, folder))
def recode_call_values_job(spark, folder): return recode_call_values(_calls(spark, folder))
def rename_bill_columns_job(spark, folder): return rename_bill_columns(_calls(spark, folder))
def quarantine_late_calls_job(spark, folder):
    """Late rows, as stored in the quarantine table; the other rows go to the table to load."""
    quarantine = scratch_path(spark, "late-calls")
    calls = _calls(spark, folder)
    write_quarantine(calls, quarantine, scratch_path(spark, "calls-to-load"))
    return quarantine_late_calls(spark.read.schema(calls.schema).parquet(quarantine))


def call_epoch_seconds_job(spark, folder): return call_epoch_seconds(_calls(spark, folder))
def format_call_lines_job(spark, folder): return format_call_lines(_calls(spark, folder))
def salted_keys_job(spark, folder): return salted_keys(_calls(spark, folder))
def top_longest_calls_job(spark, folder): return top_longest_calls(_calls(spark, folder))
def average_call_duration_job(spark, folder): return average_call_duration(_calls(spark, folder))
def total_duration_by_number_job(spark, folder): return total_duration_by_number(_calls(spark, folder))
def calls_by_number_job(spark, folder): return calls_by_number(_calls(spark, folder))
def numbers_per_cell_job(spark, folder): return numbers_per_cell(_calls(spark, folder))
def cell_number_counts_job(spark, folder): return cell_number_counts(_calls(spark, folder))
def partner_counts_job(spark, folder): return partner_counts(_calls(spark, folder))
def cogroup_numbers_job(spark, folder): return cogroup_numbers(_calls(spark, folder))
def common_contacts_job(spark, folder): return common_contacts(_calls(spark, folder))
def dedupe_call_records_job(spark, folder): return dedupe_call_records(_calls(spark, folder))
def natural_key_collisions_job(spark, folder): return natural_key_collisions(_calls(spark, folder))


# --- the same results in SQL over views named after the tables -------------------

_DUR = "CASE WHEN regexp_full_match(call_duration, '[0-9]{1,18}') THEN CAST(call_duration AS BIGINT) END"
_PADDED_DAY = ("CASE WHEN regexp_full_match(call_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "THEN CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) END")
_NKEY = ("concat_ws('_', coalesce(user_number, 'null'), coalesce(call_date, 'null'), "
         "coalesce(call_time, 'null'))")

NUMBER_CARRIERS_SQL = f"""
WITH n AS (SELECT user_number AS number FROM call_records WHERE user_number IS NOT NULL
           UNION SELECT other_number FROM call_records WHERE other_number IS NOT NULL)
SELECT number, {carrier_sql_case('number')} AS carrier_code,
       {carrier_sql_case('number', {'mobile': 1, 'unicom': 2, 'telecom': 11, 'unknown': 0})} AS legacy_code
FROM n
"""

ROUTE_SOURCE_FILES_SQL = """
SELECT source_file,
       CASE WHEN contains(source_file, '号码') THEN 'calls'
            WHEN contains(source_file, '账单交易明细') THEN 'bills' ELSE 'ignored' END AS kind,
       CASE WHEN contains(source_file, '号码') THEN regexp_replace(source_file, '[^0-9]', '', 'g')
            WHEN contains(source_file, '账单交易明细') THEN source_file END AS target,
       count(*) AS rows
FROM call_records GROUP BY source_file
"""

EXCLUDE_EVENT_TYPE_SQL = """
SELECT source_file AS ticket_id, row_no, lai, ci, user_number FROM call_records
WHERE event_type_one IS NOT NULL AND event_type_one <> '主叫'
"""

DROP_BLANK_ROWS_SQL = "SELECT " + ", ".join(RECORD_COLUMNS) + """ FROM call_records
WHERE record_type_one IS NOT NULL AND NOT (""" + " AND ".join(
    f"coalesce({c}, '') = ''" for c in CALL_COLUMNS) + ")"

RECODE_CALL_VALUES_SQL = "SELECT source_file, row_no, " + ", ".join(
    f"CASE {c} WHEN '主叫' THEN 'outgoing' WHEN '被叫' THEN 'incoming' WHEN '语音' THEN 'voice' "
    f"WHEN '短信' THEN 'sms' WHEN 'GPRS' THEN 'data' ELSE {c} END AS {c}"
    for c in CALL_COLUMNS) + " FROM call_records"

RENAME_BILL_COLUMNS_SQL = "SELECT source_file, row_no, " + ", ".join(
    f'{c} AS "{b}"' for c, b in zip(CALL_COLUMNS, BILL_COLUMNS)) + \
    " FROM call_records WHERE contains(source_file, '账单交易明细')"

QUARANTINE_LATE_CALLS_SQL = f"""
WITH d AS (SELECT source_file, row_no, {_PADDED_DAY} AS call_day, CAST(file_time AS DATE) AS file_day
           FROM call_records)
SELECT source_file, row_no, call_day, file_day, CAST(file_day - call_day AS INTEGER) AS days_late
FROM d WHERE file_day - call_day > 30
"""

CALL_EPOCH_SECONDS_SQL = """
WITH t AS (SELECT source_file, row_no,
             CASE WHEN regexp_full_match(call_date || ' ' || call_time,
                                         '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(call_date || ' ' || call_time, '%Y-%m-%d %H:%M:%S') END AS ts
           FROM call_records)
SELECT source_file, row_no,
       coalesce(CAST(date_diff('second', TIMESTAMP '1970-01-01', ts) - 28800 AS VARCHAR), '') AS epoch_seconds,
       coalesce(CAST((date_diff('second', TIMESTAMP '1970-01-01', ts) - 28800) * 1000 AS VARCHAR), '') AS epoch_millis
FROM t
"""

FORMAT_CALL_LINES_SQL = """
SELECT source_file, row_no,
       coalesce(user_number, 'null') || ' called ' || coalesce(other_number, 'null') || ' on ' ||
       coalesce(call_date, 'null') || ' at ' || coalesce(call_time, 'null') AS line
FROM call_records
"""

TOP_LONGEST_CALLS_SQL = f"""
WITH p AS (SELECT source_file, row_no, sheet, user_number, {_DUR} AS duration FROM call_records)
SELECT CAST(row_number() OVER (ORDER BY duration DESC, source_file, row_no, sheet) AS INTEGER) AS rank,
       source_file, row_no, user_number, duration
FROM p WHERE duration IS NOT NULL
ORDER BY duration DESC, source_file, row_no, sheet LIMIT 10
"""

AVERAGE_CALL_DURATION_SQL = f"""
SELECT CAST(sum(d) AS BIGINT) AS total, count(d) AS count,
       CASE WHEN count(d) > 0 THEN CAST(sum(d) AS DOUBLE) / count(d) END AS mean
FROM (SELECT {_DUR} AS d FROM call_records)
"""

TOTAL_DURATION_BY_NUMBER_SQL = f"""
SELECT user_number, CAST(coalesce(sum({_DUR}), 0) AS BIGINT) AS total_seconds
FROM call_records WHERE user_number IS NOT NULL GROUP BY user_number
"""

CALLS_BY_NUMBER_SQL = """
SELECT other_number, count(*) AS calls FROM call_records
WHERE other_number IS NOT NULL GROUP BY other_number
"""

NUMBERS_PER_CELL_SQL = """
SELECT lai, ci, coalesce(list_sort(list(user_number) FILTER (WHERE user_number IS NOT NULL)), []) AS numbers
FROM call_records WHERE lai <> '' AND ci <> '' GROUP BY lai, ci
"""

COGROUP_NUMBERS_SQL = """
WITH n AS (SELECT user_number AS number FROM call_records WHERE user_number <> ''
           UNION SELECT other_number FROM call_records WHERE other_number <> '')
SELECT n.number,
       coalesce((SELECT list_sort(list(c.other_number)) FROM call_records c
                 WHERE c.user_number = n.number AND c.other_number IS NOT NULL), []) AS called,
       coalesce((SELECT list_sort(list(c.user_number)) FROM call_records c
                 WHERE c.other_number = n.number AND c.user_number IS NOT NULL), []) AS called_by
FROM n
"""

COMMON_CONTACTS_SQL = """
WITH b AS (SELECT user_number FROM call_records
           WHERE user_number IS NOT NULL AND user_number <> '13955500017'
           GROUP BY user_number ORDER BY count(*) DESC, user_number LIMIT 1)
SELECT DISTINCT other_number FROM call_records
WHERE user_number = '13955500017' AND other_number <> ''
INTERSECT
SELECT DISTINCT other_number FROM call_records
WHERE user_number = (SELECT user_number FROM b) AND other_number <> ''
"""

DEDUPE_CALL_RECORDS_SQL = "SELECT source_file, sheet, row_no, count(*) AS copies FROM call_records GROUP BY " + \
    ", ".join(RECORD_COLUMNS)

NATURAL_KEY_COLLISIONS_SQL = f"""
WITH d AS (SELECT DISTINCT {_NKEY} AS natural_key, * FROM call_records)
SELECT natural_key, count(*) AS rows, count(DISTINCT source_file) AS files
FROM d GROUP BY natural_key HAVING count(*) >= 2
"""

NORMALIZED_NUMBERS_SQL = f"""
WITH n AS (SELECT user_number AS number FROM call_records WHERE user_number IS NOT NULL
           UNION SELECT other_number FROM call_records WHERE other_number IS NOT NULL),
c AS (SELECT number, regexp_replace(regexp_replace(number, '[ -]', '', 'g'), '^(\\+86|0086)', '') AS s FROM n),
m AS (SELECT number, CASE WHEN regexp_full_match(s, '1[0-9]{{10}}') THEN s END AS normalized FROM c)
SELECT number, normalized,
       CASE WHEN normalized IS NOT NULL THEN 'mobile'
            WHEN regexp_full_match(number, '[1-9][0-9]{{2,5}}') THEN 'service'
            WHEN regexp_full_match(number, '0[0-9]{{9,11}}') THEN 'landline' ELSE 'other' END AS kind,
       {carrier_sql_case('normalized')} AS carrier_code
FROM m
"""

CELL_NUMBER_COUNTS_SQL = """
SELECT lai, ci, user_number AS number, count(*) AS calls FROM call_records
WHERE lai <> '' AND ci <> '' AND user_number IS NOT NULL GROUP BY ALL
"""

PARTNER_COUNTS_SQL = """
SELECT number, partner, CAST(sum(o) AS BIGINT) AS called, CAST(sum(1 - o) AS BIGINT) AS called_by
FROM (SELECT user_number AS number, other_number AS partner, 1 AS o FROM call_records
      UNION ALL SELECT other_number, user_number, 0 FROM call_records)
WHERE number <> '' AND partner <> '' GROUP BY ALL
"""
