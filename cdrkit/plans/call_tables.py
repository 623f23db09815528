"""Typed relational call tables built from the wide-column call table.

Each row key of ``call_cells`` is one call record whose fields are the latest
values of its qualifiers. ``call_details`` types every field of voice and SMS
records; ``call_translation`` keeps the other-party view of all records except
calls to service numbers. Records whose time or numeric fields cannot be parsed
go to a rejects table with the reason, instead of failing or vanishing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.functions.ids import stable_id, stable_id_sql
from cdrkit.functions.parsing import call_timestamp, is_number_text, long_or_zero
from cdrkit.operators.calls import without_data_sessions
from cdrkit.operators.cells import cells_to_rows
from cdrkit.schema import CALL_COLUMNS
from cdrkit.session import scratch_path
from cdrkit.sinks.files import stored_table
from cdrkit.sources.tables import read_table

NUMERIC_FIELDS = ["call_duration", "user_number", "user_affiliation", "imei", "imsi",
                  "other_number", "other_affiliation"]
SERVICE_NUMBERS = ["95533"]


def call_records_from_cells(cells: DataFrame) -> DataFrame:
    """One record per row key: latest value of each of the 18 call columns (others ignored)."""
    return cells_to_rows(cells, CALL_COLUMNS)


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``_reason``: null for a good record, else which checks failed."""
    checks = [F.when(call_timestamp("call_date", "call_time").isNull(), F.lit("bad_time"))]
    checks += [F.when(~is_number_text(c), F.lit(f"bad_number:{c}")) for c in NUMERIC_FIELDS]
    reasons = F.concat_ws(",", *checks)
    return records.withColumn("_reason", F.when(reasons != "", reasons))


def split_records(records: DataFrame, key: Sequence[str] = ("row_key",)) -> tuple[DataFrame, DataFrame]:
    """(good records, rejects with ``key`` and ``reason``)."""
    checked = with_reject_reason(records)
    good = checked.filter(F.col("_reason").isNull())
    rejects = checked.filter(F.col("_reason").isNotNull()).select(*key, F.col("_reason").alias("reason"))
    return good, rejects


def details_rows(good: DataFrame, ticket_id: str | Column = "", key: Sequence[str] = ("row_key",),
                 keep: Sequence[str] = ()) -> DataFrame:
    """Typed call-detail rows of good records, after the columns of ``keep`` as they are."""
    return good.select(
        *keep, stable_id(F.lit("details"), *key).alias("ticket_details_id"),
        F.lit(ticket_id).alias("ticket_id"),
        "record_type_one", "record_type_two",
        call_timestamp("call_date", "call_time").alias("call_date"),
        long_or_zero("call_duration").alias("call_time"),
        "event_type_one", "event_type_two",
        long_or_zero("user_number").alias("user_number"),
        long_or_zero("user_affiliation").alias("user_affiliation"),
        long_or_zero("imei").alias("imei"),
        long_or_zero("imsi").alias("imsi"),
        long_or_zero("other_number", max_len=16).alias("other_number"),
        long_or_zero("other_affiliation").alias("other_affiliation"),
        "lai", "ci", "station_address_one", "station_address_two", "call_address",
        F.lit("").alias("create_user"), F.lit("").alias("create_time"))


def translation_rows(good: DataFrame, ticket_id: str | Column = "", key: Sequence[str] = ("row_key",)) -> DataFrame:
    return good.select(
        stable_id(F.lit("translation"), *key).alias("ticket_translate_id"),
        F.lit(ticket_id).alias("ticket_id"),
        call_timestamp("call_date", "call_time").alias("call_date"),
        long_or_zero("call_duration").alias("call_time"),
        long_or_zero("imsi").alias("imsi"),
        long_or_zero("imei").alias("imei"),
        long_or_zero("other_number", max_len=16).alias("other_number"),
        long_or_zero("other_affiliation").alias("other_affiliation"),
        "lai", "ci",
        *[F.lit("").alias(c) for c in ("owner_station_address", "opposite_station_address",
                                       "call_address", "create_user", "create_time")])


def call_details(cells_or_records: DataFrame, ticket_id: str = "",
                 from_records: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed call-detail rows, rejects) from the cell table; data sessions are dropped."""
    records = cells_or_records if from_records else call_records_from_cells(cells_or_records)
    good, rejects = split_records(without_data_sessions(records))
    return details_rows(good, ticket_id), rejects


def drop_service_numbers(records: DataFrame, numbers: Sequence[str] = SERVICE_NUMBERS,
                         column: str = "other_number") -> DataFrame:
    """Drop calls whose other number equals a service number, compared as text.

    Null, empty and non-numeric numbers are kept (a text comparison never fails).
    """
    other = F.col(column)
    return records.filter(other.isNull() | ~other.isin(list(numbers)))


def call_translation(cells_or_records: DataFrame, ticket_id: str = "",
                     service_numbers: Sequence[str] = SERVICE_NUMBERS,
                     from_records: bool = False) -> tuple[DataFrame, DataFrame]:
    """(other-party rows, rejects); calls to service numbers are left out, compared as text."""
    records = cells_or_records if from_records else call_records_from_cells(cells_or_records)
    good, rejects = split_records(drop_service_numbers(records, service_numbers))
    return translation_rows(good, ticket_id), rejects


def write_parquet_table(df: DataFrame, location: str) -> None:
    """Write a new Parquet table; fails if the location exists."""
    df.write.mode("errorifexists").parquet(location)


def replace_parquet_table(df: DataFrame, location: str) -> None:
    """Write a Parquet table, replacing whatever is at the location."""
    df.write.mode("overwrite").parquet(location)


def call_tables_fan_out(spark: SparkSession, cells: DataFrame, target: str, ticket_id: str = "",
                        write: Callable[[DataFrame, str], None] = write_parquet_table) -> DataFrame:
    """Write both call tables (and their rejects) from one read of the cell table.

    The pivoted records are persisted once and feed both writes. ``write(df,
    name)`` stores one table; the default writes new Parquet tables under
    ``target``. Pass :func:`replace_parquet_table` (or a batched JDBC writer in
    overwrite mode) to replace earlier tables, so a failed job can simply be
    rerun; any write error fails the job.
    Returns one row per table with rows written and records rejected, counted
    from the persisted records rather than by re-reading the targets.
    """
    records = call_records_from_cells(cells).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {"call_details": call_details(records, ticket_id, from_records=True),
                   "call_translation": call_translation(records, ticket_id, from_records=True)}
        summary = []
        for name, (rows, rejects) in outputs.items():
            write(rows, f"{target}/{name}")
            write(rejects, f"{target}/{name}_rejects")
            summary.append((name, rows.count(), rejects.count()))
    finally:
        records.unpersist()
    return spark.createDataFrame(summary, "table_name string, rows bigint, rejected bigint")


# --- jobs over a folder of tables --------------------------------------------------

def _cells(spark, folder):
    return read_table(spark, folder, "call_cells")


def _written(spark: SparkSession, folder: str, build: Callable, name: str) -> DataFrame:
    """Write one call table and its rejects from one pass over the cells; return the stored table."""
    target = scratch_path(spark, name)
    records = call_records_from_cells(_cells(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, rejects = build(records, from_records=True)
        write_parquet_table(rejects, f"{target}/rejects")
        return stored_table(rows, f"{target}/rows")
    finally:
        records.unpersist()


def call_details_job(spark, folder): return _written(spark, folder, call_details, "call-details")
def call_translation_job(spark, folder): return _written(spark, folder, call_translation, "call-translation")


def call_tables_fan_out_job(spark, folder):
    return call_tables_fan_out(spark, _cells(spark, folder), scratch_path(spark, "call-tables"))


# --- the same results in SQL over views named after the tables -------------------

_RECORDS = """
WITH cur AS (SELECT row_key, qualifier, value FROM call_cells
             QUALIFY row_number() OVER (PARTITION BY row_key, qualifier
                                        ORDER BY version DESC, value DESC) = 1),
rec AS (SELECT row_key, """ + ", ".join(
    f"max(value) FILTER (WHERE qualifier = '{c}') AS {c}" for c in CALL_COLUMNS) + """
        FROM cur GROUP BY row_key),
chk AS (SELECT *,
          CASE WHEN regexp_full_match(trim(call_date) || ' ' || trim(call_time),
                 '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
               THEN try_strptime(trim(call_date) || ' ' || trim(call_time), '%Y-%m-%d %H:%M:%S') END AS ts,
          (""" + " AND ".join(
    f"({c} IS NULL OR {c} = '' OR regexp_full_match({c}, '[0-9]+'))" for c in NUMERIC_FIELDS) + """) AS nums_ok
        FROM rec)
"""


def _num(c: str, max_len: int | None = None) -> str:
    longer = f"WHEN length({c}) > {max_len} THEN 0 " if max_len else ""
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 0 {longer}ELSE TRY_CAST({c} AS BIGINT) END"


CALL_DETAILS_SQL = _RECORDS + f"""
SELECT {stable_id_sql("'details'", 'row_key')} AS ticket_details_id, '' AS ticket_id,
       record_type_one, record_type_two, ts AS call_date, {_num('call_duration')} AS call_time,
       event_type_one, event_type_two, {_num('user_number')} AS user_number,
       {_num('user_affiliation')} AS user_affiliation, {_num('imei')} AS imei, {_num('imsi')} AS imsi,
       {_num('other_number', 16)} AS other_number, {_num('other_affiliation')} AS other_affiliation,
       lai, ci, station_address_one, station_address_two, call_address,
       '' AS create_user, '' AS create_time
FROM chk
WHERE record_type_two IS NOT NULL AND record_type_two <> 'GPRS' AND ts IS NOT NULL AND nums_ok
"""

CALL_TRANSLATION_SQL = _RECORDS + f"""
SELECT {stable_id_sql("'translation'", 'row_key')} AS ticket_translate_id, '' AS ticket_id,
       ts AS call_date, {_num('call_duration')} AS call_time, {_num('imsi')} AS imsi,
       {_num('imei')} AS imei, {_num('other_number', 16)} AS other_number,
       {_num('other_affiliation')} AS other_affiliation, lai, ci,
       '' AS owner_station_address, '' AS opposite_station_address, '' AS call_address,
       '' AS create_user, '' AS create_time
FROM chk
WHERE (other_number IS NULL OR other_number <> '95533') AND ts IS NOT NULL AND nums_ok
"""

CALL_TABLES_FAN_OUT_SQL = _RECORDS + """
SELECT 'call_details' AS table_name,
       count(*) FILTER (WHERE ts IS NOT NULL AND nums_ok) AS rows,
       count(*) FILTER (WHERE ts IS NULL OR NOT nums_ok) AS rejected
FROM chk WHERE record_type_two IS NOT NULL AND record_type_two <> 'GPRS'
UNION ALL
SELECT 'call_translation', count(*) FILTER (WHERE ts IS NOT NULL AND nums_ok),
       count(*) FILTER (WHERE ts IS NULL OR NOT nums_ok)
FROM chk WHERE other_number IS NULL OR other_number <> '95533'
"""
