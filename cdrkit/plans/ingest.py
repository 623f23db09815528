"""Workbook rows -> keyed cells of a wide-column call table per statement target.

Files are routed by name: a call statement (name contains 号码) targets the
digits of its name, a bill statement (账单交易明细) its whole name; other files
are ignored. Each row becomes one cell per non-null call field under the natural
key ``user_date_time``. When several rows write the same cell, the latest file
wins, then the greater file name, then the greater row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.functions.keys import natural_key
from cdrkit.functions.parsing import digits_only
from cdrkit.operators.indexing import with_dense_index
from cdrkit.operators.joins import broadcast_if_small
from cdrkit.schema import BILL_FILE_MARK, CALL_COLUMNS, CALL_FAMILY, CALL_FILE_MARK
from cdrkit.session import scratch_path
from cdrkit.sinks.files import NO_CHECKSUM_FILES, stored_table
from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

CELL_TABLE_KEY = ["target", "row_key", "family", "qualifier"]


def epoch_millis_of(ts_col: str) -> F.Column:
    """Epoch milliseconds of a zone-less timestamp, read as UTC (independent of the session zone)."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col(ts_col).cast("timestamp_ntz"))


def routed_rows(calls: DataFrame) -> DataFrame:
    """Rows of call and bill statements with their target; other files are dropped."""
    name = F.col("source_file")
    target = (F.when(name.contains(CALL_FILE_MARK), digits_only(name))
              .when(name.contains(BILL_FILE_MARK), name))
    return calls.withColumn("target", target).filter(F.col("target").isNotNull())


def keyed_rows(calls: DataFrame) -> DataFrame:
    """Routed rows with their target and natural row key, and the fields that rank them (no shuffle)."""
    rows = routed_rows(calls)
    return rows.select("target", natural_key("user_number", "call_date", "call_time").alias("row_key"),
                       "file_time", "source_file", "row_no", *CALL_COLUMNS)


_ROW_OFFSET = 1 << 31
#: A list of up to so many files is sent whole to every executor. It passes Spark's own limit of 10 MB
#: much earlier, and all rows would then be shuffled to join it.
MOST_FILES_SENT = 2_000_000


def ranked_files(keyed: DataFrame) -> DataFrame:
    """Each distinct (file_time, source_file) with its position ``_file`` in that order, as a stored table."""
    files = with_dense_index(keyed.select("file_time", "source_file").distinct(), ["file_time", "source_file"], "_file")
    return stored_table(files, scratch_path(keyed.sparkSession, "files"))


def winning_values(keyed: DataFrame) -> DataFrame:
    """One row per (target, row_key): for each call column the winning row's ``rank``, ``version`` and ``value``.

    Files are ranked once, so that a winner carries one number, made of its file's
    position and its row number, instead of a time and a name. Rows are grouped
    once per (target, row_key) with one maximum per call column, so each row
    crosses the shuffle once. A maximum is order-free, so the same result comes from
    any split of the rows.
    """
    side = broadcast_if_small(ranked_files(keyed), MOST_FILES_SENT).select(F.col("file_time").alias("_ft"), F.col("source_file").alias("_sf"), "_file")
    same_file = keyed["file_time"].eqNullSafe(side["_ft"]) & keyed["source_file"].eqNullSafe(side["_sf"])
    rank = F.col("_file") * F.lit(1 << 32) + F.col("row_no").cast("bigint") + F.lit(_ROW_OFFSET)
    ranked = keyed.join(side, same_file).select("target", "row_key", rank.alias("rank"),
                                                epoch_millis_of("file_time").alias("version"), *CALL_COLUMNS)
    winners = [F.max(F.when(F.col(c).isNotNull(), F.struct("rank", "version", F.col(c).alias("value")))).alias(c)
               for c in CALL_COLUMNS]
    return ranked.groupBy("target", "row_key").agg(*winners)


def resolve_cells(keyed: DataFrame) -> DataFrame:
    """One cell per (target, row_key, family, qualifier): the winning row's value."""
    return cells_of(winning_values(keyed))


def cells_of(per_key: DataFrame) -> DataFrame:
    """The rows of :func:`winning_values` as one row per cell."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("w"))
                                for c in CALL_COLUMNS])).alias("_c")
    return (per_key.select("target", "row_key", cells).filter(F.col("_c.w").isNotNull())
            .select("target", "row_key", F.lit(CALL_FAMILY).alias("family"), F.col("_c.qualifier").alias("qualifier"),
                    F.col("_c.w.value").alias("value"), F.col("_c.w.version").alias("version")))


def ingest_call_files(calls: DataFrame) -> DataFrame:
    """Route, key and resolve workbook rows into cells (target, row_key, family, qualifier, value, version)."""
    return resolve_cells(keyed_rows(calls))


def write_cells_by_target(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One write of all files' cells, partitioned by target, sorted by key within each file.

    Tasks get equal shares of the cells in key order, so a large target is written by several tasks.
    The partition column ``statement`` is a copy of ``target``: folder names cannot tell an empty text
    from a null, nor 0123 from 123.
    """
    with temporary_tables(cells.sparkSession):
        # stored first, since the shares are found by looking at all cells before dealing them out
        _write_shares(stored(cells, "resolved-cells").repartitionByRange("target", "row_key"), path, mode)


def write_winners_by_target(winners: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the cells of stored :func:`winning_values` as :func:`write_cells_by_target` does.

    Rows are dealt out and sorted before they are taken apart into up to 18 cells each.
    """
    _write_shares(cells_of(winners.repartitionByRange("target", "row_key").sortWithinPartitions("target", "row_key")), path, mode)


def _write_shares(cells: DataFrame, path: str, mode: str) -> None:
    # a partition column that is never null lets the writer take the cells in this order, without sorting them again
    (cells.withColumn("statement", F.coalesce("target", F.lit(""))).sortWithinPartitions("statement", "row_key")
     .write.mode(mode).options(**NO_CHECKSUM_FILES).partitionBy("statement").parquet(path))


def ingest_call_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all files, write the cells partitioned by target, and return them.

    They are returned from the stored winners: reading a folder for each target takes longer than all else.
    """
    winners = stored(winning_values(keyed_rows(read_table(spark, folder, "call_records"))), "keyed-calls")
    write_winners_by_target(winners, scratch_path(spark, "cells-by-target"))
    return cells_of(winners)


INGEST_CALL_FILES_SQL = """
WITH r AS (
  SELECT CASE WHEN contains(source_file, '号码') THEN regexp_replace(source_file, '[^0-9]', '', 'g')
              ELSE source_file END AS target,
         concat_ws('_', coalesce(user_number, 'null'), coalesce(call_date, 'null'),
                   coalesce(call_time, 'null')) AS row_key,
         file_time, source_file, row_no, """ + ", ".join(CALL_COLUMNS) + """
  FROM call_records WHERE contains(source_file, '号码') OR contains(source_file, '账单交易明细')),
u AS (UNPIVOT r ON """ + ", ".join(CALL_COLUMNS) + """ INTO NAME qualifier VALUE value)
SELECT target, row_key, 'cf' AS family, qualifier, value, epoch_ms(file_time) AS version FROM u
QUALIFY row_number() OVER (PARTITION BY target, row_key, qualifier
                           ORDER BY file_time DESC, source_file DESC, row_no DESC, value DESC) = 1
"""
