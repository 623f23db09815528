"""Exports of call records: bounded dumps, per-workbook CSV files, and the id-range tower read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.schema import CALL_COLUMNS
from cdrkit.session import scratch_path
from cdrkit.sinks.files import file_row_counts, write_bounded_files, write_workbook_csvs
from cdrkit.sources.tables import read_table


def split_output_files(spark: SparkSession, calls: DataFrame, path: str, max_rows: int = 100_000) -> DataFrame:
    """Write all rows as files of at most ``max_rows`` records; return rows per file."""
    write_bounded_files(calls, path, max_rows)
    return file_row_counts(spark, path, calls.schema)


def workbook_rows_for_csv(calls: DataFrame) -> DataFrame:
    """First-sheet rows with every line feed in the 18 call columns replaced by a space."""
    return calls.filter(F.col("sheet") == "Sheet1").select(
        "source_file", "row_no", *[F.replace(c, F.lit("\n"), F.lit(" ")).alias(c) for c in CALL_COLUMNS])


def workbooks_to_csv(calls: DataFrame, path: str) -> DataFrame:
    """Write one CSV per workbook (header + rows) and return the rows written."""
    rows = workbook_rows_for_csv(calls)
    write_workbook_csvs(rows, path)
    return rows


def split_output_files_job(spark, folder):
    return split_output_files(spark, read_table(spark, folder, "call_records"), scratch_path(spark, "dump"))


def workbooks_to_csv_job(spark, folder):
    return workbooks_to_csv(read_table(spark, folder, "call_records"), scratch_path(spark, "workbook-csv"))


def read_towers_partitioned_job(spark, folder):
    """Towers from one scan, dealt into 20 id ranges."""
    return read_table(spark, folder, "towers").repartitionByRange(20, "id")


WORKBOOKS_TO_CSV_SQL = "SELECT source_file, row_no, " + ", ".join(
    f"replace({c}, chr(10), ' ') AS {c}" for c in CALL_COLUMNS) + " FROM call_records WHERE sheet = 'Sheet1'"

READ_TOWERS_PARTITIONED_SQL = "SELECT id, ac, ci, mnc, lat, lng, address FROM towers"
