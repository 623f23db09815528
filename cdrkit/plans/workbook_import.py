"""From a folder of call workbooks to typed call tables, in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.operators.calls import without_data_sessions
from cdrkit.plans.call_tables import details_rows, drop_service_numbers, split_records, translation_rows
from cdrkit.plans.ingest import keyed_rows, winning_values, write_winners_by_target
from cdrkit.schema import CALL_COLUMNS
from cdrkit.session import scratch_path
from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table
from cdrkit.sources.workbooks import decode_workbooks, rendered_rows

KEY = ["target", "row_key"]


def first_sheet_calls(decoded: DataFrame) -> DataFrame:
    """Call rows (source_file, row_no, file_time, 18 call columns by position) below the first row of each first sheet."""
    rows = rendered_rows(decoded.filter("error IS NULL AND sheet_index = 0 AND row_idx > 0"))
    value = lambda i: F.coalesce(F.try_element_at("values", F.lit(i + 1)), F.lit(""))
    return rows.select(F.col("file_name").alias("source_file"), (F.col("row_idx") + 1).alias("row_no"),
                       F.col("file_time").cast("timestamp_ntz").alias("file_time"), *[value(i).alias(c) for i, c in enumerate(CALL_COLUMNS)])


def import_workbooks(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Load workbook files (file_name, file_time, content) into new tables below ``target``; return the call details.

    * ``cells``: keyed cells of each statement target, as :func:`cdrkit.plans.ingest.ingest_call_files` gives them
    * ``call_details`` and ``call_translation``: typed calls, with the target as ``ticket_id``
    * ``rejects``: ``table_name``, ``target``, ``row_key`` and ``reason`` of records that could not be typed
    * ``unreadable_files``: ``file_name`` and ``error``

    Each file is decoded once. It counts wholly or not at all: damage in any of its
    sheets sets it aside. Where files hold the same call of one target, the later file wins.
    """
    with temporary_tables(spark):
        named = files.select(F.col("file_name").alias("path"), F.col("file_time").alias("modificationTime"), "content")
        decoded = stored(decode_workbooks(named, all_sheets=True), "decoded-workbooks")
        winners = stored(winning_values(keyed_rows(first_sheet_calls(decoded))), "keyed-calls")
        write_winners_by_target(winners, f"{target}/cells")
        records = winners.select(*KEY, *[F.col(f"{c}.value").alias(c) for c in CALL_COLUMNS])
        rejects = []
        for name, kept, typed in (("call_details", without_data_sessions(records), details_rows),
                                  ("call_translation", drop_service_numbers(records), translation_rows)):
            good, bad = split_records(kept, KEY)
            typed(good, F.col("target"), KEY).write.parquet(f"{target}/{name}")
            rejects.append(bad.select(F.lit(name).alias("table_name"), *KEY, "reason"))
        rejects[0].unionByName(rejects[1]).write.parquet(f"{target}/rejects")
        decoded.filter("error IS NOT NULL").select("file_name", "error").write.parquet(f"{target}/unreadable_files")
    return spark.read.parquet(f"{target}/call_details")


def import_workbooks_job(spark: SparkSession, folder: str) -> DataFrame:
    return import_workbooks(spark, read_table(spark, folder, "workbook_files"), scratch_path(spark, "workbook-import"))
