"""Continuous ingest of arriving call workbooks (or row files) into the keyed cell tables.

New files in the drop folder are picked up once each (the file source records
processed files in the checkpoint); inputs are never moved or deleted. Each
micro-batch appends its keyed rows through Spark's exactly-once file sink, and
the cell table is the per-cell winner over all stored rows, which does not
depend on how the files were split into batches. ``compact_cell_table`` writes
that table to a new location for readers that want a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cdrkit.plans.ingest import keyed_rows, resolve_cells


def start_inbox_ingest(spark: SparkSession, inbox: str, schema: StructType, rows_path: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``inbox`` (Parquet row files); keyed rows go to ``rows_path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(inbox)
    writer = (keyed_rows(rows).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(rows_path)


def inbox_cell_table(spark: SparkSession, rows_path: str) -> DataFrame:
    """The current cell table: every committed row resolved by the winner rule."""
    return resolve_cells(spark.read.parquet(rows_path))


def compact_cell_table(spark: SparkSession, rows_path: str, target: str) -> DataFrame:
    """Write the current cell table to a new location, partitioned by target, and return it."""
    from cdrkit.plans.ingest import write_cells_by_target
    cells = inbox_cell_table(spark, rows_path)
    write_cells_by_target(cells, target, "errorifexists")
    return spark.read.schema(cells.schema).parquet(target)


def start_workbook_inbox(spark: SparkSession, inbox: str, rows_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         all_sheets: bool = True) -> StreamingQuery:
    """Load workbook files dropped into ``inbox`` (each exactly once) as keyed call rows.

    The ``binaryFile`` stream source records every processed file in the
    checkpoint, so a restart loads only files not yet loaded; files are never
    moved or deleted. Each file is decoded by one task, rows get the 18 call
    columns by position and the file's modification time as arrival time.
    """
    from pyspark.sql import functions as F

    from cdrkit.schema import CALL_COLUMNS
    from cdrkit.sources import workbooks as W
    reader = (spark.readStream.format("binaryFile").option("pathGlobFilter", "*.xls*")
              .schema("path string, modificationTime timestamp, length bigint, content binary"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(inbox).select("path", "modificationTime", "content")
    rows = W.rendered_rows(W.decode_workbooks(files, all_sheets).filter(F.col("error").isNull()))
    data = rows.filter(F.col("row_idx") > 0).select(
        F.col("file_name").alias("source_file"), "sheet", F.col("row_idx").cast("int").alias("row_no"),
        F.col("file_time").cast("timestamp_ntz").alias("file_time"),
        *[F.coalesce(F.try_element_at("values", F.lit(i + 1)), F.lit("")).alias(c) for i, c in enumerate(CALL_COLUMNS)])
    writer = (keyed_rows(data).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(rows_path)
