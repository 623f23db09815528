"""Continuous application of puts to the wide-column call table.

Each micro-batch of arriving puts is stored under its batch id (a replayed batch
replaces its own earlier attempt); nothing is merged into the stored table in
place, so the table being read is never overwritten. The current table is the
base cells merged with the committed puts by the upsert rule, which does not
depend on arrival order or batch sizes (a stale put loses, a repeated put
changes nothing).

``compact`` writes the merged table to a new location and returns the last batch
it contains; later reads start from that snapshot and merge only newer batches,
so the work per read stays proportional to what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cdrkit.operators.cells import CELL_KEY, merge_puts, upsert_cells
from cdrkit.schema import CELL_COLUMNS
from cdrkit.sinks.batches import committed_batches, write_batch

PUT_COLUMNS = "row_key string, family string, qualifier string, value string, version bigint"


def start_cell_upserts(spark: SparkSession, updates_dir: str, schema: StructType, puts_path: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    puts = reader.parquet(updates_dir).select(*CELL_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        # within a batch only the winning put per cell matters; puts keep their flag
        # apart from stored cells until the merge, so reducing here changes nothing
        reduced = (batch.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("_w"))
                   .select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version")))
        write_batch(reduced, puts_path, batch_id)

    writer = puts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_table(spark: SparkSession, base: DataFrame, puts_path: str, after_batch: int = -1) -> DataFrame:
    """``base`` (the stored table or a snapshot from :func:`compact`) with every committed put
    of batches after ``after_batch`` applied."""
    puts = committed_batches(spark, puts_path, PUT_COLUMNS).filter(F.col("batch_id") > after_batch).select(*CELL_COLUMNS)
    return upsert_cells(base, puts)


def compact(spark: SparkSession, base: DataFrame, puts_path: str, target: str,
            after_batch: int = -1) -> tuple[DataFrame, int]:
    """Write the merged table to ``target`` (a new location); returns it and the last batch it holds."""
    last = committed_batches(spark, puts_path, PUT_COLUMNS).agg(F.max("batch_id")).first()[0]
    last = after_batch if last is None else last
    puts = (committed_batches(spark, puts_path, PUT_COLUMNS)
            .filter((F.col("batch_id") > after_batch) & (F.col("batch_id") <= last)).select(*CELL_COLUMNS))
    # the snapshot keeps each cell's put flag, so later same-version puts compare as in one merge
    merge_puts(base, puts).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target), last
