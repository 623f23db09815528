"""Continuous conversion of landing fixed-width feed records, with rejects.

Each micro-batch converts its records and writes the converted rows and the
rejects under a folder named by the batch id, replacing any earlier attempt of
that batch; the file source's checkpoint guarantees that every landed file is
read in exactly one committed batch. Readers only see batches whose writes
completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cdrkit.plans.feeds import FEED_KEY, convert_feed
from cdrkit.session import enable_gbk
from cdrkit.sinks.batches import committed_batches, write_batch

KEY_COLUMNS = "source string, feed_date string, table_name string, line_no bigint"


def start_feed_conversion(spark: SparkSession, landing: str, schema: StructType, layouts: DataFrame,
                          target: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    enable_gbk(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        converted, rejects = convert_feed(spark, batch, layouts)
        write_batch(rejects, f"{target}/rejects", batch_id)
        write_batch(converted, f"{target}/converted", batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def converted_records(spark: SparkSession, target: str) -> DataFrame:
    return committed_batches(spark, f"{target}/converted", f"{KEY_COLUMNS}, text string").select(*FEED_KEY, "text")


def rejected_records(spark: SparkSession, target: str) -> DataFrame:
    return committed_batches(spark, f"{target}/rejects", f"{KEY_COLUMNS}, reason string").select(*FEED_KEY, "reason")
