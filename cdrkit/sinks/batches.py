"""Idempotent per-batch outputs for ``foreachBatch`` streams.

Each micro-batch writes its rows into the partition ``batch_id=<n>`` of one
Parquet table with dynamic partition overwrite: Spark stages the files and moves
the partition into place when the write commits, so readers never see a partial
batch, and a replayed batch replaces only its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def committed_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """All committed batch outputs under ``path``, with their ``batch_id`` column.

    ``columns`` names and types the stored columns, so that a table to which no
    batch has written a row reads as empty.
    """
    return spark.read.schema(f"{columns}, batch_id bigint").parquet(path)
