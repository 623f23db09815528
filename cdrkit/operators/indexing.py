"""A dense 0-based row index in a given order, computed without a global window.

Rows are range-partitioned and sorted on the order columns; each row's position
inside its partition comes from ``monotonically_increasing_id`` and each
partition's offset from a prefix sum over the per-partition counts (one row per
partition, so that side is bounded by the partition count and broadcast).
The tagged rows are checkpointed first, so the counts and the positions are
computed from the same materialised layout even if tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrkit.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_dense_index(df: DataFrame, order_cols: list[str], name: str = "index",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... following ``order_cols`` (ties in a fixed, arbitrary order)."""
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(partitions, *order_cols) if partitions
               else df.repartitionByRange(*order_cols)).sortWithinPartitions(*order_cols)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local).cast("bigint"))
            .drop("_pid", "_mid", "_off"))
