"""Exact top-k per group that tolerates one very large group.

Candidates are first ranked inside (group, hash bucket of the item) partitions,
so a hot group is spread over ``buckets`` window partitions; only each bucket's
best ``k`` survive, and the final ranking per group sees at most ``k * buckets``
rows. The result is exact because every true top-k item is in its bucket's top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], item: str, order: list[Column], k: int,
                    buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    pruned = (df.withColumn("_b", bucket).withColumn("_r", F.row_number().over(local))
              .filter(F.col("_r") <= k).drop("_b", "_r"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (pruned.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_col) <= k))
