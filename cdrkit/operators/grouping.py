"""Grouped lists that stay cheap under skew.

A grouped list of values (with duplicates) is built from pre-aggregated
``(key, value, count)`` triples: the shuffle carries each distinct value once per
map task instead of once per row, and the list is expanded with
``array_repeat`` only after the shuffle. Sorting happens on the distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand_counted(pairs: Column) -> Column:
    """array<struct<v, n>> sorted by v -> array of v, each repeated n times."""
    return F.flatten(F.transform(F.array_sort(pairs), lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))


def sorted_value_lists(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """One row per key with every non-null ``value`` of its rows, duplicates kept, sorted."""
    counted = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    pairs = F.collect_list(F.when(F.col(value).isNotNull(),
                                  F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
    return counted.groupBy(*keys).agg(expand_counted(pairs).alias(out))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, value: str,
                  left_out: str, right_out: str) -> DataFrame:
    """For each key on either side, both sides' sorted value lists (empty when absent)."""
    def counted(df, side):
        return (df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_side", F.lit(side)))
    both = counted(left, 0).unionByName(counted(right, 1))

    def side_list(side):
        return F.collect_list(F.when((F.col("_side") == side) & F.col(value).isNotNull(),
                                     F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
    return both.groupBy(key).agg(expand_counted(side_list(0)).alias(left_out),
                                 expand_counted(side_list(1)).alias(right_out))
