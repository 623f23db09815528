"""Repeatable sampling without collecting rows to the driver.

* Bernoulli: a row is kept when a hash of its own values and the seed falls
  under the fraction, so equal rows share their fate and reruns agree.
* Exact n with replacement: rows get a dense index in the order of their values,
  whatever files or partitions they come from; n seeded draws in [0, N) are joined to it.
* Exact n without replacement: the n rows with the smallest seeded hash of
  their index (a bounded top-n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrkit.functions.ids import row_fingerprint
from cdrkit.operators.indexing import with_dense_index
from cdrkit.operators.joins import broadcast_if_small

_UNIT = float(1 << 53)


def unit_hash(*cols) -> F.Column:
    """A deterministic pseudo-uniform value in [0, 1) from the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)) / _UNIT


def sample_fraction(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its values, the places of its nulls and the seed."""
    return df.filter(unit_hash(F.lit(seed), row_fingerprint(df)) < fraction)


def sample_exact(df: DataFrame, n: int, replace: bool = True, seed: int = 7) -> DataFrame:
    """Exactly ``n`` rows (all rows when sampling without replacement and n >= N)."""
    indexed = with_dense_index(df, df.columns, "_idx")
    if not replace:
        return indexed.orderBy(unit_hash(F.lit(seed), F.col("_idx")), "_idx").limit(n).drop("_idx")
    total = indexed.count()
    if total == 0:
        return indexed.drop("_idx").limit(0)
    spark = df.sparkSession
    draws = spark.range(n).select(
        F.floor(unit_hash(F.lit(seed), F.col("id")) * F.lit(total)).cast("bigint").alias("_idx"))
    return indexed.join(broadcast_if_small(draws), "_idx").drop("_idx")
