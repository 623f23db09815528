"""General dataflow operations that need more than one built-in call.

Single built-ins are used directly (``select``, ``filter``, ``groupBy().sum()``,
``groupBy().count()``, ``unionByName``, ``intersect``, ``repartition``,
``coalesce``, ``spark_partition_id``, ``orderBy().limit()``, ``mapInPandas``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdrkit.operators.grouping import sorted_value_lists
from cdrkit.operators.joins import broadcast_if_small


def group_values(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """All values per key, duplicates kept, sorted (pre-counted before the shuffle)."""
    return sorted_value_lists(df, [key], value, out)


def group_concat(df: DataFrame, key: str, value: str, sep: str = " ", out: str = "joined") -> DataFrame:
    """Grouped values (as text, sorted) joined by ``sep``."""
    listed = group_values(df.withColumn(value, F.col(value).cast("string")), key, value, "_v")
    return listed.select(key, F.array_join("_v", sep).alias(out))


def average_field(lines: DataFrame, index: int = 1, sep: str = " ", column: str = "value") -> DataFrame:
    """Total, count and mean of the ``index``-th (0-based) integer field of each line (64-bit sum)."""
    field = F.trim(F.get(F.split(F.col(column), sep, -1), index))
    n = F.when(field.rlike(r"^-?[0-9]{1,18}\z"), field.try_cast("bigint"))
    agg = lines.agg(F.sum(n).alias("total"), F.count(n).alias("count"))
    return agg.select(F.col("total").cast("bigint"), "count",
                      F.when(F.col("count") > 0, F.col("total") / F.col("count")).alias("mean"))


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows in each (non-empty) partition."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def lookup(df: DataFrame, key: str, dictionary: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Left join to a small dictionary; a missing key gives nulls. Broadcast only after a size check."""
    return df.join(broadcast_if_small(dictionary, max_rows), key, "left")


def parse_delimited_typed(lines: DataFrame, sep: str, schema: StructType, column: str = "value") -> DataFrame:
    """Split lines and cast fields to the schema's types (trimmed; unparsable -> null)."""
    parts = F.split(F.col(column), sep, -1)
    return lines.select(*[F.trim(F.get(parts, i)).try_cast(f.dataType).alias(f.name)
                          for i, f in enumerate(schema.fields)])


def parse_delimited_strings(lines: DataFrame, sep: str, names: str | list[str], column: str = "value") -> DataFrame:
    """Split lines into string columns named by a space-separated list (or a list)."""
    names = names.split() if isinstance(names, str) else names
    parts = F.split(F.col(column), sep, -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str,
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Register DataFrames as temporary views and run parameterised SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
