"""Relational sources read in parallel id ranges.

``id_range_predicates`` splits ``[lower, upper)`` into ``n`` strides the way a
partitioned JDBC read does: the bounds only set the stride, the first range also
takes smaller ids and nulls, the last takes every larger id, so no row is lost.
The same predicates drive a JDBC read or a filtered read of any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    if n <= 1 or upper - lower < n:
        return ["1 = 1"]
    stride = upper // n - lower // n
    preds = []
    for i in range(n):
        lo = lower + i * stride
        hi = lo + stride
        if i == 0:
            preds.append(f"{column} < {hi} OR {column} IS NULL")
        elif i == n - 1:
            preds.append(f"{column} >= {lo}")
        else:
            preds.append(f"{column} >= {lo} AND {column} < {hi}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None) -> DataFrame:
    """A table, or a ``(SELECT ...)`` subquery evaluated by the database."""
    reader = spark.read.format("jdbc").option("url", url)
    key = "query" if table_or_query.lstrip().lower().startswith("select") else "dbtable"
    reader = reader.option(key, table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int,
                          upper: int, n: int, properties: dict | None = None) -> DataFrame:
    """One JDBC query per id range, read in parallel."""
    return spark.read.jdbc(url, table, predicates=id_range_predicates(column, lower, upper, n),
                           properties=properties or {})
