"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cdrkit.session import scratch_path

#: Deletes the shuffle files of a query when it ends, not when the driver happens to collect its garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: For each open :func:`temporary_tables`, the tables to delete at its end.
_temporary: list[list[str]] = []


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to shared scratch space and read it back.

    This cuts the lineage (a lost executor costs one re-read, not the work
    before it) and gives the planner the table's true size, so it broadcasts a
    side only when that side is small. Inside :func:`temporary_tables` the table
    goes at its end; with ``keep`` it outlives the innermost one.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if len(_temporary) > keep:
        _temporary[-1 - keep].append(path)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside, once the block is left."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
