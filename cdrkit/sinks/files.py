"""File sinks: bounded delimited dumps, per-workbook CSV exports, delimited text and JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.schema import CALL_COLUMNS, CALL_HEADER_TITLES

# Values are written exactly: no trimming (Spark's CSV writer trims by default).
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Nulls are written as \N so that they stay distinct from empty text ("").
DUMP_OPTIONS = {"header": "false", "nullValue": "\\N", "escape": '"', **KEEP_SPACES}
# For tables of very many small files: on a local or mounted disk, each file would otherwise get a checksum
# file beside it, which takes longer to make than the file itself. Other file systems are not affected.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_bounded_files(df: DataFrame, path: str, max_rows: int) -> None:
    """Delimited (CSV) files of at most ``max_rows`` records each, cut only between records.

    ``maxRecordsPerFile`` rolls each task's output over to a new file, so no
    shuffle is needed. Nulls are written as \\N and empty text as "". The text \\N itself
    gets another backslash, as does any text of backslashes and an N.
    """
    marked = [F.when(F.col(name).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), F.col(name))).otherwise(F.col(name)).alias(name)
              if kind == "string" else F.col(name) for name, kind in df.dtypes]
    df.select(marked).write.mode("errorifexists").option("maxRecordsPerFile", max_rows).options(**DUMP_OPTIONS).csv(path)


def read_bounded_files(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a dump written by :func:`write_bounded_files` back with its schema."""
    rows = spark.read.schema(schema).options(**DUMP_OPTIONS).option("multiLine", "true").csv(path)
    plain = {name: F.regexp_replace(name, r"^\\(\\+N)\z", "$1") for name, kind in rows.dtypes if kind == "string"}
    return rows.withColumns(plain) if plain else rows


def file_row_counts(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows per written file (read back from the files themselves)."""
    back = read_bounded_files(spark, path, schema)
    return (back.groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("rows")))


def write_delimited(df: DataFrame, path: str, separator: str = "\u0001", mode: str = "errorifexists") -> None:
    """Fields joined by ``separator`` (nulls as empty, no trailing separator).

    Pass ``mode="overwrite"`` to replace earlier output.
    """
    line = F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, separator: str = " ", mode: str = "errorifexists") -> None:
    """One text line per row, fields joined by ``separator`` (a null keeps its place as an empty field)."""
    write_delimited(df, path, separator, mode)


def write_workbook_csvs(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One CSV per source workbook: the 18 header titles, then its rows in row order.

    Fields are quoted when they hold a comma, quote or line break; there is no
    byte-order mark. Each workbook's rows go to one task (a workbook is a bounded
    unit), written under ``source_file=<name>/``.
    """
    header = ",".join(CALL_HEADER_TITLES)
    # a name that is never null lets the writer take the rows in this order, without sorting them again
    lines = rows.select(F.coalesce("source_file", F.lit("")).alias("source_file"), "row_no",
                        F.to_csv(F.struct(*CALL_COLUMNS), {**KEEP_SPACES, "escape": '"'}).alias("value"))
    first = F.row_number().over(Window.partitionBy("source_file").orderBy("row_no")) == 1
    (lines.repartition("source_file").withColumn("value", F.concat(F.when(first, header + "\n").otherwise(""), "value"))
     .sortWithinPartitions("source_file", "row_no").select("source_file", "value")
     .write.mode(mode).options(**NO_CHECKSUM_FILES).partitionBy("source_file").text(path))


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 5000,
               max_connections: int | None = None, properties: dict | None = None) -> None:
    """Write to a relational table in batches; any write error fails the job.

    Each partition writes over its own connection in batches of ``batch_size``
    rows; ``max_connections`` caps the concurrent connections (Spark coalesces
    to that many partitions before writing).
    """
    writer = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    if max_connections:
        writer = writer.option("numPartitions", max_connections)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def stored_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back.

    Later steps then start from the stored rows, and the planner knows their true size.
    """
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
