"""Text, CSV and folder readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.session import enable_gbk


def read_lines_charset(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """One row per line, decoded from ``charset`` (``read.text`` keeps the raw bytes)."""
    if charset.upper() not in ("UTF-8", "UTF8"):
        enable_gbk(spark)
    return spark.read.text(path).select(F.decode(F.col("value").cast("binary"), charset).alias("value"))


def read_csv_named(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Headed CSV files, header skipped, empty fields as null, columns renamed by position."""
    return spark.read.option("header", "true").option("nullValue", "").csv(path).toDF(*names)


def read_csv_strings(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """Headed CSV files as an all-string table named by the header (repeated titles get an index)."""
    if charset.upper() not in ("UTF-8", "UTF8"):
        enable_gbk(spark)
    return spark.read.option("header", "true").option("encoding", charset).csv(path)


def read_csv_maps(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """Each data line of every CSV file as one header -> value map."""
    from cdrkit.sources.csv_text import read_csv_lines, rows_as_maps
    if charset.upper() not in ("UTF-8", "UTF8"):
        enable_gbk(spark)
    return rows_as_maps(read_csv_lines(spark, path, charset))


def file_catalog(spark: SparkSession, path: str, recursive: bool = False, keyword: str = "",
                 suffixes: Sequence[str] = (".xls", ".xlsx")) -> DataFrame:
    """Non-empty files under ``path`` whose names contain ``keyword`` and end with a suffix
    (both case-insensitive), in name order, without reading their contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
             .load(path).select("path", "length", "modificationTime"))
    name = F.lower(F.element_at(F.split("path", "/"), -1))
    ends = F.lit(False)
    for s in suffixes:
        ends = ends | name.endswith(s.lower())
    return (files.filter((F.col("length") > 0) & name.contains(keyword.lower()) & ends)
            .withColumn("file_name", F.element_at(F.split("path", "/"), -1)).orderBy("file_name", "path"))


def read_feed_folder(spark: SparkSession, path: str, source: str = "") -> DataFrame:
    """Records of every data file ``<table>_<date>.dat`` under ``path``, undecoded, as conversion jobs take them.

    ``line_no`` rises within a file and tells its records apart; it leaves gaps.
    """
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)_([^_]*)\.dat$", 1)
    date = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)_([^_]*)\.dat$", 2)
    lines = spark.read.option("pathGlobFilter", "*_*.dat").option("recursiveFileLookup", "true").text(path)
    return lines.select(F.lit(source).alias("source"), date.alias("feed_date"), name.alias("table_name"),
                        F.monotonically_increasing_id().alias("line_no"), F.col("value").cast("binary").alias("line"))


def read_feed(spark: SparkSession, root: str, date: str, table: str, layouts: DataFrame,
              charset: str = "GBK") -> DataFrame:
    """A dated fixed-width feed file set (``root/date/table_date.dat``) cut by the table's registered layout."""
    from cdrkit.sources.feeds import read_fixed_width
    widths = (layouts.filter(F.col("table_name") == table).select("widths").limit(2).collect())
    if len(widths) != 1:
        raise KeyError(f"table {table!r} is not registered exactly once in the layout registry")
    return read_fixed_width(spark, f"{root.rstrip('/')}/{date}/{table}_{date}.dat", [int(w) for w in widths[0][0].split(":")], charset)
