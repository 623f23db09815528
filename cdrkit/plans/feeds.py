"""Legacy bank feeds: manifest checks, table registry checks and fixed-width conversion.

Every job here is map-only except the summaries: conversion attaches the layout
with a size-checked broadcast of the registry and never shuffles the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.operators.indexing import with_dense_index
from cdrkit.operators.joins import broadcast_if_small
from cdrkit.session import scratch_path
from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.feeds import FIELD_SEPARATOR, slice_records
from cdrkit.sources.tables import read_table

FEED_KEY = ["source", "feed_date", "table_name", "line_no"]


class FeedCheckError(RuntimeError):
    """Raised by strict checks when a feed file fails."""


def _require_none(bad: DataFrame, problem: str) -> None:
    """Fail if ``bad`` has rows, giving their number and the first of them."""
    total = bad.count()
    if total:
        raise FeedCheckError(f"{problem} for {total} files, among them {[tuple(r) for r in bad.limit(20).collect()]}")


def convert_feed(spark: SparkSession, lines: DataFrame, layouts: DataFrame,
                 squeeze_spaces: bool = False) -> tuple[DataFrame, DataFrame]:
    """(converted records, rejects) of the registered tables' fixed-width records.

    Converted text is the stripped fields joined by U+0001 (``squeeze_spaces``
    applies the legacy rule instead: records with Chinese text lose every space);
    rejects carry the reason 'length' or 'encoding'. Records of unknown tables are
    in neither.
    """
    sliced = slice_records(spark, lines, layouts, squeeze=squeeze_spaces)
    converted = (sliced.filter(F.col("status") == "ok")
                 .select(*FEED_KEY, F.array_join("fields", FIELD_SEPARATOR).alias("text")))
    rejects = (sliced.filter(F.col("status").isin("length", "encoding"))
               .select(*FEED_KEY, F.col("status").alias("reason")))
    return converted, rejects


FEED_PARTITION = ["source", "feed_date", "table_name"]


def converted_once(spark: SparkSession, lines: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`convert_feed`, from one stored conversion, so that using both results does not convert twice."""
    sliced = slice_records(spark, lines, layouts).filter("known")
    sliced = stored(sliced.select(*FEED_KEY, "status", F.array_join("fields", FIELD_SEPARATOR).alias("text")), "sliced-records")
    return (sliced.filter("status = 'ok'").select(*FEED_KEY, "text"),
            sliced.filter("status != 'ok'").select(*FEED_KEY, F.col("status").alias("reason")))


def write_converted(converted: DataFrame, rejects: DataFrame, target: str, replace: bool = True,
                    delivered: DataFrame | None = None) -> None:
    """Delimited text per source, date and table, plus the rejects.

    A rerun replaces only the (source, date, table) partitions it writes (dynamic
    partition overwrite); with ``replace=False`` it appends. ``delivered`` names partitions that
    are replaced even if nothing is left to write: their text is then one empty line,
    and their rejects one row without line number, which :func:`read_rejects` leaves out.
    """
    mode = "overwrite" if replace else "append"
    if delivered is not None:
        empty = lambda rows: delivered.select(FEED_PARTITION).distinct().join(rows, FEED_PARTITION, "left_anti")
        converted = converted.select(*FEED_PARTITION, "text").unionByName(empty(converted).withColumn("text", F.lit("")))
        rejects = rejects.unionByName(empty(rejects), allowMissingColumns=True)
    (converted.select("source", "feed_date", "table_name", "text").write
     .option("partitionOverwriteMode", "dynamic").mode(mode)
     .partitionBy("source", "feed_date", "table_name").text(f"{target}/text"))
    (rejects.write.option("partitionOverwriteMode", "dynamic").mode(mode)
     .partitionBy("source", "feed_date", "table_name").parquet(f"{target}/rejects"))


def read_rejects(spark: SparkSession, target: str) -> DataFrame:
    """The rejected records that :func:`write_converted` has stored."""
    schema = "line_no long, reason string, source string, feed_date string, table_name string"
    return spark.read.schema(schema).parquet(f"{target}/rejects").filter("line_no IS NOT NULL")


def load_feed_delivery(spark: SparkSession, files: DataFrame, lines: DataFrame, layouts: DataFrame, target: str,
                       feed_date: str | None = None, table_name: str | None = None) -> DataFrame:
    """Take in delivered feed files and report (source, feed_date, file_name, table_name, outcome, converted, rejected).

    Files of unregistered tables and files whose manifest disagrees are held back. The
    records of all others are converted once and written as text and rejects. Every file in
    the run replaces its own earlier output, even where it now has none, and no other file's. The
    report is stored last, so a file listed in ``target/loads`` has its output in place; a run that breaks
    off can simply be repeated. ``feed_date`` and ``table_name`` restrict the run.
    """
    key = ["source", "feed_date", "file_name"]
    with temporary_tables(spark):
        checked = check_known_tables(files, layouts).join(check_feed_manifests(files), key)
        if feed_date is not None:
            checked = checked.filter(F.col("feed_date") == feed_date)
        if table_name is not None:
            checked = checked.filter(F.col("table_name") == table_name)
        outcome = F.when(~F.col("known"), "unknown_table").when(F.col("status") != "ok", F.col("status")).otherwise("loaded")
        checked = stored(checked.select(*key, "table_name", outcome.alias("outcome")), "checked-files")
        loaded = checked.filter("outcome = 'loaded'").select(FEED_PARTITION).distinct()
        converted, rejects = converted_once(spark, lines.join(loaded, FEED_PARTITION, "left_semi"), layouts)
        write_converted(converted, rejects, target, delivered=checked)
        both = converted.select(*FEED_PARTITION, F.lit(True).alias("ok")).unionByName(rejects.select(*FEED_PARTITION, F.lit(False).alias("ok")))
        counts = both.groupBy(FEED_PARTITION).agg(F.count_if("ok").alias("converted"), F.count_if(~F.col("ok")).alias("rejected"))
        count = lambda name: F.when(F.col("outcome") == "loaded", F.coalesce(name, F.lit(0))).otherwise(0).cast("long").alias(name)
        report = checked.join(counts, FEED_PARTITION, "left").select(*key, "table_name", "outcome", count("converted"), count("rejected"))
        report = stored(report, "delivery-report", keep=True)
    (report.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(key).parquet(f"{target}/loads"))
    return report


def feed_audit_summary(spark: SparkSession, lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per feed file: records, whether the table is known, and good / bad-length / bad-encoding counts."""
    sliced = slice_records(spark, lines, layouts)
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(n)
              for s, n in (("ok", "good"), ("length", "bad_length"), ("encoding", "bad_encoding"))]
    return (sliced.groupBy("source", "feed_date", "table_name")
            .agg(F.max("known").alias("known"), F.count(F.lit(1)).alias("records"), *counts))


def check_feed_manifests(files: DataFrame, strict: bool = False) -> DataFrame:
    """One status per data file: ok, missing, empty, name_mismatch or size_mismatch."""
    dat = files.filter(F.col("kind") == "dat").select(
        "source", "feed_date", "file_name", "size_bytes",
        F.regexp_replace("file_name", r"\.dat$", ".flg").alias("_flg"))
    flg = files.filter(F.col("kind") == "flg").select(
        "source", "feed_date", F.col("file_name").alias("_flg"),
        F.regexp_replace("first_line", "\r$", "").alias("_line"), F.lit(True).alias("_found"))
    joined = dat.join(flg, ["source", "feed_date", "_flg"], "left")
    line = F.col("_line")
    name = F.substring_index(line, " ", 1)
    size = F.when(F.instr(line, " ") > 0, F.expr("substring(_line, instr(_line, ' ') + 1)")).otherwise("")
    status = (F.when(F.col("_found").isNull(), "missing")
              .when(line.isNull() | (line == ""), "empty")
              .when(name != F.col("file_name"), "name_mismatch")
              .when(size != F.col("size_bytes").cast("string"), "size_mismatch")
              .otherwise("ok"))
    result = joined.select("source", "feed_date", "file_name", status.alias("status"))
    if strict:
        _require_none(result.filter(F.col("status") != "ok"), "manifest check failed")
    return result


def table_of_file(name_col: str = "file_name") -> F.Column:
    """File name up to (not including) its last '_', or the whole name without one."""
    name = F.col(name_col)
    return F.when(name.contains("_"), F.regexp_extract(name, r"^(.*)_[^_]*$", 1)).otherwise(name)


def check_known_tables(files: DataFrame, layouts: DataFrame, strict: bool = False) -> DataFrame:
    """Whether each data file's table (its name up to the last '_') is in the registry."""
    registry = broadcast_if_small(layouts.select("table_name").distinct()
                                  .withColumn("known", F.lit(True)))
    dat = files.filter(F.col("kind") == "dat").select("source", "feed_date", "file_name",
                                                      table_of_file().alias("table_name"))
    result = (dat.join(registry, "table_name", "left")
              .select("source", "feed_date", "file_name", "table_name",
                      F.coalesce("known", F.lit(False)).alias("known")))
    if strict:
        _require_none(result.filter(~F.col("known")), "unknown tables")
    return result


def file_catalog(files: DataFrame, keyword: str = "", suffixes: Sequence[str] = (".dat", ".flg")) -> DataFrame:
    """Non-empty files matching keyword and suffixes (case-insensitive), numbered in name order."""
    name = F.lower(F.col("file_name"))
    ends = F.lit(False)
    for s in suffixes:
        ends = ends | name.endswith(s.lower())
    kept = files.filter((F.col("size_bytes") > 0) & name.contains(keyword.lower()) & ends)
    numbered = with_dense_index(kept.select("source", "feed_date", "file_name", "size_bytes"),
                                ["file_name", "source", "feed_date"], "_i")
    return numbered.select("source", "feed_date", "file_name", "size_bytes",
                           (F.col("_i") + 1).alias("seq"))


# --- jobs over a folder of tables --------------------------------------------------

def convert_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the converted text and the rejects, and return the converted records with their line numbers."""
    converted, rejects = converted_once(spark, read_table(spark, folder, "feed_lines"), read_table(spark, folder, "feed_layouts"))
    write_converted(converted, rejects, scratch_path(spark, "feed-text"))
    return converted


def load_feed_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take in everything that was delivered."""
    tables = [read_table(spark, folder, name) for name in ("feed_files", "feed_lines", "feed_layouts")]
    return load_feed_delivery(spark, *tables, scratch_path(spark, "feed-delivery"))


def feed_audit_summary_job(spark, folder):
    return feed_audit_summary(spark, read_table(spark, folder, "feed_lines"),
                              read_table(spark, folder, "feed_layouts"))


def check_feed_manifests_job(spark, folder):
    return check_feed_manifests(read_table(spark, folder, "feed_files"))


def check_known_tables_job(spark, folder):
    return check_known_tables(read_table(spark, folder, "feed_files"),
                              read_table(spark, folder, "feed_layouts"))


def file_catalog_job(spark, folder):
    return file_catalog(read_table(spark, folder, "feed_files"))


# --- the same results in SQL over views named after the tables -------------------

CHECK_FEED_MANIFESTS_SQL = """
WITH d AS (SELECT source, feed_date, file_name, size_bytes,
                  regexp_replace(file_name, '\\.dat$', '.flg') AS flg FROM feed_files WHERE kind = 'dat'),
f AS (SELECT source, feed_date, file_name AS flg, regexp_replace(first_line, '\\r$', '') AS line
      FROM feed_files WHERE kind = 'flg')
SELECT d.source, d.feed_date, d.file_name,
       CASE WHEN f.flg IS NULL THEN 'missing'
            WHEN f.line IS NULL OR f.line = '' THEN 'empty'
            WHEN split_part(f.line, ' ', 1) <> d.file_name THEN 'name_mismatch'
            WHEN (CASE WHEN strpos(f.line, ' ') > 0 THEN substr(f.line, strpos(f.line, ' ') + 1) ELSE '' END)
                 <> CAST(d.size_bytes AS VARCHAR) THEN 'size_mismatch'
            ELSE 'ok' END AS status
FROM d LEFT JOIN f ON f.source = d.source AND f.feed_date = d.feed_date AND f.flg = d.flg
"""

CHECK_KNOWN_TABLES_SQL = """
WITH d AS (SELECT source, feed_date, file_name,
                  CASE WHEN contains(file_name, '_') THEN regexp_extract(file_name, '^(.*)_[^_]*$', 1)
                       ELSE file_name END AS table_name
           FROM feed_files WHERE kind = 'dat')
SELECT source, feed_date, file_name, table_name,
       table_name IN (SELECT table_name FROM feed_layouts) AS known
FROM d
"""

FILE_CATALOG_SQL = """
SELECT source, feed_date, file_name, size_bytes,
       row_number() OVER (ORDER BY file_name, source, feed_date) AS seq
FROM feed_files
WHERE size_bytes > 0 AND (suffix(lower(file_name), '.dat') OR suffix(lower(file_name), '.flg'))
"""
