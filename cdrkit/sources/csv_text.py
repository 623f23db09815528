"""Exported call CSV files held as lines (``file_name, line_no, line``).

The exports are never quoted, so a field is simply the text between commas.
Line 1 of each file is its header; a leading U+FEFF byte-order mark is dropped.
Headers reach their data lines through a join on the file name (one header row
per file, broadcast when the file count is small), never through a window over a
whole file, so one very large file does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.operators.joins import broadcast_if_small
from cdrkit.schema import CALL_COLUMNS, CALL_HEADER_TITLES
from cdrkit.sinks.scratch import stored

BOM = "﻿"


def split_fields(line: Column) -> Column:
    """Comma-separated fields, trailing empty fields kept."""
    return F.split(line, ",", -1)


def title_occurrences(titles: Column) -> Column:
    """1 for a title's first appearance in the header, 2 for its second, ..."""
    return F.transform(titles, lambda t, i: F.size(F.filter(F.slice(titles, 1, i + 1), lambda x: x == t)))


def header_names(titles: Column) -> Column:
    """Canonical call column name of each header title (null for unknown titles)."""
    pairs = []
    seen: dict[str, int] = {}
    for title, name in zip(CALL_HEADER_TITLES, CALL_COLUMNS):
        seen[title] = seen.get(title, 0) + 1
        pairs += [F.lit(f"{title}#{seen[title]}"), F.lit(name)]
    lookup = F.create_map(*pairs)
    return F.transform(F.arrays_zip(titles.alias("t"), title_occurrences(titles).alias("n")),
                       lambda z: F.try_element_at(lookup, F.concat(z["t"], F.lit("#"), z["n"].cast("string"))))


def map_keys_of(titles: Column) -> Column:
    """Header titles as map keys: a repeated title's n-th occurrence gets the suffix '_n'."""
    return F.transform(F.arrays_zip(titles.alias("t"), title_occurrences(titles).alias("n")),
                       lambda z: F.when(z["n"] == 1, z["t"]).otherwise(F.concat(z["t"], F.lit("_"), z["n"].cast("string"))))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header ``titles``, map ``keys`` and the position of each call column.

    Everything derived from the header is computed here, once per file, so the
    per-line work is only array lookups.
    """
    titles = split_fields(F.regexp_replace("line", f"^{BOM}", ""))
    headers = lines.filter(F.col("line_no") == 1).select("file_name", titles.alias("titles"))
    names = header_names(F.col("titles"))
    positions = F.array(*[F.array_position(names, c).cast("int") for c in CALL_COLUMNS])
    return headers.select("file_name", "titles", map_keys_of(F.col("titles")).alias("keys"),
                          positions.alias("positions"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header (``titles``, ``keys``, ``positions``) and split ``fields``.

    Dropped: line 1, empty lines, and lines whose fields all equal the header's.
    """
    headers = file_headers(lines)
    body = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = body.join(broadcast_if_small(headers), "file_name")
    return (joined.withColumn("fields", split_fields(F.col("line")))
            .filter(~F.coalesce(F.col("fields") == F.col("titles"), F.lit(False))))


def _nullify(c: Column) -> Column:
    return F.when(c != "", c)


def call_rows(lines: DataFrame) -> DataFrame:
    """One row of the 18 named call columns per data line; empty fields are null."""
    rows = data_lines(lines)
    cols = []
    for i, name in enumerate(CALL_COLUMNS):
        pos = F.element_at("positions", i + 1)
        cols.append(_nullify(F.when(pos > 0, F.try_element_at("fields", pos))).alias(name))
    return rows.select("file_name", "line_no", *cols)


def rows_as_maps(lines: DataFrame) -> DataFrame:
    """One header -> value map per data line (values null when empty or missing)."""
    rows = data_lines(lines)
    values = F.transform("keys", lambda _, i: _nullify(F.try_element_at("fields", (i + 1).cast("int"))))
    return rows.select("file_name", "line_no", F.map_from_arrays("keys", values).alias("fields"))


def read_csv_lines(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """Lines of every CSV file under ``path`` as (file_name, line_no, line).

    Large files are read in splits by many tasks. A line's number is its place in its
    split, shifted by the lines of the file's earlier splits. The numbered lines are stored
    once in scratch space, so that places and shifts come from the same splits.

    Lines end with a line feed, or a carriage return and a line feed. They are decoded from
    ``charset``, in which a line feed must be a single byte, as in UTF-8 and GBK. GBK needs
    the Java charset table, which :func:`cdrkit.session.enable_gbk` turns on. An empty file
    has no lines.
    """
    text = F.regexp_replace(F.decode(F.col("value").cast("binary"), charset), "\r\\z", "")
    # file names come with escapes, where a plus sign stands for itself
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = stored(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("id"), text.alias("line")), "csv-lines")
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    shifts = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(shifts, ["file", "split"]).select("file_name", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line")
