"""Exported CSV call files: one relational call table, or header -> value maps per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.schema import CALL_COLUMNS, CALL_HEADER_TITLES
from cdrkit.session import scratch_path
from cdrkit.sinks.files import stored_table
from cdrkit.sources.csv_text import call_rows, rows_as_maps
from cdrkit.sources.tables import read_table


def load_csv_folder(lines: DataFrame) -> DataFrame:
    """All files' data lines as rows of the eighteen named call columns (strings, unchanged)."""
    return call_rows(lines)


def load_csv_files(spark: SparkSession, path: str, charset: str = "UTF-8") -> DataFrame:
    """Every CSV export under ``path`` (one read of the whole folder) as the call table."""
    from cdrkit.session import enable_gbk
    from cdrkit.sources.csv_text import read_csv_lines
    if charset.upper() not in ("UTF-8", "UTF8"):
        enable_gbk(spark)
    return load_csv_folder(read_csv_lines(spark, path, charset))


def csv_rows_as_maps(lines: DataFrame) -> DataFrame:
    return rows_as_maps(lines)


def union_call_sources(calls: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Workbook rows and CSV rows in one raw table, duplicates kept, columns matched by name."""
    book = calls.select(F.lit("workbook").alias("origin"), F.col("source_file").alias("source"),
                        F.col("row_no").alias("position"), *CALL_COLUMNS)
    csv = csv_rows.select(F.lit("csv").alias("origin"), F.col("file_name").alias("source"),
                          F.col("line_no").alias("position"), *CALL_COLUMNS)
    return book.unionByName(csv)


def load_csv_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all files' rows to the call table in one load and return that table."""
    rows = load_csv_folder(read_table(spark, folder, "csv_lines"))
    return stored_table(rows, scratch_path(spark, "csv-table"), "overwrite")


def csv_rows_as_maps_job(spark, folder):
    return csv_rows_as_maps(read_table(spark, folder, "csv_lines"))


def union_call_sources_job(spark, folder):
    return union_call_sources(read_table(spark, folder, "call_records"),
                              load_csv_folder(read_table(spark, folder, "csv_lines")))


# --- the same results in SQL over views named after the tables -------------------
# (these assume the standard header, the only one the exports use)

_DATA = """
WITH h AS (SELECT file_name, string_split(regexp_replace(line, '^﻿', ''), ',') AS titles
           FROM csv_lines WHERE line_no = 1),
d AS (SELECT c.file_name, c.line_no, string_split(c.line, ',') AS f
      FROM csv_lines c JOIN h ON h.file_name = c.file_name
      WHERE c.line_no > 1 AND c.line <> '' AND string_split(c.line, ',') <> h.titles)
"""

LOAD_CSV_FOLDER_SQL = _DATA + "SELECT file_name, line_no, " + ", ".join(
    f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(CALL_COLUMNS)) + " FROM d"

UNION_CALL_SOURCES_SQL = _DATA + (
    "SELECT 'workbook' AS origin, source_file AS source, row_no AS position, " + ", ".join(CALL_COLUMNS)
    + " FROM call_records UNION ALL SELECT 'csv', file_name, line_no, "
    + ", ".join(f"nullif(f[{i + 1}], '')" for i in range(len(CALL_COLUMNS))) + " FROM d")


def _map_keys() -> list[str]:
    seen: dict[str, int] = {}
    keys = []
    for t in CALL_HEADER_TITLES:
        seen[t] = seen.get(t, 0) + 1
        keys.append(t if seen[t] == 1 else f"{t}_{seen[t]}")
    return keys


CSV_ROWS_AS_MAPS_SQL = _DATA + "SELECT file_name, line_no, map([" + ", ".join(
    f"'{k}'" for k in _map_keys()) + "], [" + ", ".join(
    f"nullif(f[{i + 1}], '')" for i in range(len(CALL_HEADER_TITLES))) + "]) AS fields FROM d"
