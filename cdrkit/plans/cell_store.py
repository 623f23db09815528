"""Jobs over the stored wide-column call table (``call_cells``) and its pending puts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.operators import cells as C
from cdrkit.session import scratch_path
from cdrkit.sources.tables import read_table


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_cells")


def upsert_cells_job(spark, folder):
    return write_upserted(spark, _cells(spark, folder), read_table(spark, folder, "cell_updates"),
                          scratch_path(spark, "upserted-cells"))


def scan_key_range_job(spark, folder): return C.scan_key_range(_cells(spark, folder))
def scan_columns_job(spark, folder): return C.scan_columns(_cells(spark, folder))
def filter_by_column_job(spark, folder): return C.filter_by_column(_cells(spark, folder))


def filter_all_job(spark, folder):
    return C.filter_all(_cells(spark, folder),
                        [("cf:record_type_two", "=", "语音"), ("cf:event_type_one", "=", "主叫")])


def page_rows_job(spark, folder): return C.page_rows(_cells(spark, folder))
def first_matching_row_job(spark, folder): return C.first_matching_row(_cells(spark, folder))
def count_cell_rows_job(spark, folder): return C.count_cell_rows(_cells(spark, folder))
def cell_values_joined_job(spark, folder): return C.cell_values_joined(_cells(spark, folder))
def split_points_job(spark, folder): return C.split_points(_cells(spark, folder))
def approx_split_points_job(spark, folder): return C.approx_split_points(_cells(spark, folder))


def write_upserted(spark: SparkSession, cells: DataFrame, updates: DataFrame, target: str) -> DataFrame:
    """Write the merged table to ``target`` (never the input's own location) and return it."""
    C.upsert_cells(cells, updates).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_cells_by_range(cells: DataFrame, target: str, splits=C.PRESET_SPLITS, mode: str = "errorifexists",
                         partitions: int | None = None) -> None:
    """Write cells partitioned by their key range, sorted by key inside each file.

    Tasks get equal shares of the keys in order, so a range that holds most keys is
    written by several tasks. Spark chooses their number unless ``partitions`` does.
    ``mode`` is a Spark save mode; pass ``"overwrite"`` to replace an existing table.
    """
    from cdrkit.functions.keys import range_index
    ranged = cells.withColumn("range_id", range_index("row_key", list(splits)))
    spread = ranged.repartitionByRange(partitions, "row_key") if partitions else ranged.repartitionByRange("row_key")
    (spread.sortWithinPartitions("range_id", "row_key")
     .write.mode(mode).partitionBy("range_id").parquet(target))


def assign_key_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Range ids of the distinct keys, after writing the cells partitioned by range."""
    target = scratch_path(spark, "cells-by-range")
    write_cells_by_range(_cells(spark, folder), target)
    return spark.read.parquet(target).select("row_key", F.col("range_id").cast("int")).distinct()


# --- the same results in SQL over views named after the tables -------------------

_CURRENT = """(SELECT row_key, family, qualifier, value, version FROM call_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                             ORDER BY version DESC, value DESC) = 1)"""

UPSERT_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, 0 AS put FROM call_cells UNION ALL SELECT *, 1 AS put FROM cell_updates)
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                           ORDER BY version DESC, put DESC, value DESC) = 1
"""

SCAN_KEY_RANGE_SQL = f"SELECT * FROM {_CURRENT} WHERE row_key >= '139' AND row_key < '140'"

SCAN_COLUMNS_SQL = f"""SELECT * FROM {_CURRENT}
WHERE family = 'cf' AND qualifier IN ('user_number', 'other_number')"""

FILTER_BY_COLUMN_SQL = f"""
WITH cur AS {_CURRENT}
SELECT * FROM cur WHERE row_key IN (SELECT row_key FROM cur WHERE family = 'cf'
                                    AND qualifier = 'call_duration' AND value > '88')
   OR row_key NOT IN (SELECT row_key FROM cur WHERE family = 'cf' AND qualifier = 'call_duration')
"""

FILTER_ALL_SQL = f"""
WITH cur AS {_CURRENT}
SELECT * FROM cur
WHERE row_key IN (SELECT row_key FROM cur WHERE family = 'cf' AND qualifier = 'record_type_two' AND value = '语音')
  AND row_key IN (SELECT row_key FROM cur WHERE family = 'cf' AND qualifier = 'event_type_one' AND value = '主叫')
"""

PAGE_ROWS_SQL = f"""
WITH cur AS {_CURRENT}
SELECT * FROM cur WHERE row_key IN (SELECT DISTINCT row_key FROM cur ORDER BY row_key LIMIT 10)
"""

FIRST_MATCHING_ROW_SQL = f"""
WITH cur AS {_CURRENT}
SELECT * FROM cur WHERE row_key = (SELECT min(row_key) FROM cur WHERE family = 'cf'
                                   AND qualifier = 'record_type_two' AND value = 'GPRS')
"""

COUNT_CELL_ROWS_SQL = """
SELECT count(DISTINCT row_key) AS rows, count(*) AS cells,
       (SELECT count(*) FROM (SELECT DISTINCT row_key, family, qualifier FROM call_cells)) AS current_cells
FROM call_cells
"""

CELL_VALUES_JOINED_SQL = f"""
SELECT row_key, count(*) AS cell_count, string_agg(value, ' ' ORDER BY family, qualifier) AS joined
FROM {_CURRENT} GROUP BY row_key
"""

SPLIT_POINTS_SQL = """
WITH k AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS i
           FROM (SELECT DISTINCT row_key FROM call_cells)),
s AS (SELECT count(*) // 16 AS step, count(*) AS n FROM k)
SELECT CAST(i // step AS INTEGER) AS seq, row_key AS split_key FROM k, s
WHERE step > 0 AND i > 0 AND i % step = 0 AND i // step <= 15 AND i < n
"""

ASSIGN_KEY_RANGES_SQL = "SELECT row_key, CAST(" + " + ".join(
    f"CAST(row_key >= '{s}' AS INTEGER)" for s in C.PRESET_SPLITS) + \
    " AS INTEGER) AS range_id FROM (SELECT DISTINCT row_key FROM call_cells)"
