"""Tower statistics: which cells the calls used, how often, and where those towers are.

Each job classifies the subscriber's carrier, aggregates calls per statement,
cell and carrier, and only then joins the (much smaller) aggregate to the tower
list, so the join input shrinks before any shuffle of the tower side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.functions.carriers import carrier_sql_case
from cdrkit.functions.ids import stable_id, stable_id_sql
from cdrkit.functions.parsing import code_or_null
from cdrkit.operators.calls import cell_and_carrier, without_data_sessions
from cdrkit.operators.indexing import with_dense_index
from cdrkit.session import scratch_path
from cdrkit.sinks.files import stored_table
from cdrkit.sources.tables import read_table

TOWER_KEYS = ["station_code", "plot_code", "operator"]


def tower_side(towers: DataFrame) -> DataFrame:
    """Towers renamed to the output vocabulary (ac -> station_code, ci -> plot_code, mnc -> operator)."""
    return towers.select(
        F.col("id").alias("tower_id"), F.col("ac").alias("station_code"),
        F.col("ci").alias("plot_code"), F.col("mnc").cast("int").alias("operator"),
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"),
        F.col("address").alias("station_place"))


def station_frequency(calls: DataFrame, towers: DataFrame, number_col: str = "user_number",
                      how: str = "left", ticket_col: str = "source_file") -> DataFrame:
    """Calls per (statement, cell, carrier) with the matching towers' location.

    ``how='left'`` keeps groups without a tower (location null); ``'inner'`` drops
    them. A group matching several towers gives one row per tower. Ids are derived
    from the group key and tower id, so reruns and retries give the same ids.
    """
    groups = (cell_and_carrier(without_data_sessions(calls), number_col, ticket_col)
              .groupBy("ticket_id", *TOWER_KEYS)
              .agg(F.count(F.lit(1)).alias("call_num")))
    joined = groups.join(tower_side(towers), TOWER_KEYS, how)
    return joined.select(
        stable_id("ticket_id", *TOWER_KEYS, "tower_id").alias("station_frequency_id"),
        "ticket_id", "station_code", "plot_code", "operator", "call_num",
        "latitude", "longitude", "station_place")


def base_stations(calls: DataFrame, towers: DataFrame, number_col: str = "user_number",
                  how: str = "left") -> DataFrame:
    """Distinct (carrier, cell) seen in calls, one row per matching tower."""
    cells = cell_and_carrier(without_data_sessions(calls), number_col, None).distinct()
    joined = cells.join(tower_side(towers), TOWER_KEYS, how)
    return joined.select(
        stable_id(*TOWER_KEYS, "tower_id").alias("base_station_id"),
        "plot_code", "station_code", "operator", "latitude", "longitude", "station_place")


def towers_any_carrier(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Every candidate tower of each cell seen in calls, matching area and cell only."""
    cells = (calls.select(code_or_null("lai").alias("station_code"),
                          code_or_null("ci").alias("plot_code"))
             .filter(F.col("station_code").isNotNull() & F.col("plot_code").isNotNull())
             .groupBy("station_code", "plot_code").agg(F.count(F.lit(1)).alias("calls")))
    return (cells.join(tower_side(towers), ["station_code", "plot_code"], "inner")
            .select("station_code", "plot_code", "tower_id", "operator", "latitude",
                    "longitude", "station_place", "calls"))


def carrier_area_grid(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """Voice/SMS call counts for every (tower area, tower carrier) pair, zero-filled.

    The carrier set is a scalar subquery (MNC codes are at most three digits, so
    the list is bounded); each area row expands it, which avoids a cross join.
    """
    carriers = towers.select(F.sort_array(F.collect_set(F.col("mnc").cast("int")))).scalar()
    grid = (towers.select(F.col("ac").alias("station_code")).distinct()
            .select("station_code", F.explode(carriers).alias("operator")))
    counts = (cell_and_carrier(without_data_sessions(calls), ticket_col=None)
              .filter(F.col("station_code").isNotNull())
              .groupBy("station_code", "operator").agg(F.count(F.lit(1)).alias("calls")))
    return (grid.join(counts, ["station_code", "operator"], "left")
            .select("station_code", "operator",
                    F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls")))


def unknown_cells(calls: DataFrame, towers: DataFrame) -> DataFrame:
    """(cell, carrier) groups of voice/SMS calls with no tower in the list, with call counts."""
    groups = (cell_and_carrier(without_data_sessions(calls), ticket_col=None)
              .filter(F.col("station_code").isNotNull() & F.col("plot_code").isNotNull())
              .groupBy(*TOWER_KEYS).agg(F.count(F.lit(1)).alias("calls")))
    return groups.join(tower_side(towers).select(*TOWER_KEYS), TOWER_KEYS, "left_anti")


def attach_towers_by_position(rows: DataFrame, towers: DataFrame) -> DataFrame:
    """Pair each workbook row with the tower whose 1-based position (by id) equals its row_no.

    Rows past the end of the tower list get nulls and ``overflow = true``. The
    tower numbering is a distributed dense index, not a global window.
    """
    numbered = with_dense_index(towers.select("id", "lat", "lng", "address"), ["id"], "position")
    side = numbered.select(
        (F.col("position") + 1).cast("int").alias("row_no"),
        F.col("lng").cast("string").alias("longitude"),
        F.col("lat").cast("string").alias("latitude"),
        F.col("address").alias("station_place"),
        F.lit(True).alias("_matched"))
    joined = rows.select("source_file", "row_no").join(side, "row_no", "left")
    return joined.select("source_file", "row_no", "longitude", "latitude", "station_place",
                         F.col("_matched").isNull().alias("overflow"))


# --- jobs over a folder of tables -------------------------------------------

def station_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the calls per cell to the tower-frequency table and return that table."""
    rows = station_frequency(read_table(spark, folder, "call_records"), read_table(spark, folder, "towers"))
    return stored_table(rows, scratch_path(spark, "station-frequency"), "append")


def base_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the towers seen to their table and return that table."""
    rows = base_stations(read_table(spark, folder, "call_records"), read_table(spark, folder, "towers"))
    return stored_table(rows, scratch_path(spark, "base-stations"), "append")


def towers_any_carrier_job(spark: SparkSession, folder: str) -> DataFrame:
    return towers_any_carrier(read_table(spark, folder, "call_records"),
                              read_table(spark, folder, "towers"))


def carrier_area_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_area_grid(read_table(spark, folder, "call_records"),
                             read_table(spark, folder, "towers"))


def unknown_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_cells(read_table(spark, folder, "call_records"),
                         read_table(spark, folder, "towers"))


def attach_towers_by_position_job(spark: SparkSession, folder: str) -> DataFrame:
    return attach_towers_by_position(read_table(spark, folder, "call_records"),
                                     read_table(spark, folder, "towers"))


# --- the same results in SQL over views named after the tables ---------------

def _code(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,18}}') THEN CAST({col} AS BIGINT) END"


_VOICE_CELLS = f"""
  SELECT source_file AS ticket_id, {_code('lai')} AS station_code, {_code('ci')} AS plot_code,
         {carrier_sql_case('user_number')} AS operator
  FROM call_records WHERE record_type_two IS NOT NULL AND record_type_two <> 'GPRS'"""

STATION_FREQUENCY_SQL = f"""
WITH v AS ({_VOICE_CELLS}),
g AS (SELECT ticket_id, station_code, plot_code, operator, count(*) AS call_num
      FROM v GROUP BY ticket_id, station_code, plot_code, operator)
SELECT {stable_id_sql('g.ticket_id', 'g.station_code', 'g.plot_code', 'g.operator', 't.id')}
         AS station_frequency_id,
       g.ticket_id, g.station_code, g.plot_code, CAST(g.operator AS INTEGER) AS operator,
       g.call_num, t.lat AS latitude, t.lng AS longitude, t.address AS station_place
FROM g LEFT JOIN towers t ON t.ac = g.station_code AND t.ci = g.plot_code AND t.mnc = g.operator
"""

BASE_STATIONS_SQL = f"""
WITH v AS ({_VOICE_CELLS}),
d AS (SELECT DISTINCT operator, station_code, plot_code FROM v)
SELECT {stable_id_sql('d.station_code', 'd.plot_code', 'd.operator', 't.id')} AS base_station_id,
       d.plot_code, d.station_code, CAST(d.operator AS INTEGER) AS operator,
       t.lat AS latitude, t.lng AS longitude, t.address AS station_place
FROM d LEFT JOIN towers t ON t.ac = d.station_code AND t.ci = d.plot_code AND t.mnc = d.operator
"""

TOWERS_ANY_CARRIER_SQL = f"""
WITH c AS (SELECT {_code('lai')} AS station_code, {_code('ci')} AS plot_code FROM call_records),
g AS (SELECT station_code, plot_code, count(*) AS calls FROM c
      WHERE station_code IS NOT NULL AND plot_code IS NOT NULL GROUP BY station_code, plot_code)
SELECT g.station_code, g.plot_code, t.id AS tower_id, t.mnc AS operator, t.lat AS latitude,
       t.lng AS longitude, t.address AS station_place, g.calls
FROM g JOIN towers t ON t.ac = g.station_code AND t.ci = g.plot_code
"""

CARRIER_AREA_GRID_SQL = f"""
WITH v AS ({_VOICE_CELLS}),
g AS (SELECT station_code, operator, count(*) AS calls FROM v GROUP BY station_code, operator),
grid AS (SELECT a.ac AS station_code, m.mnc AS operator
         FROM (SELECT DISTINCT ac FROM towers) a, (SELECT DISTINCT mnc FROM towers) m)
SELECT grid.station_code, CAST(grid.operator AS INTEGER) AS operator,
       CAST(coalesce(g.calls, 0) AS BIGINT) AS calls
FROM grid LEFT JOIN g ON g.station_code = grid.station_code AND g.operator = grid.operator
"""

UNKNOWN_CELLS_SQL = f"""
WITH v AS ({_VOICE_CELLS})
SELECT station_code, plot_code, CAST(operator AS INTEGER) AS operator, count(*) AS calls
FROM v
WHERE station_code IS NOT NULL AND plot_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM towers t WHERE t.ac = v.station_code AND t.ci = v.plot_code
                  AND t.mnc = v.operator)
GROUP BY station_code, plot_code, operator
"""

ATTACH_TOWERS_BY_POSITION_SQL = """
WITH n AS (SELECT row_number() OVER (ORDER BY id) AS pos, lat, lng, address FROM towers)
SELECT r.source_file, r.row_no, CAST(n.lng AS VARCHAR) AS longitude,
       CAST(n.lat AS VARCHAR) AS latitude, n.address AS station_place, n.pos IS NULL AS overflow
FROM call_records r LEFT JOIN n ON n.pos = r.row_no
"""
