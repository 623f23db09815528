"""Movement analysis of phones seen in network cells: copied SIM cards, homes and workplaces, and companions.

Sightings have a ``number``, a time ``seen_at`` and a cell (``lai``, ``ci``).
Repeated rows never matter, and rows with a null are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

SIGHTING = ["number", "seen_at", "lai", "ci"]
EARTH_RADIUS_KM = 6371.0
#: MinHash signatures: numbers that agree in all four minima of any of the 30 bands are compared.
BANDS, ROWS = 30, 4


def distinct_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.select(SIGHTING).dropna().distinct()


def cell_places(towers: DataFrame) -> DataFrame:
    """(lai, ci, lat, lng): each cell's tower with the smallest id, of those with valid coordinates."""
    valid = towers.filter(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
    best = valid.groupBy(F.col("ac").alias("lai"), "ci").agg(F.min(F.struct("id", "lat", "lng")).alias("tower"))
    return best.select("lai", "ci", "tower.lat", "tower.lng")


def next_sightings(rows: DataFrame) -> DataFrame:
    """Add ``next``: the number's next row in order of time and cell, null for its last one.

    Rows are paired within each hour, and the last row of an hour with the first of the
    number's next hour, so one busy number is spread over many tasks.
    """
    names = [*SIGHTING[1:], *[name for name in rows.columns if name not in SIGHTING]]
    row, hour = F.struct(*names), F.date_trunc("HOUR", "seen_at").alias("_hour")
    rows = rows.select("*", hour)
    within = Window.partitionBy("number", "_hour").orderBy("seen_at", "lai", "ci")
    hours = rows.groupBy("number", "_hour").agg(F.min(row).alias("_first"))
    hours = hours.select("number", "_hour", F.lead("_first").over(Window.partitionBy("number").orderBy("_hour")).alias("_later"))
    paired = rows.withColumn("_next", F.lead(row).over(within)).join(hours, ["number", "_hour"])
    return paired.withColumn("next", F.coalesce("_next", "_later")).drop("_hour", "_next", "_later")


def great_circle_km(lat_a, lng_a, lat_b, lng_b) -> F.Column:
    """Distance on a sphere by the haversine formula, which is exact for near places too."""
    lat_a, lng_a, lat_b, lng_b = (F.radians(F.col(c)) for c in (lat_a, lng_a, lat_b, lng_b))
    square = lambda x: F.sin(x / 2) * F.sin(x / 2)
    h = square(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * square(lng_b - lng_a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def impossible_travel(sightings: DataFrame, towers: DataFrame, min_km: float = 50, max_kmh: float = 400) -> DataFrame:
    """Neighbouring sightings of a number at least ``min_km`` apart that need more than ``max_kmh``.

    Two such places at the same moment count too. Sightings in cells without a known place are left out.
    """
    located = distinct_sightings(sightings).join(cell_places(towers), ["lai", "ci"])
    pairs = next_sightings(located).filter("next IS NOT NULL")
    pairs = pairs.withColumn("distance_km", great_circle_km("lat", "lng", "next.lat", "next.lng"))
    hours = F.timestamp_diff("MICROSECOND", F.col("seen_at"), F.col("next.seen_at")) / 3.6e9
    found = pairs.filter((F.col("distance_km") >= min_km) & (F.col("distance_km") > max_kmh * hours))
    return found.select("number", F.col("seen_at").alias("from_at"), F.col("lai").alias("from_lai"), F.col("ci").alias("from_ci"),
                        F.col("next.seen_at").alias("to_at"), F.col("next.lai").alias("to_lai"), F.col("next.ci").alias("to_ci"),
                        "distance_km")


def home_and_work_cells(sightings: DataFrame) -> DataFrame:
    """For each number, the cell of most nights (22 to 6 o'clock) and of most working days (Monday to Friday, 9 to 17).

    Hours after midnight belong to the night before. Ties go to the cell with more
    sightings of that kind, then to the smaller ``lai``, then to the smaller ``ci``.
    """
    hour, date = F.hour("seen_at"), F.to_date("seen_at")
    night = F.when(hour >= 22, date).when(hour < 6, F.date_sub(date, 1))
    work = F.when(F.weekday("seen_at").between(0, 4) & (hour >= 9) & (hour < 17), date)
    kinds = F.array(F.struct(F.lit("home").alias("kind"), night.alias("day")), F.struct(F.lit("work").alias("kind"), work.alias("day")))
    rows = distinct_sightings(sightings).select("number", "lai", "ci", F.explode(kinds).alias("of")).filter("of.day IS NOT NULL")
    days = rows.groupBy("number", "lai", "ci", "of").agg(F.count("*").alias("seen"))
    cells = days.groupBy("number", "lai", "ci", "of.kind").agg(F.count("*").alias("days"), F.sum("seen").alias("seen"))
    # turning the bits of a number around turns its order around
    rank = F.struct("days", "seen", F.bitwise_not("lai").alias("lai"), F.bitwise_not("ci").alias("ci"))
    best = cells.groupBy("number").agg(*[F.max(F.when(F.col("kind") == kind, rank)).alias(kind) for kind in ("home", "work")])
    cell = lambda kind: [F.bitwise_not(F.col(f"{kind}.{part}")).alias(f"{kind}_{part}") for part in ("lai", "ci")]
    count = lambda kind, name: F.coalesce(F.col(f"{kind}.days"), F.lit(0)).cast("long").alias(name)
    return best.select("number", *cell("home"), count("home", "home_nights"), *cell("work"), count("work", "work_days"))


def nearest_places(sightings: DataFrame, towers: DataFrame) -> DataFrame:
    """Sightings in cells without a known place, with ``before`` and ``after``: where the number was last and next seen.

    A place has a time ``at`` in microseconds and ``lat`` and ``lng``. One at the same moment counts
    as before. Each hour of a number is searched alone, then the hours around it give what it lacks,
    so one busy number is spread over many tasks.
    """
    at = F.unix_micros(F.col("seen_at").cast("timestamp")).alias("at")
    rows = distinct_sightings(sightings).join(cell_places(towers), ["lai", "ci"], "left").select(
        "number", F.date_trunc("HOUR", "seen_at").alias("hour"), at, "lai", "ci", "lat", "lng")
    known = rows.filter("lat IS NOT NULL").groupBy("number", "hour", "at").agg(F.min(F.struct("lai", "ci", "lat", "lng")).alias("cell"))
    known = known.select("number", "hour", "at", F.lit(None).cast("long").alias("lai"), F.lit(None).cast("long").alias("ci"),
                         F.struct("at", "cell.lat", "cell.lng").alias("place"))
    rows = rows.filter("lat IS NULL").select("number", "hour", "at", "lai", "ci").unionByName(known, allowMissingColumns=True)
    inside, around = Window.partitionBy("number", "hour").orderBy("at"), Window.partitionBy("number").orderBy("hour")
    hours = rows.groupBy("number", "hour").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    hours = hours.select("number", "hour", F.last("last", True).over(around.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
                         F.first("first", True).over(around.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    found = (rows.withColumn("before", F.last("place", True).over(inside.rangeBetween(Window.unboundedPreceding, 0)))
             .withColumn("after", F.first("place", True).over(inside.rangeBetween(1, Window.unboundedFollowing))))
    return found.filter("place IS NULL").join(hours, ["number", "hour"]).select(
        "number", "at", "lai", "ci", F.coalesce("before", "_earlier").alias("before"), F.coalesce("after", "_later").alias("after"))


def place_unknown_cells(sightings: DataFrame, towers: DataFrame, max_minutes: float = 60) -> DataFrame:
    """(lai, ci, lat, lng, clues, phones): where cells without a known place probably stand.

    Each sighting there gives up to two clues: the place where the same number was last seen, and
    where it was seen next, if at most ``max_minutes`` away. Of several known cells at one
    moment the smallest counts. The estimate is the median of the clues, for latitude and longitude
    alone. Cells without a clue are left out.
    """
    near = nearest_places(sightings, towers).select("number", "at", "lai", "ci", F.explode(F.array("before", "after")).alias("clue"))
    near = near.filter(F.abs(F.col("clue.at") - F.col("at")) <= max_minutes * 60e6)
    return near.groupBy("lai", "ci").agg(F.median("clue.lat").alias("lat"), F.median("clue.lng").alias("lng"),
                                         F.count("*").alias("clues"), F.count_distinct("number").alias("phones"))


def co_located_numbers(sightings: DataFrame, threshold: float = 0.5, min_slots: int = 5) -> DataFrame:
    """(number_a, number_b, shared): numbers that share most of their slots, a slot being a cell in one hour.

    Likeness is shared slots over all slots of both. Numbers with fewer than
    ``min_slots`` slots are left out. Pairs are found by signatures, the smallest hashes of
    each number's slots, so no slot lists its numbers, however many it has. Found pairs
    are then counted exactly. Of pairs at least 0.1 above ``threshold``, about one in a hundred is missed.
    """
    with temporary_tables(sightings.sparkSession):
        rows = sightings.select(SIGHTING).dropna()
        rows = rows.select("number", F.xxhash64("lai", "ci", F.date_trunc("HOUR", "seen_at")).alias("slot"))
        slots = stored(rows.distinct(), "number-slots")
        minima = [F.min(F.xxhash64(F.lit(i), "slot")).alias(f"m{i}") for i in range(BANDS * ROWS)]
        signed = slots.groupBy("number").agg(F.count("*").alias("n"), *minima).filter(F.col("n") >= min_slots)
        signed = stored(signed.select("number", "n", F.array(*[f"m{i}" for i in range(BANDS * ROWS)]).alias("signature")), "signatures")
        bands = F.expr(f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, slice(signature, b * {ROWS} + 1, {ROWS})))")
        keyed = stored(signed.select("number", "n", "signature", F.explode(bands).alias("band")), "signature-bands")
        left, right = (keyed.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("number", "n", "signature")]) for side in "ab")
        # a likeness so far below the threshold by signature is too low in truth
        alike = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda a, b: a == b), lambda same: same)) / (BANDS * ROWS)
        pairs = left.join(right, "band").filter((F.col("number_a") < F.col("number_b")) & (alike >= threshold - 0.2))
        pairs = stored(pairs.select("number_a", "number_b", "n_a", "n_b").distinct(), "likely-pairs")
        both = pairs.join(slots.withColumnRenamed("number", "number_a"), "number_a")
        both = both.join(slots.withColumnRenamed("number", "number_b"), ["number_b", "slot"])
        counted = both.groupBy("number_a", "number_b", "n_a", "n_b").agg(F.count("*").alias("shared"))
        found = counted.filter(F.col("shared") >= threshold * (F.col("n_a") + F.col("n_b") - F.col("shared")))
        return stored(found.select("number_a", "number_b", "shared"), "co-located-numbers", keep=True)


# --- jobs over a folder of tables --------------------------------------------------

def impossible_travel_job(spark: SparkSession, folder: str) -> DataFrame:
    return impossible_travel(read_table(spark, folder, "cell_sightings"), read_table(spark, folder, "towers"))


def home_and_work_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return home_and_work_cells(read_table(spark, folder, "cell_sightings"))


def place_unknown_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    return place_unknown_cells(read_table(spark, folder, "cell_sightings"), read_table(spark, folder, "towers"))


def co_located_numbers_job(spark: SparkSession, folder: str) -> DataFrame:
    return co_located_numbers(read_table(spark, folder, "cell_sightings"))


# --- the same results in SQL over views named after the tables -------------------

IMPOSSIBLE_TRAVEL_SQL = """
WITH places AS (SELECT ac AS lai, ci, arg_min(lat, id) AS lat, arg_min(lng, id) AS lng FROM towers
                WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY ac, ci),
s AS (SELECT DISTINCT number, seen_at, lai, ci, lat, lng FROM cell_sightings JOIN places USING (lai, ci)
      WHERE seen_at IS NOT NULL AND number IS NOT NULL),
p AS (SELECT number, seen_at AS from_at, lai AS from_lai, ci AS from_ci, lead(seen_at) OVER w AS to_at, lead(lai) OVER w AS to_lai,
             lead(ci) OVER w AS to_ci, radians(lat) AS a, radians(lng) AS b, radians(lead(lat) OVER w) AS c, radians(lead(lng) OVER w) AS d
      FROM s WINDOW w AS (PARTITION BY number ORDER BY seen_at, lai, ci)),
q AS (SELECT *, 12742 * asin(sqrt(least(1, sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2))) AS distance_km
      FROM p WHERE to_at IS NOT NULL)
SELECT number, from_at, from_lai, from_ci, to_at, to_lai, to_ci, distance_km FROM q
WHERE distance_km >= 50 AND distance_km > 400 * (epoch_us(to_at) - epoch_us(from_at)) / 3.6e9
"""

HOME_AND_WORK_CELLS_SQL = """
WITH s AS (SELECT DISTINCT number, seen_at, lai, ci FROM cell_sightings
           WHERE number IS NOT NULL AND seen_at IS NOT NULL AND lai IS NOT NULL AND ci IS NOT NULL),
k AS (SELECT *, 'home' AS kind, CAST(seen_at - INTERVAL 6 HOUR AS DATE) AS day FROM s WHERE hour(seen_at) >= 22 OR hour(seen_at) < 6
      UNION ALL SELECT *, 'work', CAST(seen_at AS DATE) FROM s WHERE isodow(seen_at) <= 5 AND hour(seen_at) BETWEEN 9 AND 16),
c AS (SELECT number, kind, lai, ci, count(DISTINCT day) AS days, count(*) AS seen FROM k GROUP BY number, kind, lai, ci
      QUALIFY row_number() OVER (PARTITION BY number, kind ORDER BY days DESC, seen DESC, lai, ci) = 1),
h AS (SELECT * FROM c WHERE kind = 'home'), w AS (SELECT * FROM c WHERE kind = 'work')
SELECT number, h.lai AS home_lai, h.ci AS home_ci, coalesce(h.days, 0) AS home_nights,
       w.lai AS work_lai, w.ci AS work_ci, coalesce(w.days, 0) AS work_days
FROM h FULL JOIN w USING (number)
"""

PLACE_UNKNOWN_CELLS_SQL = """
WITH places AS (SELECT ac AS lai, ci, arg_min(lat, id) AS lat, arg_min(lng, id) AS lng FROM towers
                WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY ac, ci),
s AS (SELECT DISTINCT number, seen_at, lai, ci, lat, lng FROM cell_sightings LEFT JOIN places USING (lai, ci)
      WHERE number IS NOT NULL AND seen_at IS NOT NULL AND lai IS NOT NULL AND ci IS NOT NULL),
k AS (SELECT number, seen_at, lat, lng FROM s WHERE lat IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY number, seen_at ORDER BY lai, ci) = 1),
u AS (SELECT number, seen_at, lai, ci FROM s WHERE lat IS NULL),
clues AS (SELECT u.*, k.lat, k.lng, k.seen_at AS near_at FROM u ASOF JOIN k ON u.number = k.number AND u.seen_at >= k.seen_at
          UNION ALL SELECT u.*, k.lat, k.lng, k.seen_at FROM u ASOF JOIN k ON u.number = k.number AND u.seen_at < k.seen_at)
SELECT lai, ci, median(lat) AS lat, median(lng) AS lng, count(*) AS clues, count(DISTINCT number) AS phones
FROM clues WHERE abs(epoch_us(near_at) - epoch_us(seen_at)) <= 3600000000 GROUP BY lai, ci
"""
