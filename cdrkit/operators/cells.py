"""Wide-column table operations over a long cell DataFrame.

A cell table has one row per stored cell: ``row_key, family, qualifier, value,
version``. Several versions of a cell may be stored; the *current* cell is the
one with the highest version. Row-level operations (get, delete, filters,
paging) are expressed as per-key aggregates and semi/anti joins so they stay
distributed; predicates on ``row_key``, ``family`` and ``qualifier`` are applied
before the version aggregate so they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.schema import CELL_COLUMNS

CELL_KEY = ["row_key", "family", "qualifier"]
Condition = tuple[str, str, str]   # ("family:qualifier", op, value)


def current_cells(cells: DataFrame) -> DataFrame:
    """The highest-version cell per (row_key, family, qualifier); ties go to the greater value."""
    latest = F.max(F.struct("version", "value")).alias("_w")
    return (cells.groupBy(*CELL_KEY).agg(latest)
            .select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version")))


PUT_FLAG = "put_won"


def merge_puts(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert that keeps, per cell, whether the winner was a put (column ``put_won``).

    ``cells`` may itself carry ``put_won`` (a snapshot written by this function),
    so merging in steps gives exactly the result of merging everything at once.
    """
    base_flag = F.col(PUT_FLAG).cast("int") if PUT_FLAG in cells.columns else F.lit(0)
    tagged = (cells.select(*CELL_COLUMNS, base_flag.alias("_put"))
              .unionByName(updates.select(*CELL_COLUMNS, F.lit(1).alias("_put"))))
    win = F.max(F.struct("version", "_put", "value")).alias("_w")
    return (tagged.groupBy(*CELL_KEY).agg(win)
            .select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.version").alias("version"),
                    (F.col("_w._put") == 1).alias(PUT_FLAG)))


def upsert_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge puts into a cell table; the latest write wins per cell.

    Winner: highest version, then a put over a stored cell, then the greater
    value. Stale or repeated puts change nothing, so applying the same updates
    twice gives the same table. The result must be written to a new location.
    """
    return merge_puts(cells, updates).drop(PUT_FLAG)


def scan_key_range(cells: DataFrame, start: str | None = "139", stop: str | None = "140") -> DataFrame:
    """Current cells of rows with start <= row_key < stop (bytes order; None = unbounded)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return current_cells(cells.filter(cond))


def _split_column(column: str) -> tuple[str, str]:
    family, _, qualifier = column.partition(":")
    return family, qualifier


def scan_columns(cells: DataFrame, families: Sequence[str] = (),
                 columns: Sequence[str] = ("cf:user_number", "cf:other_number")) -> DataFrame:
    """Current cells of the chosen families or ``family:qualifier`` columns."""
    cond = F.col("family").isin(list(families)) if families else F.lit(False)
    for column in columns:
        fam, qual = _split_column(column)
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return current_cells(cells.filter(cond))


def _keys_frame(spark: SparkSession, keys: Iterable[str] | DataFrame) -> DataFrame:
    if isinstance(keys, DataFrame):
        frame = keys.select(F.col(keys.columns[0]).alias("row_key"))
        if frame.filter(F.col("row_key").isNull()).limit(1).count():
            raise ValueError("row keys must not be null")
        return frame.distinct()
    keys = list(keys)
    if any(k is None for k in keys):
        raise ValueError("row keys must not be null")
    return spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], "row_key string")


def get_rows(cells: DataFrame, keys: Iterable[str] | DataFrame) -> DataFrame:
    """Current cells of the rows with the given keys (unknown keys give nothing)."""
    wanted = _keys_frame(cells.sparkSession, keys)
    return current_cells(cells.join(wanted, "row_key", "left_semi"))


def delete_rows(cells: DataFrame, keys: Iterable[str] | DataFrame) -> DataFrame:
    """Every stored cell (all versions) of rows whose key is not listed."""
    doomed = _keys_frame(cells.sparkSession, keys)
    return cells.join(doomed, "row_key", "left_anti")


def _compare(value: Column, op: str, constant: str) -> Column:
    if op == "=":
        return value == constant
    if op == ">":
        return value > constant
    if op == "<":
        return value < constant
    raise ValueError(f"unsupported comparison {op!r}; use '=', '>' or '<'")


def _tested(cells: DataFrame, conditions: Sequence[Condition]) -> tuple[DataFrame, Column, Column]:
    """Rows that have a named column, with (all conditions pass, some present column fails).

    Only cells of the named columns are read, and one aggregate per row key finds
    their latest values. Strings compare by their UTF-8 bytes, as the store does
    ('9' > '88').
    """
    named, latest, passed, failed = F.lit(False), [], F.lit(True), F.lit(False)
    for i, (column, op, constant) in enumerate(conditions):
        family, qualifier = _split_column(column)
        here = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        named = named | here
        latest.append(F.max(F.when(here, F.struct("version", "value"))).alias(f"_c{i}"))
        ok = F.coalesce(_compare(F.col(f"_c{i}.value"), op, constant), F.lit(False))
        passed, failed = passed & ok, failed | (F.col(f"_c{i}").isNotNull() & ~ok)
    return cells.filter(named).groupBy("row_key").agg(*latest), passed, failed


def passing_cells(cells: DataFrame, conditions: Sequence[Condition], drop_missing: bool) -> DataFrame:
    """Stored cells, in all versions, of rows whose latest values satisfy every condition.

    A row without a condition's column passes it only when ``drop_missing`` is false.
    """
    cells = cells.filter(F.col("row_key").isNotNull())
    if not conditions:
        return cells
    tested, passed, failed = _tested(cells, conditions)
    if drop_missing:
        return cells.join(tested.filter(passed).select("row_key"), "row_key", "left_semi")
    return cells.join(tested.filter(failed).select("row_key"), "row_key", "left_anti")


def filter_all(cells: DataFrame, conditions: Sequence[Condition], drop_missing: bool = True) -> DataFrame:
    """All current cells of rows passing every byte-wise condition."""
    return current_cells(passing_cells(cells, conditions, drop_missing))


def filter_by_column(cells: DataFrame, column: str = "cf:call_duration", op: str = ">",
                     value: str = "88", drop_missing: bool = False) -> DataFrame:
    """All current cells of rows whose ``column`` compares to ``value`` as ``op``."""
    return filter_all(cells, [(column, op, value)], drop_missing)


def page_rows(cells: DataFrame, n: int = 10, conditions: Sequence[Condition] = (),
              drop_missing: bool = True) -> DataFrame:
    """Current cells of the first ``n`` passing rows in key order, over the whole table.

    The keys are found first, so versions are resolved for those rows only.
    """
    if conditions and drop_missing:
        tested, passed, _ = _tested(cells.filter(F.col("row_key").isNotNull()), conditions)
        keys = tested.filter(passed).select("row_key")
    else:
        keys = passing_cells(cells, conditions, drop_missing).select("row_key").distinct()
    return current_cells(cells.join(keys.orderBy("row_key").limit(n), "row_key", "left_semi"))


def first_matching_row(cells: DataFrame,
                       conditions: Sequence[Condition] = (("cf:record_type_two", "=", "GPRS"),),
                       drop_missing: bool = True) -> DataFrame:
    """Current cells of the lowest-keyed row passing the conditions (none if no row passes)."""
    return page_rows(cells, 1, conditions, drop_missing)


def count_cell_rows(cells: DataFrame) -> DataFrame:
    """Distinct row keys, stored cells (all versions) and current cells."""
    per_cell = cells.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_cell.agg(F.count_distinct("row_key").alias("rows"),
                        F.sum("_n").cast("bigint").alias("cells"),
                        F.count(F.lit(1)).alias("current_cells"))


def cell_values_joined(cells: DataFrame) -> DataFrame:
    """Per row: number of current cells and their values joined by one space, in column order."""
    current = current_cells(cells)
    ordered = F.array_sort(F.collect_list(F.struct("family", "qualifier", "value")))
    return (current.groupBy("row_key").agg(ordered.alias("_c"))
            .select("row_key", F.size("_c").cast("bigint").alias("cell_count"),
                    F.array_join(F.transform("_c", lambda c: c["value"]), " ").alias("joined")))


def rows_to_cells(rows: DataFrame, key: str | Column, columns: Sequence[str], family: str = "cf",
                  version: Column | None = None) -> DataFrame:
    """One cell per non-null field of each record (unpivot), keyed by ``key``."""
    key_col = F.col(key) if isinstance(key, str) else key
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("value"))
                                for c in columns])).alias("_cell")
    out = rows.select(key_col.alias("row_key"), stack,
                      (version if version is not None else F.lit(0).cast("bigint")).alias("version"))
    return (out.filter(F.col("_cell.value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), F.col("_cell.qualifier").alias("qualifier"),
                    F.col("_cell.value").alias("value"), "version"))


def cells_to_rows(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per row_key with the latest value of each named qualifier (null when missing).

    Family is ignored. A row that has other qualifiers only gives a record of nulls.
    The version winner and the pivot happen in one aggregate, so records are built
    with a single shuffle of the cells.
    """
    aggs = [F.max(F.when(F.col("qualifier") == c, F.struct("version", "value")))["value"].alias(c)
            for c in columns]
    return cells.groupBy("row_key").agg(*aggs)


# --- key layout ---------------------------------------------------------------

def split_points(cells: DataFrame, regions: int = 16) -> DataFrame:
    """Exact split keys: positions step, 2*step, ... of the sorted distinct row keys."""
    from cdrkit.operators.indexing import with_dense_index
    keys = cells.select("row_key").distinct()
    indexed = with_dense_index(keys, ["row_key"], "_i")
    total = indexed.count()
    step = total // regions
    if step == 0:
        return cells.sparkSession.createDataFrame([], "seq int, split_key string")
    chosen = indexed.filter((F.col("_i") > 0) & (F.col("_i") % step == 0) & (F.col("_i") < total)
                            & (F.col("_i") / step <= regions - 1))
    return chosen.select((F.col("_i") / step).cast("int").alias("seq"), F.col("row_key").alias("split_key"))


def approx_split_points(cells: DataFrame, regions: int = 16, per_region: int = 400,
                        seed: int = 17) -> DataFrame:
    """Split keys from a hash sample of the distinct keys instead of a full sort.

    Each distinct key is kept with the same probability (a hash threshold on the
    key, so a key with many cells is not favoured), sized from an HLL estimate to
    hold about ``per_region`` keys per region. The sample is bounded, so ranking
    it needs no index over the whole table.
    """
    estimate = cells.agg(F.approx_count_distinct("row_key", 0.02)).first()[0] or 0
    fraction = min(1.0, per_region * regions / max(estimate, 1))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(1 << 30)) / float(1 << 30)
    sample = cells.filter(bucket < fraction).select("row_key").distinct()
    ranked = sample.select("row_key", F.row_number().over(Window.orderBy("row_key")).alias("_r"),
                           F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("_m"))
    # the key at sample rank ceil(i*m/regions) + 1 starts range i
    target = F.floor(F.col("_r") * regions / F.col("_m"))
    prev = F.floor((F.col("_r") - 1) * regions / F.col("_m"))
    chosen = ranked.filter((target > prev) & (target >= 1) & (target <= regions - 1) & (F.col("_r") > 1))
    return chosen.select(target.cast("int").alias("seq"), F.col("row_key").alias("split_key"))


PRESET_SPLITS = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "A", "B", "C", "D", "E", "F"]


def assign_key_ranges(cells: DataFrame, splits: Sequence[str] = PRESET_SPLITS) -> DataFrame:
    """Range id of each distinct row key: how many split keys are <= it."""
    from cdrkit.functions.keys import range_index
    return (cells.select("row_key").distinct()
            .select("row_key", range_index("row_key", list(splits)).alias("range_id")))
