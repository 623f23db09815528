import pytest
from pyspark.sql import functions as F

from cdrkit.operators import cells as C
from cdrkit.plans import cell_store as S
from cdrkit.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (S.upsert_cells_job, S.UPSERT_CELLS_SQL),
    (S.scan_key_range_job, S.SCAN_KEY_RANGE_SQL),
    (S.scan_columns_job, S.SCAN_COLUMNS_SQL),
    (S.filter_by_column_job, S.FILTER_BY_COLUMN_SQL),
    (S.filter_all_job, S.FILTER_ALL_SQL),
    (S.page_rows_job, S.PAGE_ROWS_SQL),
    (S.first_matching_row_job, S.FIRST_MATCHING_ROW_SQL),
    (S.count_cell_rows_job, S.COUNT_CELL_ROWS_SQL),
    (S.cell_values_joined_job, S.CELL_VALUES_JOINED_SQL),
    (S.split_points_job, S.SPLIT_POINTS_SQL),
    (S.assign_key_ranges_job, S.ASSIGN_KEY_RANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def _scores(spark):
    # a four-cell table shaped like the store's shell exercise (made up for the test)
    return spark.createDataFrame(
        [("row1", "family1", "q1", "5", 1), ("row1", "family1", "q2", "90", 1),
         ("row2", "family2", "q1", "97", 1), ("row2", "family2", "q2", "87", 1)],
        "row_key string, family string, qualifier string, value string, version bigint")


def test_byte_wise_filters(spark):
    cells = _scores(spark)
    keys = lambda df: sorted({r.row_key for r in df.collect()})
    assert keys(C.filter_by_column(cells, "family1:q1", ">", "88", drop_missing=True)) == []
    assert keys(C.filter_by_column(cells, "family1:q1", ">", "88", drop_missing=False)) == ["row2"]
    assert keys(C.filter_by_column(cells, "family2:q2", "<", "111", drop_missing=True)) == []
    assert keys(C.filter_by_column(cells, "family1:q2", ">", "88", drop_missing=True)) == ["row1"]


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    cells = read_table(spark, sf001, "call_cells")
    updates = read_table(spark, sf001, "cell_updates")
    once = C.upsert_cells(cells, updates)
    twice = C.upsert_cells(once, updates)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    halves = updates.randomSplit([0.5, 0.5], seed=3)
    reordered = C.upsert_cells(cells, halves[1].unionByName(halves[0]).unionByName(halves[1]))
    assert reordered.exceptAll(once).count() == 0 and once.exceptAll(reordered).count() == 0


def test_rows_cells_round_trip(spark):
    rows = spark.createDataFrame([("k1", "a1", "b1", None), ("k2", None, "b2", "c2")],
                                 "k string, a string, b string, c string")
    cells = C.rows_to_cells(rows, "k", ["a", "b", "c"])
    assert cells.count() == 4
    back = C.cells_to_rows(cells, ["a", "b", "c"]).orderBy("row_key").collect()
    assert [tuple(r) for r in back] == [("k1", "a1", "b1", None), ("k2", None, "b2", "c2")]


def test_split_points_small(spark):
    cells = spark.createDataFrame([(f"k{i}", "cf", "q", "v", 1) for i in range(10)],
                                  "row_key string, family string, qualifier string, value string, version bigint")
    got = [(r.seq, r.split_key) for r in C.split_points(cells, 3).orderBy("seq").collect()]
    assert got == [(1, "k3"), (2, "k6")]


def test_approx_split_points_balance(spark, sf001):
    cells = read_table(spark, sf001, "call_cells")
    splits = [r.split_key for r in C.approx_split_points(cells, 16).orderBy("seq").collect()]
    assert len(splits) == 15 and splits == sorted(set(splits))
    keys = sorted(r.row_key for r in cells.select("row_key").distinct().collect())
    n = len(keys)
    import bisect
    bounds = [0] + [bisect.bisect_left(keys, s) for s in splits] + [n]
    sizes = [b - a for a, b in zip(bounds, bounds[1:])]
    assert all(0.5 * n / 16 <= s <= 1.5 * n / 16 for s in sizes), sizes
    assert set(splits) <= set(keys)


def test_null_key_is_an_error(spark, sf001):
    cells = read_table(spark, sf001, "call_cells")
    with pytest.raises(ValueError):
        C.get_rows(cells, ["a", None])
    with pytest.raises(ValueError):
        C.delete_rows(cells, [None])


def test_get_and_delete(spark, sf001):
    cells = read_table(spark, sf001, "call_cells")
    keys = [r.row_key for r in cells.select("row_key").distinct().orderBy("row_key").limit(3).collect()]
    got = C.get_rows(cells, keys + ["no-such-key", keys[0]])
    assert {r.row_key for r in got.collect()} == set(keys)
    kept = C.delete_rows(cells, keys)
    assert kept.filter(F.col("row_key").isin(keys)).count() == 0
    assert kept.count() + cells.filter(F.col("row_key").isin(keys)).count() == cells.count()
    assert C.delete_rows(kept, keys).count() == kept.count()


def test_range_partitioned_write(spark, sf001):
    df = S.assign_key_ranges_job(spark, sf001)
    assert df.count() == read_table(spark, sf001, "call_cells").select("row_key").distinct().count()


def test_streamed_puts_with_compaction(spark, sf001, tmp_path):
    from cdrkit.streaming import cell_upserts as U
    stored = read_table(spark, sf001, "call_cells")
    updates = read_table(spark, sf001, "cell_updates")
    landing, puts, ckpt = str(tmp_path / "in"), str(tmp_path / "puts"), str(tmp_path / "ckpt")
    halves = updates.randomSplit([0.5, 0.5], seed=5)
    halves[0].write.parquet(landing + "/a")
    q = U.start_cell_upserts(spark, landing + "/*", updates.schema, puts, ckpt)
    q.awaitTermination()
    snapshot, last = U.compact(spark, stored, puts, str(tmp_path / "snap"))
    halves[1].write.parquet(landing + "/b")
    halves[0].write.parquet(landing + "/c")   # a repeated delivery of the first half
    q = U.start_cell_upserts(spark, landing + "/*", updates.schema, puts, ckpt)
    q.awaitTermination()
    got = U.current_table(spark, snapshot, puts, after_batch=last)
    want = C.upsert_cells(stored, updates)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compaction_keeps_put_ties(spark, tmp_path):
    from cdrkit.streaming import cell_upserts as U
    schema = "row_key string, family string, qualifier string, value string, version bigint"
    # one stored cell and two same-version puts with different values (made up for the test)
    stored = spark.createDataFrame([("r1", "cf", "q", "a", 1)], schema)
    landing, puts, ckpt = str(tmp_path / "in"), str(tmp_path / "puts"), str(tmp_path / "ckpt")
    spark.createDataFrame([("r1", "cf", "q", "z", 2)], schema).write.parquet(landing + "/1")
    U.start_cell_upserts(spark, landing + "/*", stored.schema, puts, ckpt).awaitTermination()
    snapshot, last = U.compact(spark, stored, puts, str(tmp_path / "snap"))
    spark.createDataFrame([("r1", "cf", "q", "m", 2)], schema).write.parquet(landing + "/2")
    U.start_cell_upserts(spark, landing + "/*", stored.schema, puts, ckpt).awaitTermination()
    got = [tuple(r) for r in U.current_table(spark, snapshot, puts, after_batch=last).collect()]
    assert got == [("r1", "cf", "q", "z", 2)]


def test_range_writer_spreads_one_busy_range(spark, tmp_path):
    # every made-up key starts with 1, so all cells fall into one range
    cells = spark.range(1000).selectExpr("concat('1', id) AS row_key", "'cf' AS family", "'ci' AS qualifier", "'v' AS value", "1L AS version")
    S.write_cells_by_range(cells, str(tmp_path / "cells"), partitions=4)
    stored = spark.read.parquet(str(tmp_path / "cells"))
    assert stored.count() == 1000 and stored.select("_metadata.file_path").distinct().count() == 4


def test_filters_with_missing_and_null_values(spark):
    # made-up cells: a passes, b fails by its latest version, c lacks the column, d holds a null in it
    rows = [("a", "x", "2", 1), ("b", "x", "2", 1), ("b", "x", "0", 2), ("c", "y", "2", 1), ("d", "x", None, 1)]
    cells = spark.createDataFrame(rows, "row_key string, qualifier string, value string, version long").selectExpr(
        "row_key", "'cf' AS family", "qualifier", "value", "version")
    keys = lambda df: sorted({r.row_key for r in df.collect()})
    assert keys(C.filter_by_column(cells, "cf:x", ">", "1")) == ["a", "c"]
    assert keys(C.filter_by_column(cells, "cf:x", ">", "1", drop_missing=True)) == ["a"]
    assert keys(C.page_rows(cells, 1, [("cf:x", "=", "2")])) == ["a"]
    assert keys(C.page_rows(cells, 9, [("cf:x", "=", "2")], drop_missing=False)) == ["a", "c"]
