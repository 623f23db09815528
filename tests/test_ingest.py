import pyarrow.parquet as pq
import pytest

from cdrkit.plans import ingest as G
from cdrkit.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(G.ingest_call_files_job(spark, folder), duck(folder), G.INGEST_CALL_FILES_SQL)


def test_later_file_wins_and_missing_time_loses(spark):
    # made-up rows: one call written by three files, one of them without an arrival time
    from cdrkit.schema import CALL_COLUMNS
    rows = [("号码1_b.xlsx", "2024-01-02 00:00:00", 1, "late"), ("号码1_c.xlsx", "2024-01-01 00:00:00", 9, "early"),
            ("号码1_d.xlsx", None, 9, "undated")]
    calls = spark.createDataFrame(rows, "source_file string, t string, row_no int, ci string").selectExpr(
        "source_file", "CAST(t AS timestamp_ntz) AS file_time", "row_no", "ci",
        *[f"CAST(NULL AS string) AS {c}" for c in CALL_COLUMNS if c != "ci"])
    cells = G.ingest_call_files(calls).collect()
    assert [(c.target, c.row_key, c.qualifier, c.value, c.version) for c in cells] == [
        ("1", "null_null_null", "ci", "late", 1704153600000)]


def test_winners_are_written_as_their_cells(spark, sf0001, tmp_path):
    winners = G.winning_values(G.keyed_rows(read_table(spark, sf0001, "call_records"))).cache()
    G.write_winners_by_target(winners, str(tmp_path / "cells"))
    cells, written = G.cells_of(winners), spark.read.parquet(str(tmp_path / "cells"))
    assert written.select(cells.columns).exceptAll(cells).count() == 0 and written.count() == cells.count()
    targets = {row.target for row in cells.select("target").distinct().collect()}
    assert {path.name for path in (tmp_path / "cells").glob("statement=*")} == {f"statement={target}" for target in targets}
    for part in (tmp_path / "cells").glob("statement=*/*.parquet"):
        keys = pq.read_table(part, columns=["row_key"], partitioning=None)["row_key"].to_pylist()
        assert keys == sorted(keys, key=str.encode)


def test_returned_cells_need_no_file_for_each_target(spark, sf001):
    cells = G.ingest_call_files_job(spark, sf001)
    assert len(cells.inputFiles()) < cells.select("target").distinct().count()


def test_rows_are_shuffled_once_however_long_the_list_of_files(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")  # the list of files is longer
    try:
        plan = G.winning_values(G.keyed_rows(read_table(spark, sf0001, "call_records")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1
