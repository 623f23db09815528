"""Refreshing the call-detail table against SQL and against a full rebuild."""

import pytest

from cdrkit.operators.cells import upsert_cells
from cdrkit.plans import call_refresh as R
from cdrkit.plans.call_tables import call_details
from cdrkit.sources.tables import read_table
from tests.compare import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(R.refresh_call_details_job(spark, folder), duck(folder), R.REFRESH_CALL_DETAILS_SQL)


def test_tables_equal_a_rebuild_and_a_second_run_changes_nothing(spark, sf0001, tmp_path):
    cells = read_table(spark, sf0001, "call_cells")
    key = cells.selectExpr("min(row_key)").first()[0]
    # made-up puts: a record becomes a data session, one becomes unparsable, a stale put, and a new record
    last = 10 ** 18
    other = cells.selectExpr("max(row_key)").first()[0]
    puts = [(key, "cf", "record_type_two", "GPRS", last), (other, "cf", "call_date", "never", last), (other, "cf", "ci", "stale", -1)]
    puts += [("new", "cf", name, value, 1) for name, value in [("record_type_two", "语音"), ("call_date", "2024-01-02"), ("call_time", "3:04:05")]]
    updates = read_table(spark, sf0001, "cell_updates").unionByName(
        spark.createDataFrame(puts, "row_key string, family string, qualifier string, value string, version long"))
    changes = R.refresh_call_details(*call_details(cells), cells, updates, str(tmp_path / "one"))
    found = {r.row_key: r.change for r in changes.collect()}
    assert found["new"] == "insert" and found[key] == found[other] == "delete"
    merged = upsert_cells(cells, updates)
    written = [spark.read.parquet(str(tmp_path / "one" / name)) for name in ("call_details", "call_details_rejects")]
    for table, rebuilt in zip(written, call_details(merged)):
        assert rows_of_spark(table.select(rebuilt.columns)) == rows_of_spark(rebuilt)
    assert R.refresh_call_details(*written, merged, updates, str(tmp_path / "two")).count() == 0
