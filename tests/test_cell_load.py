"""Peak load of cells against SQL, and on a few calls made up for the test."""

import datetime as dt

import pytest

from cdrkit.plans import cell_load as L
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(L.cell_peak_load_job(spark, folder), duck(folder), L.CELL_PEAK_LOAD_SQL)


def test_overlaps_midnight_and_bad_rows(spark):
    rows = [("138", "2024-1-1", "23:59:50", "20"), ("138", "2024-1-1", "23:59:50", "20"), ("+86138", "2024/1/1", "23:59:55", "2"),
            ("139", "20240101", "23:59:58", "4"), ("137", "2024-1-2", "0:00:02", "8"), ("136", "2024-1-2", "0:00:10", "5"),
            ("135", "2024-1-2", "1:00:00", "0"), ("135", "2024-1-2", None, "9"), (None, "2024-1-2", "1:00:00", "9"), ("-", "2024-1-2", "1:00:00", "9")]
    calls = spark.createDataFrame([(*row, "07", "8") for row in rows] + [("134", "2024-1-2", "1:00:00", "9", "x", "8")],
                                  "user_number string, call_date string, call_time string, call_duration string, lai string, ci string")
    found = sorted(tuple(r) for r in L.cell_peak_load(calls).collect())
    assert found == [(7, 8, dt.date(2024, 1, 1), 2, dt.datetime(2024, 1, 1, 23, 59, 58), 10),
                     (7, 8, dt.date(2024, 1, 2), 2, dt.datetime(2024, 1, 2), 15)]
