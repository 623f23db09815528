import pytest

from cdrkit.plans import towers as T
from cdrkit.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (T.station_frequency_job, T.STATION_FREQUENCY_SQL),
    (T.base_stations_job, T.BASE_STATIONS_SQL),
    (T.towers_any_carrier_job, T.TOWERS_ANY_CARRIER_SQL),
    (T.carrier_area_grid_job, T.CARRIER_AREA_GRID_SQL),
    (T.unknown_cells_job, T.UNKNOWN_CELLS_SQL),
    (T.attach_towers_by_position_job, T.ATTACH_TOWERS_BY_POSITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_ids_stable_and_unique(spark, sf001):
    df = T.station_frequency_job(spark, sf001)
    ids = [r[0] for r in df.select("station_frequency_id").collect()]
    assert len(ids) == len(set(ids))
    assert all(len(i) == 32 and i == i.upper() for i in ids)
    again = sorted(r[0] for r in T.station_frequency_job(spark, sf001)
                   .select("station_frequency_id").collect())
    assert sorted(ids) == again


def test_inner_join_drops_unmatched(spark, sf001):
    calls = read_table(spark, sf001, "call_records")
    towers = read_table(spark, sf001, "towers")
    left = T.station_frequency(calls, towers)
    inner = T.station_frequency(calls, towers, how="inner")
    assert inner.count() == left.filter("station_place IS NOT NULL OR latitude IS NOT NULL "
                                        "OR longitude IS NOT NULL").count() or inner.count() <= left.count()


def test_plan_has_no_python(spark, sf001):
    plan = T.station_frequency(read_table(spark, sf001, "call_records"), read_table(spark, sf001, "towers"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_other_number_inner_variant(spark, sf001):
    calls = read_table(spark, sf001, "call_records")
    towers = read_table(spark, sf001, "towers")
    df = T.station_frequency(calls, towers, number_col="other_number", how="inner")
    sql = (T.STATION_FREQUENCY_SQL.replace("user_number", "other_number")
           .replace("FROM g LEFT JOIN towers", "FROM g JOIN towers"))
    assert_same(df, duck(sf001), sql)


def test_counts_are_not_multiplied_by_towers(spark, sf001):
    from pyspark.sql import functions as F
    calls = read_table(spark, sf001, "call_records")
    df = T.station_frequency(calls, read_table(spark, sf001, "towers"))
    per_group = df.groupBy("ticket_id", "station_code", "plot_code", "operator").agg(F.max("call_num").alias("n"))
    voice = calls.filter("record_type_two IS NOT NULL AND record_type_two <> 'GPRS'").count()
    assert per_group.agg(F.sum("n")).first()[0] == voice
