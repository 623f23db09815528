import pytest
from pyspark.sql import functions as F

from cdrkit.plans import links as L
from tests.compare import assert_same, duck

CASES = [
    (L.top_contacts_per_subscriber_job, L.TOP_CONTACTS_PER_SUBSCRIBER_SQL),
    (L.cell_trajectory_job, L.CELL_TRAJECTORY_SQL),
    (L.daily_number_activity_job, L.DAILY_NUMBER_ACTIVITY_SQL),
    (L.handset_sharing_job, L.HANDSET_SHARING_SQL),
    (L.subscriber_identity_changes_job, L.SUBSCRIBER_IDENTITY_CHANGES_SQL),
    (L.cell_dwell_time_job, L.CELL_DWELL_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_reachability(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(L.contact_components_job(spark, folder), duck(folder), L.CONTACT_COMPONENTS_SQL)


def test_components_on_a_chain(spark):
    from cdrkit.operators.graph import connected_components
    # a long path plus a separate pair and an isolated vertex (made-up numbers)
    n = 40
    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(n)] + [("x2", "x1")], "u string, v string")
    vertices = spark.createDataFrame([(f"v{i:03d}",) for i in range(n + 1)] + [("x1",), ("x2",), ("z",)], "vertex string")
    got = {r.vertex: r.component for r in connected_components(vertices, edges).collect()}
    assert all(got[f"v{i:03d}"] == "v000" for i in range(n + 1))
    assert got["x2"] == "x1" and got["z"] == "z"


def test_approx_distinct_within_bound(spark, sf001):
    con = duck(sf001)
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        "SELECT lai, ci, count(DISTINCT user_number) FROM call_records WHERE lai <> '' AND ci <> '' "
        "GROUP BY lai, ci").fetchall())
    got = {(r.lai, r.ci): r.subscribers for r in L.approx_distinct_numbers_per_cell_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    good = sum(abs(got[k] - exact[k]) <= max(0.05 * exact[k], 2) and got[k] >= 0 for k in exact)
    assert good >= 0.99 * len(exact)


def test_quantiles_within_bound(spark, sf001):
    import bisect

    from cdrkit.functions.carriers import carrier_sql_case
    con = duck(sf001)
    rows = con.execute(f"""SELECT {carrier_sql_case('user_number')}, CAST(call_duration AS BIGINT)
        FROM call_records WHERE record_type_two <> 'GPRS'
        AND regexp_full_match(call_duration, '[0-9]{{1,18}}')""").fetchall()
    by_op = {}
    for op, d in rows:
        by_op.setdefault(op, []).append(d)
    got = L.approx_duration_quantiles_job(spark, sf001).collect()
    assert {(r.operator, r.q) for r in got} == {(op, q) for op in by_op for q in L.QUANTILES}
    for r in got:
        values = sorted(by_op[r.operator])
        n = len(values)
        assert r.value in values
        assert bisect.bisect_left(values, r.value) <= (r.q + 0.01) * n
        assert bisect.bisect_right(values, r.value) >= (r.q - 0.01) * n


def test_heavy_hitters_within_bound(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute("SELECT other_number, count(*) FROM call_records WHERE other_number <> '' "
                             "GROUP BY other_number").fetchall())
    n = sum(exact.values())
    got = {r.other_number: r.calls for r in L.heavy_hitter_numbers_job(spark, sf001).collect()}
    assert len(got) <= 20
    assert all(k in got for k, c in exact.items() if c > n / 20)
    assert all(abs(c - exact[k]) <= 0.01 * n for k, c in got.items())


def test_top_contacts_hot_subscriber_spread(spark, sf001):
    df = L.top_contacts_per_subscriber_job(spark, sf001)
    assert df.groupBy("user_number").agg(F.max("rank").alias("m")).filter("m > 5").count() == 0
