import math

import pytest
from pyspark.sql import functions as F

from cdrkit.plans import rowkeys as K
from cdrkit.plans import samples as SM
from cdrkit.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (K.hash_prefixed_keys_job, K.HASH_PREFIXED_KEYS_SQL),
    (K.modulo_keys_job, K.MODULO_KEYS_SQL),
    (K.key_to_long_job, K.KEY_TO_LONG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_known_prefix_and_negative_ids(spark):
    df = spark.createDataFrame([(1,), (-5,), (2 ** 40 + 3,)], "id bigint")
    rows = {r.id: r.key_hex for r in K.hash_prefixed_keys(df).collect()}
    assert bytes.fromhex(rows[1])[:8] == b"8d876e3b"
    back = {(r.id, r.kind): r.recovered for r in K.recovered_ids(df).collect()}
    assert all(back[(i, k)] == i for i in (1, -5, 2 ** 40 + 3) for k in ("hash", "modulo"))
    buckets = {r.id: r.bucket for r in K.modulo_keys(df).collect()}
    assert buckets[-5] == 15


def test_fraction_sample_bounds(spark, data_root):
    # per-subscriber shares need a few thousand rows per subscriber to sit within 20% of f
    calls = read_table(spark, f"{data_root}/sf0.1", "call_records")
    n = calls.count()
    got = SM.sample_calls_fraction(calls)
    k = got.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.1 * 0.9)
    assert got.exceptAll(SM.sample_calls_fraction(calls)).count() == 0
    kept = calls.join(got.distinct(), SM.POSITION, "left_semi")
    top = [r.user_number for r in calls.groupBy("user_number").count().orderBy(F.desc("count")).limit(10).collect()]
    for u in top:
        share = kept.filter(F.col("user_number") == u).count() / calls.filter(F.col("user_number") == u).count()
        assert abs(share - 0.1) <= 0.1 * 0.2, (u, share)


def test_exact_sample(spark, sf001):
    calls = read_table(spark, sf001, "call_records")
    got = SM.sample_calls_exact(calls, n=1000, replace=True, seed=11)
    assert got.count() == 1000
    again = SM.sample_calls_exact(calls, n=1000, replace=True, seed=11)
    assert got.exceptAll(again).count() == 0
    small = SM.sample_calls_exact(calls.limit(50), n=80, replace=False)
    assert small.count() == 50
    without = SM.sample_calls_exact(calls, n=300, replace=False).count()
    assert without == 300


def test_exact_sample_share_of_busiest_subscriber(spark, sf001):
    calls = read_table(spark, sf001, "call_records")
    n_rows = calls.count()
    busiest = calls.groupBy("user_number").count().orderBy(F.desc("count")).first()
    p = busiest["count"] / n_rows
    drawn = SM.sample_calls_exact(calls, n=1000, replace=True, seed=3)
    # draws name positions; map them back to the subscriber of that position
    positions = calls.select(*SM.POSITION, "user_number").dropDuplicates(SM.POSITION)
    hits = drawn.join(positions, SM.POSITION).filter(F.col("user_number") == busiest["user_number"]).count()
    assert abs(hits / 1000 - p) <= 5 * math.sqrt(p * (1 - p) / 1000)


def test_exact_sample_ignores_file_splits(spark, sf001):
    calls = read_table(spark, sf001, "call_records")
    one, other = SM.sample_calls_exact(calls, seed=5), SM.sample_calls_exact(calls.repartition(7), seed=5)
    assert one.exceptAll(other).count() == 0 and one.count() == other.count() == 1000
