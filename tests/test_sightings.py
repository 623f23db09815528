"""Movement jobs against SQL, and on small sightings made up for the test."""

import datetime as dt
import random

import pytest

from cdrkit.plans import sightings as S
from tests.compare import assert_same, duck

SIGHTINGS = "number string, seen_at timestamp_ntz, lai long, ci long"


@pytest.mark.parametrize("job,sql", [(S.impossible_travel_job, S.IMPOSSIBLE_TRAVEL_SQL), (S.home_and_work_cells_job, S.HOME_AND_WORK_CELLS_SQL),
                                     (S.place_unknown_cells_job, S.PLACE_UNKNOWN_CELLS_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_travel_across_hours_and_at_equal_times(spark):
    at = lambda *time: dt.datetime(2024, 3, 1, *time)
    # cells 1 and 2 stand about 111 km apart, cell 3 has no place
    towers = spark.createDataFrame([(1, 5, 1, 30.0, 100.0), (2, 5, 2, 31.0, 100.0), (3, 5, 3, None, None), (9, 5, 1, 80.0, 0.0)],
                                   "id long, ac long, ci long, lat double, lng double")
    rows = [("a", at(9, 59), 5, 1), ("a", at(10, 1), 5, 2), ("a", at(10, 1), 5, 2), ("a", at(10, 0, 30), 5, 3),
            ("b", at(8), 5, 1), ("b", at(8), 5, 2), ("c", at(8), 5, 1), ("c", at(9), 5, 2), (None, at(8), 5, 1), ("d", None, 5, 1)]
    found = S.impossible_travel(spark.createDataFrame(rows, SIGHTINGS), towers).collect()
    assert sorted((r.number, r.from_at, r.from_ci, r.to_at, r.to_ci) for r in found) == [
        ("a", at(9, 59), 1, at(10, 1), 2), ("b", at(8), 1, at(8), 2)]
    assert all(abs(r.distance_km - 111.19) < 0.01 for r in found)


def test_unknown_cells_stand_between_their_neighbours(spark):
    at = lambda *time: dt.datetime(2024, 3, 1, *time)
    towers = spark.createDataFrame([(i, 5, i, 30.0 + i, 100.0 - i) for i in (1, 2, 3)], "id long, ac long, ci long, lat double, lng double")
    rows = [("a", at(9, 30), 5, 1), ("a", at(10), 6, 1), ("a", at(10), 5, 3), ("a", at(10), 5, 2), ("a", at(11), 5, 3), ("a", at(11), 5, 3),
            ("b", at(7), 5, 1), ("b", at(8, 0, 1), 6, 1), ("b", at(12), 6, 2), ("c", at(9, 59), 6, 3), ("c", at(10, 1), 5, 1)]
    found = S.place_unknown_cells(spark.createDataFrame(rows, SIGHTINGS), towers).collect()
    assert sorted(map(tuple, found)) == [(6, 1, 32.5, 97.5, 2, 1), (6, 3, 31.0, 99.0, 1, 1)]


def test_companions_are_found_in_a_crowded_slot(spark):
    rng = random.Random(1)
    slot = lambda i: (dt.datetime(2024, 1, 1) + dt.timedelta(hours=i // 7), 1, i % 7)
    slots = {}
    for i in range(150):
        own = {0} | {rng.randrange(1, 4000) for _ in range(rng.randrange(3, 40))}  # every number is in slot 0
        slots[f"n{i}"] = own
        if i % 3:
            kept = set(rng.sample(sorted(own), round(len(own) * rng.uniform(0.5, 1))))
            slots[f"f{i}"] = kept | {rng.randrange(1, 4000) for _ in range(rng.randrange(3))}
    rows = [(number, *slot(i)) for number, own in slots.items() for i in own] * 2
    found = {(r.number_a, r.number_b): r.shared for r in S.co_located_numbers(spark.createDataFrame(rows, SIGHTINGS)).collect()}
    likeness = {}
    for a in slots:
        for b in slots:
            if a < b and min(len(slots[a]), len(slots[b])) >= 5:
                likeness[a, b] = len(slots[a] & slots[b]) / len(slots[a] | slots[b])
    assert all(likeness[pair] >= 0.5 and shared == len(slots[pair[0]] & slots[pair[1]]) for pair, shared in found.items())
    sure = [pair for pair, x in likeness.items() if x >= 0.6]
    assert len(sure) > 30 and sum(pair not in found for pair in sure) <= 0.05 * len(sure)
