"""Pseudonyms of numbers: reversible with the secret only, and equal counts before and after."""

import random
import re

import pytest

from cdrkit.plans import pseudonyms as P
from cdrkit.sources.tables import read_table

KEY = P.secret_key("made up for the test")


def test_numbers_stay_different_and_can_be_restored():
    rng = random.Random(2)
    numbers = {"".join(rng.choices("0123456789", k=rng.choice([7, 8, 11, 15, 40]))) for _ in range(3000)} | {f"1380{i:03}" for i in range(1000)}
    new = {number: P.disguise(number, KEY) for number in numbers}
    assert len({*new.values()}) == len(numbers) and all(P.disguise(n, KEY, back=True) == old for old, n in new.items())
    assert all(n[:4] == old[:4] and len(n) == len(old) for old, n in new.items())
    assert sum(n == old for old, n in new.items()) <= len(numbers) / 100
    other = P.secret_key("another")
    assert sum(P.disguise(old, other) == n for old, n in new.items()) <= len(numbers) / 100


def test_spellings_agree():
    plain = P.disguise_number("13800138000", KEY)
    for spelling in ("+86 138-0013-8000", "008613800138000", " 00-86 138 0013 8000 ", "+8613800138000"):
        new = P.disguise_number(spelling, KEY)
        assert re.sub(r"^(\+86|0086)", "", re.sub("[ -]", "", new)) == plain != "13800138000"
        assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", spelling)
    assert [P.disguise_number(text, KEY) for text in ("", "95533", "IMEI", "+86 12345")] == ["", "95533", "IMEI", "+86 12345"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_and_joins_survive(spark, data_root, scale):
    calls = read_table(spark, f"{data_root}/{scale}", "call_records")
    masked = P.pseudonymize_calls(calls, "secret")
    place = ["source_file", "sheet", "row_no"]
    counts = lambda df: sorted(r["count"] for r in df.groupBy("user_number", "other_number", "imsi", "imei", "source_file").count().collect())
    assert counts(masked) == counts(calls)
    kept = [name for name in masked.columns if name not in [*P.NUMBER_COLUMNS, *place]]
    assert masked.select(kept).exceptAll(calls.select(kept)).isEmpty() and masked.count() == calls.count()
    both = lambda df: df.select("user_number").intersect(df.select("other_number")).count()
    assert both(masked) == both(calls)
    long = "user_number rlike '^[0-9]{11}$'"
    assert masked.filter(long).select("user_number").intersect(calls.filter(long).select("user_number")).count() <= 2
