"""Target-like sampling against plain Python, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cdrkit.llm.target_sampling import cutoff_key, draw_like_target

SCHEMA = "doc_id long, text string, weight string"


def features(text, run):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, [" ".join(words[i:i + run]) for i in range(len(words) - run + 1)]


def plain_draw(docs, target, percent, run, buckets=10000):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, run)[1]) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text, _ in docs:
        words, found = features(text, run)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(words), len(found), weight, score])
    order = sorted((-row[4], row[0] is None, row[0] or 0, i) for i, row in enumerate(rows) if row[1] >= 20)
    ranks = {i: rank + 1 for rank, (*_, i) in enumerate(order[:percent * len(order) // 100])}
    return [(*row, ranks.get(i)) for i, row in enumerate(rows)]


@pytest.mark.parametrize("run", [1, 2])
def test_draw_matches_plain_python(spark, run):
    rng = random.Random(5)
    text = lambda: " ".join(rng.choice(["Ab", "é", "c", "dd", "e1", "中文", "g"]) + rng.choice(" ,") for _ in range(rng.randrange(60)))
    docs = [(i * 7 % 90, text(), "x") for i in range(90)] + [(3, "A b " * 30, None)] * 3 + [
        (None, "a b " * 20, ""), (None, None, None), (200, "", ""), (201, "?!", ""), (202, "É c " * 9000, "")]
    target = ["ab c dd", None, "", "中文 é é"]
    found = draw_like_target(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"),
                             percent=30, run=run, last=5)
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_draw(docs, target, 30, run), key=key)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert draw_like_target(none, none).collect() == []


def test_cutoff_is_exact_whatever_the_partitions(spark):
    rng = random.Random(8)
    keys = [(rng.randrange(9), i) for i in range(3000)]
    df = spark.createDataFrame(keys, "a long, b long").repartitionByRange(7, "b")
    for wanted in (1, 2, 1499, 3000):
        assert cutoff_key(df, wanted, last=3) == list(sorted(keys)[wanted - 1])
