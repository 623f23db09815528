"""Phrase mining against plain Python, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cdrkit.llm.phrases import add_up, find_phrases, pack, read_filter, unpack, write_filters


def plain_phrases(docs, min_count, best):
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            score, _, l, r = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in found.items()):
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:best])]
    return sorted(out)


def test_phrases_match_plain_python(spark):
    rng = random.Random(4)
    vocabulary = ["new", "York", "É", "é", "the", "a", "b", "中文", "\x00", "c-d"]
    def text():
        return "".join(rng.choice([*vocabulary, "new york city hall", "rare%d" % rng.randrange(99)]) + rng.choice("     \t,.\n\r")
                       for _ in range(rng.randrange(80)))
    docs = [(rng.choice(["en", "de", None, "und"]), text()) for _ in range(120)] + [("en", None), ("en", ""), ("fr", ". ,")]
    docs += [("en", "Same words here again")] * 9 + [("de", "x y " * 20000)]
    df = spark.createDataFrame([(lang, t, i) for i, (lang, t) in enumerate(docs)], "lang string, text string, n int").repartition(5)
    found = find_phrases(df, min_count=4, best=25)
    assert sorted(map(tuple, found.collect())) == plain_phrases(docs, 4, 25)


def test_no_texts(spark):
    assert find_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_filters_give_back_all_keys_and_counts():
    rng = np.random.default_rng(1)
    for size in (2, 3, 4):
        words = [rng.integers(1, 1 << 31, 5000) for _ in range(size)]
        keys, counts = add_up(pack([np.r_[w, w[:99]] for w in words]))
        counts = counts * 300
        read = [read_filter(*row.values()) for row in write_filters(keys, counts, 6).to_pylist()]
        back = unpack([np.concatenate(part) for part in zip(*[k for k, _ in read])], size)
        want = {row: 600 if i < 99 else 300 for i, row in enumerate(zip(*[w.tolist() for w in words]))}
        assert dict(zip(zip(*[w.tolist() for w in back]), np.concatenate([n for _, n in read]).tolist())) == want
