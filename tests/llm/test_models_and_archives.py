"""Archives, subword pieces, language model and line quality: round trips, sums and held-out accuracy on made-up rows."""

import collections
import gzip
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdrkit.llm import backoff_model, line_quality, pieces, warc

DOCS = "doc_id long, text string"


def test_archives_round_trip(spark, tmp_path):
    # made-up pages; one holds text that looks like another record
    html = ["<p>a</p>", "", None, "<p>a</p>", "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n", "é\0" * 50000, "<p>a</p>"]
    rows = [(i, None if i == 1 else f"http://e.org/ {i}", h) for i, h in enumerate(html)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        row, data = found[f"urn:page:{i}"], (h or "").encode()
        first = next(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert row.problem is None and row.payload_bytes == len(data) and row.payload_digest == warc.digest(data)
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
        assert row.payload == (data if first == i else None)


@pytest.mark.parametrize("packed", [True, False])
def test_reader_recovers_after_damage(packed):
    records = [warc.build_record(f"urn:page:{i}", None, b"page %d " % i * 40, None, "2024-01-01T00:00:00Z") for i in range(5)]
    stored = [gzip.compress(r) if packed else r for r in records]
    broken = bytearray(stored[1])
    broken[len(broken) // 2] ^= 0xFF
    data = stored[0] + bytes(broken) + b"stray bytes\n" + stored[2] + stored[3] + stored[4][:-20]
    found = list(warc.salvage(data))
    assert [f["warc-record-id"] for _, _, problem, f, _ in found if not problem] == [f"<urn:page:{i}>" for i in (0, 2, 3)]
    assert sum(length for _, length, *_ in found) == len(data)
    assert [at for at, _, problem, *_ in found if problem][0] == len(stored[0])


def test_plain_archive_with_gzipped_payloads():
    # made-up pages stored as they were sent, compressed; the second record is damaged on purpose
    pages = [gzip.compress(b"page %d " % i * 40) for i in range(4)]
    records = [warc.build_record(f"urn:page:{i}", None, page, None, "2024-01-01T00:00:00Z") for i, page in enumerate(pages)]
    assert [(at, f["warc-record-id"], block.endswith(pages[i])) for i, (at, _, _, f, block) in enumerate(warc.salvage(b"".join(records)))] == [
        (sum(map(len, records[:i])), f"<urn:page:{i}>", True) for i in range(4)]
    damaged = records[1].replace(b"HTTP/1.1 200", b"HTTP/1.1 2x0")
    found = list(warc.salvage(records[0] + damaged + records[2] + gzip.compress(records[3])))
    assert [(problem, f.get("warc-record-id")) for _, _, problem, f, _ in found] == [
        (None, "<urn:page:0>"), ("wrong digest", None), (None, "<urn:page:2>"), (None, "<urn:page:3>")]
    assert found[1][:2] == (len(records[0]), len(damaged))


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(*pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))


def test_pieces_restore_every_text(codec):
    rng = random.Random(2)
    texts = ["", " ", "  a  b ", "▁ literal ▁", "tab\tnew\n\nline \n", "日本語 🙂 é", "<0x41></s><s>", "\0"]
    texts += ["".join(rng.choice(" ab.\né漢🙂▁<|") for _ in range(50)) for _ in range(200)]
    assert [codec.decode(codec.encode(t)) for t in texts] == texts


def test_split_is_the_most_likely_one(codec):
    known = {codec.surface[i].decode(): codec.scores[i] for i in range(len(codec.surface)) if i not in set(codec.byte_ids) and i > 2}
    for word in [" hello", " unbelievable", "ing.", " thandonre"]:
        best = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[at] + known.get(word[at:end], -math.inf) for at in range(end))
        assert sum(codec.scores[i] for i in codec.best_split(word)) == pytest.approx(best[-1])


def test_encode_documents(spark, codec):
    docs = spark.createDataFrame([(1, "hello world"), (2, None), (3, "")], DOCS)
    rows = {r.doc_id: r for r in pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)).collect()}
    assert codec.decode(rows[1].pieces) == "hello world" and all(r.restored for r in rows.values()) and rows[2].pieces == []


@pytest.mark.parametrize("block_words", [1, 100, 1_000_000])
def test_model_counts_and_probabilities(spark, block_words):
    rng = random.Random(4)
    follow = {w: rng.sample("abcdefghijkl", 3) for w in "abcdefghijkl"}

    def text():
        words = ["a"]
        while len(words) < 40:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    train, test = [text() for _ in range(80)] + [None, "", "a once b"], [text().upper() for _ in range(20)] + ["a  new\tword", None, "a once b"]
    split = lambda t: ["<start>", *(t or "").lower().split(), None]
    seen = collections.Counter(w for t in train for w in split(t)[1:])
    pairs = collections.Counter(pair for t in train for pair in zip(split(t), split(t)[1:]))
    left = collections.Counter(state for state, _ in pairs.elements())
    arcs = collections.Counter(state for state, _ in pairs)
    total = sum(seen.values())
    root = lambda w: (seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))

    def chance(state, word):
        if not left[state]:
            return root(word)
        return max(pairs[state, word] - 0.75, 0) / left[state] + 0.75 * arcs[state] / left[state] * root(word)

    assert all(sum(chance(state, w) for w in [*seen, "unseen"]) == pytest.approx(1) for state in left)
    docs = [(i, t, True) for i, t in enumerate(train)] + [(1000 + i, t, None if i % 2 else False) for i, t in enumerate(test)]
    docs = spark.createDataFrame(docs, DOCS + ", learn boolean").repartition(3)
    rows = {r.doc_id: r for r in backoff_model.score_documents(docs, block_words).collect()}
    assert len(rows) == len(train) + len(test)
    for i, t in [*enumerate(train), *enumerate(test, 1000)]:
        words = split(t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words) - 1, sum(seen[w] > 0 for w in words[1:]), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10(root(w)) for w in words[1:]))
        # every pair counts, however rare it is and however the texts fall into blocks
        assert rows[i].score == pytest.approx(sum(math.log10(chance(*pair)) for pair in zip(words, words[1:])))


def test_counts_stay_packed_between_steps(spark):
    text = "concat_ws(' ', transform(sequence(1, 50), i -> concat('w', id * i % 997)))"
    docs = spark.range(0, 2000, 1, 2).selectExpr("id AS doc_id", f"{text} AS text", "true AS learn")
    counts = backoff_model.count_steps(backoff_model.pack_blocks(docs, 20_000), 4)
    n_codes = sum(len(backoff_model.from_bytes(row.codes, np.int64)) for row in counts.select("codes").collect())
    # a task holds many such rows at once, so a code's count and mark must not take their full nine bytes
    assert n_codes > 50_000 and backoff_model.summed(counts).select("n", "first").toArrow().nbytes < 2 * n_codes


def test_scoring_without_training_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (1, "a b")], DOCS).withColumn("learn", F.lit(False))
    rows = backoff_model.score_documents(docs).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.score) for r in rows] == [(1, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert backoff_model.score_documents(docs.limit(0)).collect() == []


def test_line_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    line = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 8))) for _ in range(12)).capitalize() + "."
    bad = lambda: re.sub(" ", "!! ", line().upper())
    rows = [(i, "\n".join(bad() if i % 4 == 0 else line() for _ in range(rng.randrange(1, 6)))) for i in range(400)]
    docs = spark.createDataFrame(rows + [(400, None), (401, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(7, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in line_quality.score_documents(docs, line_quality.train_quality_model(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 4 > 0) for i in range(200, 400)) and scores[400] == scores[401] == pytest.approx(0.75)


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    features, owner = rng.normal(size=(6, 2)), np.array([0, 0, 0, 0, 2, 2])
    model = line_quality.LineModel(rng.normal(size=2), rng.normal(size=(2, 2)), 0.5)
    good, _ = model.marginals(features, owner)
    for lines in ([0, 1, 2, 3], [4, 5]):
        weight = np.zeros((2, len(lines)))
        for code in range(2 ** len(lines)):
            labels = [code >> k & 1 for k in range(len(lines))]
            score = sum(features[i] @ model.weights * y for i, y in zip(lines, labels)) + sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))
            for k, y in enumerate(labels):
                weight[y, k] += math.exp(score)
        assert good[lines] == pytest.approx(weight[1] / weight.sum(axis=0))


def test_words_end_at_ascii_breaks_only(spark):
    # made-up texts with spaces that do and do not end a word
    texts = ["", " a\tb\n\nc\x0bd\x0ce\rf ", "a\x1cb c", "a\u00a0b c\u2003d\te", "é a"]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).select("text", F.size(backoff_model.word_codes(F.col("text"))).alias("n"))
    for row in rows.collect():
        assert row.n == len([w for w in re.split(r"[\x20\x09-\x0D]+", row.text) if w]) + 2


def test_line_quality_without_labelled_lines(spark):
    docs = spark.createDataFrame([(1, "a line"), (2, None), (None, "another\nline")], DOCS)
    kind = "doc_id long, quality int"
    for labels, expected in [([], 0.5), ([(7, 1)], 0.5), ([(2, 1)], 1.0), ([(None, 1), (1, None)], 0.5)]:
        model = line_quality.train_quality_model(docs, spark.createDataFrame(labels, kind))
        assert [r.score for r in line_quality.score_documents(docs, model).collect()] == pytest.approx([expected] * 3, abs=1e-3)
    assert line_quality.score_documents(docs.limit(0), model).collect() == []
