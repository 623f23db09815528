"""Corpus operators against plain Python versions, on small made-up rows with odd cases."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cdrkit.llm import chat, decontamination, jaccard, line_dedup, outliers, sharding

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def make_docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "web", 0) for i, t in enumerate(texts)], DOCS)


def prose(rng, n, words=400):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % words}" for _ in range(n))


# ---- benchmark decontamination

def plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_decontamination_matches_brute_force(spark):
    rng = random.Random(3)
    items = [prose(rng, 25), prose(rng, 10), "only three WORDS", "lone", None, "...", prose(rng, 25), "a b a b a b a b a b a b a"]
    items[6] = items[0]
    texts = [prose(rng, 80) for _ in range(30)] + [None, "", "?!", "Lone", "É lone É", "a b " * 40, "only, three\nwords!"]
    texts += [f"{prose(rng, 9)} {items[0].upper()}; {prose(rng, 5)} {items[1]}", " ".join(items[0].split()[3:14]),
              " ".join(items[0].split()[3:12]), items[1] + " " + items[1]]
    bench = spark.createDataFrame(list(enumerate(items)) + [(None, "lone")], "item_id long, text string")
    rows = decontamination.find_passages(make_docs(spark, texts).withColumn("item", F.lit(1)), bench).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hits, ids, near = plain(texts[row.doc_id]), set(), set(), set()
        for number, item in enumerate(items):
            parts = plain(item)
            size = min(10, len(parts))
            for s in range(len(parts) - size + 1 if parts else 0):
                if any(set(parts[s:s + size]) <= set(words[at:at + size + 10]) for at in range(len(words))):
                    near.add(str(number))
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == parts[s:s + size]:
                        hits |= set(range(at, at + size))
                        ids.add(str(number))
        assert (row.n_words, set(row.hits), row.item_ids) == (len(words), hits, sorted(ids)), texts[row.doc_id]
        assert row.near_item_ids == sorted(near), texts[row.doc_id]


def test_decontamination_reports_reordered_windows_as_near(spark):
    item = [f"t{i}" for i in range(10)]
    mixed = [item[:4] + [item[5], item[4]] + item[6:], [item[1], item[0]] + item[2:], item[::-1],
             ["x"] * 33 + item[5:] + ["y"] * 10 + item[:5], item[5:] + ["y"] * 11 + item[:5]]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = decontamination.find_passages(make_docs(spark, [" ".join(words) for words in mixed]), bench).orderBy("doc_id").collect()
    assert [(row.hits, row.near_item_ids) for row in rows] == [([], ["1"])] * 4 + [([], [])]


# ---- chat formatting

CONTROL = ["<|end|>", "<|start|>user<|text|>", "<\\|end|>", "<\\\\|", "<", "|", "", None, "a\nb", "<" + chat.END]


@pytest.mark.parametrize("budget,history", [(40, 10), (100, 40), (5000, 100)])
def test_chat_windows_round_trip(spark, budget, history):
    rng, rows = random.Random(budget), []
    for conv in range(40):
        if conv % 2:
            rows.append((conv, 0, "system", "be brief"))
        for turn in range(1, rng.choice([1, 3, 8, 300 if conv == 7 else 5])):
            text = rng.choice(CONTROL) if rng.random() < 0.4 else "x" * rng.randrange(120)
            rows.append((conv, turn, "assistant" if turn % 2 == 0 else "user", text))
    rows += [(77, None, None, None), (None, 1, "user", "hi"), (None, 2, "assistant", "ho"), (78, 1, "user", "same"), (78, 1, "user", "same")]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, history)
    found = collections.defaultdict(list)
    for row in sorted(chat.read_turns(windows).collect(), key=lambda r: r.window):
        found[row.conv_id].append(row)
    expected = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert set(found) == set(expected)
    for conv, turns in expected.items():
        turns.sort()
        assert [tuple(t) for w in found[conv] for t in w.turns] == [t[1:] for t in turns]
        assert [t for w in found[conv] for t in w.learned] == [t for _, role, t in turns if role == "assistant"]
        for window in found[conv]:
            assert window.n_tokens <= budget or len(window.turns) == 1
            if turns[0][1] == "system":
                assert window.formatted.startswith("<|start|>system<|text|>be brief<|end|>")


# ---- sharding

def test_shards_are_even_and_numbered(spark):
    rng = random.Random(1)
    placed = sharding.shard_documents(make_docs(spark, ["x" * rng.randrange(300) for _ in range(3000)] + [None, ""]), 8).collect()
    loads, slots = collections.Counter(), collections.defaultdict(list)
    for row in placed:
        loads[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert len(placed) == 3002 and max(loads.values()) - min(loads.values()) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rebalancing_moves_few_slots(spark, tmp_path):
    loads = spark.range(400).select(F.col("id").cast("int").alias("slot"), (F.lit(100) + F.col("id") % 7).alias("bytes"), F.lit(1).alias("records"))
    path = str(tmp_path / "map")
    sharding.save_slot_map(sharding.rebalance(loads, 4), path)
    sharding.save_slot_map(sharding.rebalance(loads, 5, sharding.load_slot_map(spark, path)), path)
    old = {r.slot: r.shard for r in sharding.load_slot_map(spark, path, 1).collect()}
    new = {r.slot: r.shard for r in sharding.load_slot_map(spark, path).collect()}
    moved = [s for s in old if old[s] != new[s]]
    assert 75 <= len(moved) <= 90 and len({*new.values()}) == 5
    assert sum(new[s] == 4 for s in moved) >= len(moved) - 5


def test_slot_map_is_started_and_continued(spark, tmp_path):
    docs, path = make_docs(spark, ["x" * i for i in range(300)]), str(tmp_path / "new-map")
    first = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 4, path).collect()}
    second = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 5, path).collect()}
    assert [sharding.load_slot_map(spark, path, v).count() for v in (1, 2)] == [sharding.SLOTS] * 2
    assert set(second.values()) == set(range(5)) and sum(first[i] == second[i] for i in first) > 150


def test_sharding_an_empty_table(spark):
    assert sharding.shard_documents(make_docs(spark, ["x"]).limit(0)).count() == 0


# ---- quality rules

def test_statistics_match_plain_python(spark):
    rng = random.Random(5)
    texts = [prose(rng, n, 12) for n in (1, 2, 3, 60, 200)] + [None, "", " \t\n", "a b\nc\na b\n \n\n", "go " * 300, "#a $$ |<b>&"]
    for row in outliers.text_statistics(make_docs(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        places = collections.defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = {p + k for at in places.values() if len(at) > 1 for p in at for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(8)
    good = [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(100)) for _ in range(300)]
    junk = ["### $$$ " + text.replace(" ", " *** ") for text in good[:20]]
    rows = outliers.judge_documents(make_docs(spark, good + junk + ["short", None])).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(rows) == 322 and len(kept & set(range(300))) >= 297 and not kept & set(range(300, 322))
    assert outliers.judge_documents(make_docs(spark, ["x"]).limit(0)).count() == 0


# ---- line deduplication

def one_word_apart(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(11)
    base = [prose(rng, rng.randrange(5, 14), 50) for _ in range(12)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            words = rng.choice(base).split()
            at, kind = rng.randrange(len(words)), rng.randrange(5)
            words[at:at + (kind != 1)] = [[words[at]], ["new"], [], [f"z{rng.randrange(4)}"], [words[at]]][kind]
            lines.append(rng.choice(["", " "]) + " ".join(words))
        texts.append("\n".join(lines + [""] * rng.randrange(2)))
    # made-up lines of few words with small differences, and some of one long word
    texts += [None, "", "\n\n", "one\none", "Chapter One: The Long Road Home", "Chapter One: The Long Roads Home\nChapter Two: The Long Road Home",
              "今天天气很好我们一起去公园散步然后回家吃饭吧", "今天天气很好我们一起去公园跑步然后回家吃饭吧", "今天天气很好我们一起去公园跑步后回家吃饭", "公园散步然后\n公园跑步然后",
              "a b c d e f g h i j k l m n o p q r s t", "abcdefghijklmnopqrst", "abcdefghijklmnopqrs\nabcdefghij klmnopqrst"]
    similar = lambda a, b: one_word_apart(*((a, b) if min(len(a), len(b)) >= 8 else (" ".join(a), " ".join(b)))) if (
        min(len(a), len(b)) >= 8 or max(len(a), len(b)) < 8 and min(len(" ".join(a)), len(" ".join(b))) >= 20) else False
    seen, expected = [], {}
    for number, text in enumerate(texts):
        left = []
        for line in (text or "").split("\n"):
            words = line.strip(" \t\r").split(" ")
            repeat = line.strip() and any(words == old or similar(words, old) for old in seen)
            if line.strip():
                seen.append(words)
            if not repeat:
                left.append(line)
        expected[number] = None if text is None else "\n".join(left)
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(make_docs(spark, texts)).collect()}
    assert found == expected


# ---- near copies

def shingles(text):
    words = plain(text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_similar_documents_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    rng = random.Random(13)
    texts = []
    for _ in range(6):
        words = prose(rng, 120, 5000).split()
        for _ in range(15):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [None, "", "...", "hello world", "Hello, world!", prose(rng, 3000, 10**6)]
    sets = [shingles(t) for t in texts]
    near = [{j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [min([roots[i], *(roots[j] for j in near[i])]) for i in range(len(texts))]
    rows = jaccard.similar_documents(make_docs(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (roots[i], len(near[i])) for i in range(len(texts))}
    assert jaccard.similar_documents(make_docs(spark, ["x"]).limit(0)).count() == 0


def test_digest_of_conversation(spark):
    made = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a")], "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(chat.format_conversations(made)).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\nq\nassistant\na\n").hexdigest() and row.loss_chars == 1
