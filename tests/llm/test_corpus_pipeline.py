"""Pipeline stages on made-up documents whose ids are missing or repeated."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_rows(n, ids):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    return [(ids(i), text, "en", "web", len(text)) for i in range(n) for text in [" ".join(word() for _ in range(100))]]


def test_one_row_of_each_near_copy_stays(spark):
    rows = made_rows(6, lambda i: i if i < 4 else None)
    copy = (9, rows[0][1] + " end", *rows[0][2:])
    docs = spark.createDataFrame([copy] + rows + rows, DOCS)
    left = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows, key=str)


def test_line_dedup_keeps_texts_without_ids(spark):
    rows = made_rows(6, lambda i: i if i < 3 else None)
    left = corpus_pipeline.line_dedup(spark, spark.createDataFrame(rows + rows, DOCS), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows, key=str)


def test_quality_rules_keep_documents_without_ids(spark):
    rows = made_rows(300, lambda i: i if i % 3 else None)
    left = corpus_pipeline.quality_rules(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert len(left) >= 297 and sum(row.doc_id is None for row in left) >= 97
