"""Drawing the documents that look most like a target text collection, with some chance.

Words fall into hash buckets. A bucket gains weight the more frequent it is in the
target than in the corpus, and a document weighs the mean of its words' gains. Adding
a Gumbel number to each weight and taking the highest sums draws without
replacement, in proportion to the exponentials of the weights.

The lowest sum drawn is found without sorting the corpus. Each partition reports
the median of its keys and how many there are. At least a quarter of all keys lie
on each side of the median of those medians, weighted by size, so each round
discards a share of the keys for certain.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.llm.byte_words import NOT_PLAIN, cut_words, slices
from cdrkit.operators.indexing import with_dense_index
from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
#: Keys left over at the end of the search, of which the exact one is then picked.
LAST_KEYS = 50_000


def word_buckets(texts: pa.Array, run: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, rows): the hash bucket of every run of ``run`` words, and the text it is from."""
    words, rows, _ = cut_words(texts, NOT_PLAIN)
    if run > 1:
        count = max(len(words) - run + 1, 0)
        inside = rows[:count] == rows[len(rows) - count:]
        words = pc.binary_join_element_wise(*[words.slice(i, count) for i in range(run)], " ").filter(pa.array(inside))
        rows = rows[:count][inside]
    coded = words.dictionary_encode()
    codes = np.fromiter(map(zlib.crc32, coded.dictionary.cast(pa.binary()).to_pylist()), np.int64)
    return codes[coded.indices.to_numpy()] if len(words) else codes, rows


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, run: int = 1) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            totals += np.bincount(word_buckets(batch.column("text"), run)[0] % buckets, minlength=buckets)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets)
    for row in rows.collect():  # one row per bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket frequencies, target over corpus, rounded down."""
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, run: int = 1) -> DataFrame:
    """``docs`` without ``text``, with ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""
    names = [name for name in docs.columns if name != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = len(batch)
            found, rows = word_buckets(batch.column("text"), run)
            features = np.bincount(rows, minlength=n)
            words = features if run == 1 else np.bincount(word_buckets(batch.column("text"))[1], minlength=n)
            # sums of whole numbers, so exact
            sums = np.bincount(rows, gains[found % len(gains)], minlength=n).astype(np.int64)
            weights = sums // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in names],
                                              *map(pa.array, (words, features, weights))], names=columns)

    columns = [*names, "n_words", "n_features", "weight"]
    schema = docs.select(*names, *[F.lit(0).cast("long").alias(name) for name in columns[len(names):]]).schema
    return docs.select(*names, "text").mapInArrow(weigh, schema)


def cutoff_key(keys: DataFrame, wanted: int, last: int = LAST_KEYS) -> list[int]:
    """The key that is number ``wanted`` in ascending order.

    ``keys`` has whole-number columns, compared from left to right, and no row twice.
    """
    names, written = keys.columns, keys.count()
    left = written

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            columns = [column.to_numpy() for column in pa.Table.from_batches(held).columns]
            middle = np.lexsort(columns[::-1])[len(columns[0]) // 2]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*[c[middle] for c in columns], len(columns[0]))],
                                             names=[*names, "n"])

    while left > last:
        found = keys.mapInArrow(medians, ", ".join(f"{name} long" for name in [*names, "n"]))
        *columns, n = [column.to_numpy() for column in found.toArrow().columns]  # one row per partition
        order = np.lexsort(columns[::-1])
        middle = order[np.searchsorted(np.cumsum(n[order]), n.sum() / 2)]
        pivot = F.struct(*[F.lit(int(column[middle])).cast("long").alias(name) for name, column in zip(names, columns)])
        first = keys.filter(F.struct(*names) <= pivot)
        size = first.count()
        if wanted <= size:
            keys, left = first, size
        else:
            keys, left, wanted = keys.filter(F.struct(*names) > pivot), left - size, wanted - size
        if 8 * left < written:
            keys, written = stored(keys, "keys-left"), left
    columns = [column.to_numpy() for column in keys.toArrow().columns]
    at = np.lexsort(columns[::-1])[wanted - 1]
    return [int(column[at]) for column in columns]


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                     run: int = 1, buckets: int = BUCKETS, seed: int = SEED, last: int = LAST_KEYS) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, rounded down. ``rank`` is their order and null for all others. The
    random part of ``score`` depends on ``seed`` and ``doc_id`` alone. Equal scores go
    to the smaller ``doc_id``; null ids come last. Repeated rows are drawn one by
    one. Null texts have no words. ``doc_id`` must be a whole number.
    """
    with temporary_tables(docs.sparkSession):
        gains = bucket_gains(bucket_counts(docs, buckets, run), bucket_counts(target, buckets, run))
        text_id = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
        chance = (F.conv(F.substring(F.sha2(text_id, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
        luck = F.floor(-1000 * F.log(-F.log(chance)))
        weighed = weigh_documents(docs.select("doc_id", "text"), gains, run).withColumn("score", F.col("weight") + luck)
        weighed = stored(weighed.withColumn("row", F.monotonically_increasing_id()), "weights")
        # ascending keys: highest score first, then the smaller id, then the row for repeated ids
        keys = weighed.filter(F.col("n_words") >= min_words).select(
            (-F.col("score")).alias("below"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("id"), "row")
        keys = stored(keys, "keys")
        drawn = percent * keys.count() // 100
        winners = keys.limit(0)
        if drawn:
            cut = F.struct(*[F.lit(part).cast("long").alias(name) for name, part in zip(keys.columns, cutoff_key(keys, drawn, last))])
            winners = keys.filter(F.struct(*keys.columns) <= cut)
        ranked = with_dense_index(winners, keys.columns, "rank").select("row", (F.col("rank") + 1).alias("rank"))
        return stored(weighed.join(ranked, "row", "left").drop("row"), "draw", keep=True)


def draw_like_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, and the tenth of them drawn for likeness to the benchmark texts."""
    drawn = draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
