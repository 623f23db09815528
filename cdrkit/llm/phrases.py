"""Finding word pairs, triples and quadruples that belong together.

Phrases are counted in counting quotient filters. Words get whole numbers, and the
numbers of a phrase are packed into one key. The key is permuted, so that all keys
are spread evenly and can be restored. Its first bits, the quotient, are told by
the place in the filter, and only the rest is stored, with the count. Nothing is
lost or estimated. Each task sends one small sorted filter per range of quotients,
and filters of the same range are merged.

A phrase is only as frequent as its parts, so longer phrases are counted only
where both shorter ones inside them were frequent.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.llm.bit_table import bit_table, has_bit
from cdrkit.llm.byte_words import byte_set, cut_words, slices
from cdrkit.operators.indexing import with_dense_index
from cdrkit.operators.topk import top_k_per_group
from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one around it has at least this share of its occurrences.
ABSORBED = 80
BEST = 2000
STOPS = byte_set(".,;:!?", range(0x0A, 0x0E))
BETWEEN_WORDS = STOPS | byte_set(" \t")

QUOTIENT_BITS = 16
#: Memory of a task: texts are split and counted in blocks of about so many bytes.
BLOCK_BYTES = 4_000_000
#: Phrases of the corpus for each filter that is merged, at most.
PER_FILTER = 4_000_000
MIX = [(np.uint64(0xBF58476D1CE4E5B9), np.uint64(32)), (np.uint64(0x94D049BB133111EB), np.uint64(29))]
UNMIX = [(np.uint64(pow(int(factor), -1, 1 << 64)), shift) for factor, shift in MIX]


def mix(keys: np.ndarray) -> np.ndarray:
    """An invertible permutation of 64-bit keys."""
    for factor, shift in MIX:
        keys = keys * factor
        keys = keys ^ (keys >> shift)
    return keys


def unmix(keys: np.ndarray) -> np.ndarray:
    for factor, shift in reversed(UNMIX):
        restored = keys ^ (keys >> shift)
        restored = keys ^ (restored >> shift)
        keys = (keys ^ (restored >> shift)) * factor
    return keys


def pack(words: list[np.ndarray]) -> list[np.ndarray]:
    """One or two permuted 64-bit keys of two to four 32-bit word numbers; the first one alone is spread evenly."""
    words = [w.astype(np.uint64) for w in words] + [np.zeros(1, np.uint64)] * (len(words) % 2)
    pairs = [(words[i] << np.uint64(32)) | words[i + 1] for i in range(0, len(words), 2)]
    if len(pairs) == 1:
        return [mix(pairs[0])]
    return [mix(pairs[0] ^ mix(pairs[1])), pairs[1] + np.zeros_like(pairs[0])]


def unpack(keys: list[np.ndarray], size: int) -> list[np.ndarray]:
    """The word numbers behind the keys of :func:`pack`."""
    pairs = [unmix(keys[0])] if len(keys) == 1 else [unmix(keys[0]) ^ mix(keys[1]), keys[1]]
    words = [part for pair in pairs for part in (pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF))]
    return [w.astype(np.int64) for w in words[:size]]


def add_up(keys: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct keys with their summed counts, or how often each occurs."""
    order = np.argsort(keys[0], kind="stable") if len(keys) == 1 else np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    first = np.ones(len(order), bool)
    first[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    at = np.flatnonzero(first)
    if counts is None:
        return [key[at] for key in keys], np.diff(np.r_[at, len(order)])
    return [key[at] for key in keys], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def write_filters(keys: list[np.ndarray], counts: np.ndarray, range_bits: int) -> pa.RecordBatch:
    """A filter for each range of quotients: the number of keys of each quotient, their remainders and counts."""
    quotients = (keys[0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
    width = 1 << QUOTIENT_BITS - range_bits
    ends = np.searchsorted(quotients, np.arange(0, (1 << QUOTIENT_BITS) + 1, width))
    remainder = keys[0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :8 - QUOTIENT_BITS // 8]
    rows = []
    for number in np.flatnonzero(np.diff(ends)):
        low, high = ends[number], ends[number + 1]
        found = counts[low:high]
        kind = np.uint8 if found.max() < 256 else np.int64
        rest = [np.ascontiguousarray(remainder[low:high]).tobytes(), *[key[low:high].tobytes() for key in keys[1:]]]
        runs = np.bincount(quotients[low:high] - number * width, minlength=width).astype(np.int32)
        rows.append((int(number), runs.tobytes(), rest, found.astype(kind).tobytes()))
    return pa.RecordBatch.from_pylist([dict(zip(("range", "runs", "rest", "counts"), row)) for row in rows], schema=FILTER)


FILTER = pa.schema([("range", pa.int64()), ("runs", pa.binary()), ("rest", pa.list_(pa.binary())), ("counts", pa.binary())])


def read_filter(number: int, runs: bytes, rest: list[bytes], counts: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted keys and counts of a filter."""
    runs = np.frombuffer(runs, np.int32)
    quotients = np.repeat(np.arange(number * len(runs), (number + 1) * len(runs)), runs).astype(np.uint64)
    bytes_each = 8 - QUOTIENT_BITS // 8
    whole = np.zeros((len(quotients), 8), np.uint8)
    whole[:, :bytes_each] = np.frombuffer(rest[0], np.uint8).reshape(-1, bytes_each)
    first = whole.view("<u8").ravel() | (quotients << np.uint64(64 - QUOTIENT_BITS))
    found = np.frombuffer(counts, np.uint8 if len(counts) == len(quotients) else np.int64).astype(np.int64)
    return [first, *[np.frombuffer(part, np.uint64) for part in rest[1:]]], found


def word_blocks(docs: DataFrame) -> DataFrame:
    """(block, codes, entries): texts as lists of places in the block's own list of distinct words, 0 between pieces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_BYTES):
            words, rows, pieces = cut_words(batch.column("text"), BETWEEN_WORDS, STOPS)
            if not len(words):
                continue
            langs, words = batch.column("lang").dictionary_encode(), words.dictionary_encode()
            size = len(words.dictionary)
            both = langs.indices.to_numpy()[rows].astype(np.int64) * size + words.indices.to_numpy()
            distinct, codes, counts = np.unique(both, return_inverse=True, return_counts=True)
            breaks = np.flatnonzero(np.diff(pieces)) + 1
            codes = np.insert(codes.astype(np.int32) + 1, breaks, 0)
            entries = pa.StructArray.from_arrays([
                langs.dictionary.take(pa.array(distinct // size)), words.dictionary.take(pa.array(distinct % size)),
                pa.array(counts)], names=["lang", "word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([codes.tobytes()]), pa.ListArray.from_arrays(
                pa.array([0, len(distinct)], pa.int32()), entries)], names=["codes", "entries"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = texts.mapInArrow(encode, "codes binary, entries array<struct<lang:string,word:string,n:long>>")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks")


def numbered_texts(blocks: DataFrame, frequent: DataFrame) -> DataFrame:
    """(ids): the blocks with the numbers of frequent words, and 0 for all other words and between pieces."""

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, places, ids in zip(*[batch.column(name) for name in ("codes", "places", "ids")]):
                codes = np.frombuffer(codes.as_buffer(), np.int32)
                table = np.zeros(codes.max() + 1, np.int32)
                table[places.values.to_numpy() + 1] = ids.values.to_numpy()
                codes = table[codes]
                # a row of zeros says no more than one
                codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
                yield pa.RecordBatch.from_arrays([pa.array([codes.tobytes()])], names=["ids"])

    entries = blocks.select("block", F.posexplode("entries").alias("place", "entry")).select("block", "place", "entry.lang", "entry.word")
    found = entries.join(frequent, ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("found"))
    joined = blocks.join(found, "block").select("codes", F.col("found.place").alias("places"), F.col("found.id").cast("array<int>").alias("ids"))
    return stored(joined.mapInArrow(renumber, "ids binary"), "numbered-texts")


def count_phrases(texts: DataFrame, size: int, known: np.ndarray | None, total: int, min_count: int) -> DataFrame:
    """(words, n, key) for all phrases of ``size`` words found ``min_count`` times; ``known`` is the bit table of those one word shorter."""
    spark = texts.sparkSession
    range_bits = min(QUOTIENT_BITS, max(4, int(total // PER_FILTER).bit_length()))
    shared = None if known is None else spark.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in batch.column(0):
                ids = np.frombuffer(ids.as_buffer(), np.int32)
                starts = np.arange(max(len(ids) - size + 1, 0))
                for i in range(size):
                    starts = starts[ids[starts + i] != 0]
                if shared is not None:
                    for skip in (0, 1):
                        starts = starts[has_bit(shared.value, pack([ids[starts + skip + i] for i in range(size - 1)])[0])]
                if len(starts):
                    yield write_filters(*add_up(pack([ids[starts + i] for i in range(size)])), range_bits)

    def merge(filters: pa.Table) -> pa.Table:
        read = [read_filter(*row.values()) for row in filters.to_pylist()]
        keys, counts = add_up([np.concatenate(part) for part in zip(*[keys for keys, _ in read])], np.concatenate([n for _, n in read]))
        often = counts >= min_count
        keys, counts = [key[often] for key in keys], counts[often]
        words = np.stack(unpack(keys, size), axis=1).astype(np.int32) if len(counts) else np.zeros((0, size), np.int32)
        ends = pa.array(np.arange(len(counts) + 1) * size, pa.int32())
        return pa.table([pa.ListArray.from_arrays(ends, pa.array(words.ravel())), pa.array(counts), pa.array(keys[0].view(np.int64))],
                        names=["words", "n", "key"])

    filters = texts.mapInArrow(count, "range long, runs binary, rest array<binary>, counts binary")
    return stored(filters.groupBy("range").applyInArrow(merge, "words array<int>, n long, key long"), f"phrases-{size}")


def score_phrases(phrases: DataFrame, absorbed: int = ABSORBED) -> DataFrame:
    """(words, a, l, r, score) for the phrases of two words or more that no longer one absorbs.

    A phrase is cut in two wherever that gives the lowest score, the share of the
    occurrences of its parts that are part of it.
    """
    found = phrases.filter(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("left", F.slice("words", 1, F.col("k"))).withColumn("right", F.expr("slice(words, k + 1, size(words) - k)"))
    part = lambda name, n: phrases.select(F.col("words").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right")
    score = F.expr("(cast(2000000 AS decimal(7, 0)) * cast(a AS decimal(20, 0))) div (l + r)")
    lowest = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = found.filter(F.size("words") > 2).withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
    inner = inner.groupBy(F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("a").alias("around"))
    kept = lowest.join(inner, "words", "left").filter(f"around IS NULL OR 100 * around < {absorbed} * a")
    return kept.select("words", "a", "cut.l", "cut.r", "cut.score")


def find_phrases(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST, longest: int = LONGEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do,
    ``n`` the words of the language. Phrases never cross punctuation or line breaks. Null
    languages are ``und``. Null and empty texts have no words. Repeated rows all count.
    """
    with temporary_tables(docs.sparkSession):
        blocks = word_blocks(docs)
        entries = blocks.select(F.explode("entries").alias("entry")).select("entry.*")
        words = stored(entries.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
        totals = stored(words.groupBy("lang").agg(F.sum("n").alias("total")), "language-sizes")
        frequent = with_dense_index(words.filter(F.col("n") >= min_count), ["lang", "word"], "id")
        frequent = stored(frequent.withColumn("id", (F.col("id") + 1).cast("int")), "frequent-words")
        texts = numbered_texts(blocks, frequent.select("lang", "word", "id"))
        total = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
        phrases, known = frequent.select(F.array("id").alias("words"), "n"), None
        for size in range(2, longest + 1):
            counted = count_phrases(texts, size, known, total, min_count)
            phrases = phrases.unionByName(counted.select("words", "n"))
            known = bit_table(counted)
        scored = stored(score_phrases(phrases), "scored-phrases")
        named = scored.select("words", F.posexplode("words").alias("at", "id")).join(frequent.select("id", "lang", "word"), "id")
        named = named.groupBy("words").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("named"))
        named = scored.join(named, "words").withColumn("phrase", F.array_join("named.word", " "))
        order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
        ranked = top_k_per_group(named.drop("words", "named"), ["lang"], "phrase", order, best).join(totals, "lang")
        return stored(ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                    F.col("total").alias("n"), "score"), "phrases", keep=True)


def find_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language in all documents."""
    return find_phrases(read_table(spark, folder, "documents"))
