"""A smoothed n-gram language model as a weighted automaton with failure arcs.

Its states are the start of a text and all words of the training texts. An arc leads
from a word to each word that has followed it. Where a state has no arc for the next
word, its failure arc leads to the root, at a cost, and the root reads any word by its
frequency. A walk through a text keeps its state from word to word and adds up the log
probabilities of the arcs that it takes.

The whole automaton may be far larger than memory. So texts are packed into blocks, and
each block gets just the part of the automaton that its texts can reach. Every word and
every word pair counts, however rare. Both are known by 64-bit hashes.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISCOUNT = 0.75
#: Codes of the places before the first and after the last word of a text.
START, END = 0x3C79AC492BA7B653, 0x1C69B3F74AC4AE35
SPACE = r"[\x20\x09-\x0D]+"
#: A block is closed after the text with which it reaches so many words.
BLOCK_WORDS = 1_000_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def word_codes(text: Column) -> Column:
    """Hashes of the words between space, tab, line and page breaks, from START to END."""
    words = F.array_remove(F.split(text, SPACE), "")
    mark = lambda code: F.array(F.lit(code).cast("long"))
    return F.concat(mark(START), F.transform(words, lambda word: F.xxhash64(word)), mark(END))


def to_bytes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, compressed after their length.

    Alike bytes stand together and take little room. The numbers stay packed on their way
    through tables and shuffles, so that Spark never holds them at full size.
    """
    data = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    """Undo :func:`to_bytes`."""
    data = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Blocks of consecutive texts: their ids, whether to learn from them, their lengths, and their words.

    ``words`` has the distinct word codes of a block in ascending order, ``text`` the places
    in it of all words, text after text; see :func:`to_bytes`. ``n_codes`` is the length of both.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_ids array<{kind}>, learn array<boolean>, sizes array<int>, n_codes long, words binary, text binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = batch.column("codes").value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            at = 0
            while at < len(sizes):
                end = min(np.searchsorted(ends, ends[at] - sizes[at] + block_words) + 1, len(sizes))
                part = batch.slice(at, end - at)
                words, text = np.unique(part.column("codes").flatten().to_numpy(zero_copy_only=False), return_inverse=True)
                columns = [pa.array([block]), *[pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (
                    part.column("doc_id"), part.column("learn"), pa.array(sizes[at:end].astype(np.int32)))],
                    pa.array([len(words) + len(text)]), pa.array([to_bytes(words)]), pa.array([to_bytes(text.astype(np.int32))])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "doc_ids", "learn", "sizes", "n_codes", "words", "text"])
                block, at = block + 1, end

    codes = word_codes(lower_ascii(F.col("text"))).alias("codes")
    return docs.select("doc_id", F.coalesce("learn", F.lit(False)).alias("learn"), codes).mapInArrow(pack, schema)


def steps_of(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The steps that a walk through all texts of a block takes.

    Returned are the distinct (state, word) steps as single numbers, which of them each
    step is, and the state before it and the word that it reads.
    """
    inside = text[1:] != np.searchsorted(words, START)
    states, read = text[:-1][inside], text[1:][inside]
    distinct, which = np.unique(states.astype(np.int64) * len(words) + read, return_inverse=True)
    return distinct, which, states, read


def in_order(words: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a block's words and steps in ascending order, and the place of each among words, then steps."""
    states, read = np.divmod(distinct, len(words))
    bits = words.view(np.uint64)[states]
    codes = np.concatenate([words, ((bits << np.uint64(1)) | (bits >> np.uint64(63))).view(np.int64) ^ words[read]])
    order = np.argsort(codes, kind="stable")
    return codes[order], order


def words_and_text(blocks: pa.Table | pa.RecordBatch, i: int = 0) -> tuple[np.ndarray, np.ndarray]:
    return from_bytes(blocks.column("words")[i].as_py(), np.int64), from_bytes(blocks.column("text")[i].as_py(), np.int32)


def dealt(block: int, codes: np.ndarray, n: np.ndarray, ranges: int) -> pa.Table:
    """Rows (range, block, codes, n): sorted codes with their counts, cut into equal ranges of all codes."""
    borders = (np.arange(1, ranges) * ((1 << 64) / ranges) - (1 << 63)).astype(np.int64)
    cuts = np.searchsorted(codes, borders)
    used = np.flatnonzero(np.diff(np.r_[0, cuts, len(codes)]))
    codes, n = np.split(codes, cuts), np.split(n.astype(np.int64), cuts)
    return pa.table({"range": used.astype(np.int32), "block": np.full(len(used), block),
                     "codes": pa.array([to_bytes(codes[i]) for i in used], pa.binary()),
                     "n": pa.array([to_bytes(n[i]) for i in used], pa.binary())})


DEALT = "range int, block long, codes binary, n binary"


def unpacked(rows: pa.Table, name: str, kind: type = np.int64) -> list[np.ndarray]:
    return [from_bytes(part.as_py(), kind) for part in rows.column(name)]


def summed(counts: DataFrame) -> DataFrame:
    """Replace the counts that each block has by sums over all blocks.

    ``first`` marks one of the blocks with a code, and ``n_new`` is how many codes with a
    count are marked in a row. Codes are spread evenly and a block has each only once, so
    no range gets too large.
    """

    def add(rows: pa.Table) -> pa.Table:
        codes = unpacked(rows, "codes")
        cuts = np.cumsum([len(part) for part in codes])[:-1]
        _, at, which = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
        first = np.zeros(len(which), bool)
        first[at] = True
        total = np.bincount(which, np.concatenate(unpacked(rows, "n")), len(at)).astype(np.int64)[which]
        return pa.table({"range": rows.column("range"), "block": rows.column("block"),
                         "n": [to_bytes(part) for part in np.split(total, cuts)],
                         "first": [to_bytes(part) for part in np.split(first, cuts)],
                         "n_new": [np.count_nonzero(part) for part in np.split(first & (total > 0), cuts)]})

    return counts.groupBy("range").applyInArrow(add, "range int, block long, n binary, first binary, n_new long")


def joined(rows: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    """The numbers in one column of a block, range after range."""
    return np.concatenate(unpacked(rows.sort_by("range"), name, kind))


def count_steps(blocks: DataFrame, ranges: int) -> DataFrame:
    """How often the training texts of each block have its words and steps, 0 for those that only other texts have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                learn, sizes = (batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in ("learn", "sizes"))
                words, text = words_and_text(batch, i)
                distinct, which, _, _ = steps_of(words, text)
                codes, order = in_order(words, distinct)
                n = np.concatenate([np.bincount(text, np.repeat(learn.astype(float), sizes), len(words)),
                                    np.bincount(which, np.repeat(learn.astype(float), sizes - 1), len(distinct))])
                yield from dealt(batch.column("block")[i].as_py(), codes, n[order], ranges).to_batches()

    return blocks.drop("doc_ids").mapInArrow(count, DEALT)


def count_arcs(blocks: DataFrame, steps: DataFrame, ranges: int) -> DataFrame:
    """How many arcs leave each word of a block, an arc that several blocks have being counted in one of them."""

    def count(block: pa.Table, steps: pa.Table) -> pa.Table:
        words, text = words_and_text(block)
        distinct, _, _, _ = steps_of(words, text)
        _, order = in_order(words, distinct)
        new = np.zeros(len(order), bool)
        new[order] = joined(steps, "first", bool) & (joined(steps, "n") > 0)
        arcs = np.bincount(distinct[new[len(words):]] // len(words), minlength=len(words))
        return dealt(block.column("block")[0].as_py(), words, arcs, ranges)

    blocks = blocks.select("block", "words", "text")
    return blocks.groupBy("block").cogroup(steps.groupBy("block")).applyInArrow(count, DEALT)


def score_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Score every whole text of ``docs`` by a model of those rows whose ``learn`` is true.

    ``docs`` has ``doc_id``, ``text`` and ``learn``; a null ``learn`` counts as false, a null
    text as empty. Rows that share a ``doc_id`` are scored one by one. Returned columns:

    * ``doc_id``
    * ``n_tokens``: words and the end of the text; ``n_known``: those that the model knows
    * ``train_tokens``: words and ends that the model has learned from
    * ``base_score``: log10 probability by word frequency alone; ``score``: that of the automaton
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    with temporary_tables(docs.sparkSession):
        blocks = stored(pack_blocks(docs, block_words), "text-blocks")
        learned = F.aggregate(F.arrays_zip("learn", "sizes"), F.lit(0).cast("long"), lambda n, x: n + F.when(x.learn, x.sizes - 1).otherwise(0))
        sums = blocks.agg(F.coalesce(F.sum(learned), F.lit(0)).alias("learned"),
                          F.coalesce(F.sum("n_codes"), F.lit(0)).alias("all")).first()
        ranges = int(sums["all"] // (2 * block_words)) + 1
        steps = stored(summed(count_steps(blocks, ranges)), "steps")
        arcs = stored(summed(count_arcs(blocks, steps, ranges)), "arcs")
        # each word but the end is a state, and so is the start: there are as many states as words
        total = sums["learned"]
        mass = total + 0.5 * ((arcs.agg(F.sum("n_new")).first()[0] or 0) + 1)

        def walk(block: pa.Table, reachable: pa.Table) -> pa.Table:
            sizes = block.column("sizes")[0].values.to_numpy()
            words, text = words_and_text(block)
            distinct, which, states, read = steps_of(words, text)
            _, order = in_order(words, distinct)
            n = np.zeros(len(order))
            n[order] = joined(reachable.filter(pc.field("is_step")), "n")
            arcs = joined(reachable.filter(~pc.field("is_step")), "n")
            root = (n[read] + 0.5) / mass
            # an unknown word leaves the walk at the root, where nothing is paid for failing
            left = n[states]
            failure = np.where(left > 0, DISCOUNT * arcs[states] / np.maximum(left, 1), 1.0)
            taken = np.maximum(n[len(words):][which] - DISCOUNT, 0) / np.maximum(left, 1)
            row = np.repeat(np.arange(len(sizes)), sizes - 1)
            add = lambda values: np.bincount(row, values, len(sizes))
            return pa.table({"doc_id": block.column("doc_ids")[0].values, "n_tokens": (sizes - 1).astype(np.int64),
                             "n_known": add(n[read] > 0).astype(np.int64), "base_score": add(np.log10(root)),
                             "score": add(np.log10(taken + failure * root))})

        reachable = steps.withColumn("is_step", F.lit(True)).unionByName(arcs.withColumn("is_step", F.lit(False))).drop("first", "n_new")
        scored = blocks.drop("learn").groupBy("block").cogroup(reachable.groupBy("block")).applyInArrow(
            walk, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
        return stored(scored.withColumn("train_tokens", F.lit(total).cast("long")), "scores", keep=True)


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, by a model of four fifths of them chosen by checksum of the id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    scored = score_documents(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
