"""Removing lines that repeat an earlier line of the corpus, exactly or with one word or character changed.

Near-equal lines are found by their deletion neighbourhood: two lines are within
one edit if and only if they become equal when at most one unit is deleted
from each. Every line offers hashes of itself without one unit, and equal hashes
meet. Only the earliest line of each meeting is passed on, never all pairs.

The units are words. Lines of few words, such as titles and text in scripts without
spaces, are compared by characters instead.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: In lines of fewer words, one word is too large a part: there, one character may differ.
MIN_WORDS = 8
#: Lines of fewer words and characters must be equal: one character may be all that tells them apart.
MIN_CHARS = 20
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def trimmed_lines(text: Column) -> Column:
    """Lines of a text without white space at their ends."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))


def line_units(line: Column, min_words: int) -> Column:
    """The words of a line, or its characters if it has fewer than ``min_words`` words."""
    words = F.split(line, " ")
    return F.when(F.size(words) >= min_words, words).otherwise(F.split(line, ""))


def _half_keys(first: str, last: str, n: str, kind: int) -> Column:
    """Hashes of a line's halves, as they would look to a partner of the same length or one unit shorter.

    ``first`` and ``last`` are SQL for the first and last {k} units of ``_line``, which has ``n``. One edit leaves
    one half untouched, so a line that shares no half has no partner.
    """
    half = lambda n: f"""xxhash64({n}, {kind}, {first.format(k=f'({n}) div 2')}),
        xxhash64({n}, {kind + 1}, {last.format(k=f'({n}) - ({n}) div 2')})"""
    return F.expr(f"array({half(n)}, {half(f'{n} - 1')})")


@F.pandas_udf(ArrayType(LongType()))
def deletion_hashes(codes: pd.Series) -> pd.Series:
    """Hashes of a sequence without its first, second, ... unit; the last entry is that of the whole."""

    def one(words: np.ndarray) -> np.ndarray:
        words = np.asarray(words, np.int64).view(np.uint64)
        powers = np.full(len(words), BASE, np.uint64)
        powers[0] = 1
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers))])
        after = (before[-1] - before[1:]) * np.uint64(UNBASE)
        return np.append(before[:-1] + after, before[-1]).view(np.int64)

    return codes.map(one)


def earliest_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(line, halves): the first occurrence (doc_id, line_no) of every distinct line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(trimmed_lines(F.col("text"))).alias("line_no", "_line")).filter("_line != ''")
    spaces = F.char_length("_line") - F.char_length(F.replace("_line", F.lit(" ")))
    by_words = _half_keys("substring_index(_line, ' ', {k})", "substring_index(_line, ' ', -({k}))", "_n", 1)
    by_chars = _half_keys("left(_line, {k})", "right(_line, {k})", "char_length(_line)", 3)
    halves = F.when(F.col("_n") >= min_words, by_words).when(F.char_length("_line") >= MIN_CHARS, by_chars)
    keyed = lines.withColumn("_n", spaces + 1).select(F.xxhash64(F.lit(1), "_line").alias("k1"), F.xxhash64(F.lit(2), "_line").alias("k2"),
                         F.struct("doc_id", "line_no").alias("line"), halves.alias("halves"))
    parts = [F.max(F.col("halves")[i]).alias(f"h{i}") for i in range(4)]
    return keyed.groupBy("k1", "k2").agg(F.min("line").alias("line"), *parts).select(
        "line", F.when(F.col("h0").isNotNull(), F.array("h0", "h1", "h2", "h3")).alias("halves"))


def near_repeats(docs: DataFrame, firsts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(line): distinct lines within one edit of an earlier distinct line."""
    halves = firsts.filter("halves IS NOT NULL").select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    suspects = halves.join(shared, "half", "left_semi").groupBy("line.doc_id").agg(F.collect_set("line.line_no").alias("_at"))
    suspects = stored(suspects.withColumnRenamed("doc_id", "_doc"), "suspect-lines")
    words = (docs.select("doc_id", "text").join(suspects, F.col("doc_id").eqNullSafe(F.col("_doc")))
             .select("doc_id", "_at", F.posexplode(trimmed_lines(F.col("text"))).alias("line_no", "_line"))
             .filter(F.array_contains("_at", F.col("line_no")))
             .select(F.struct("doc_id", "line_no").alias("line"), line_units(F.col("_line"), min_words).alias("words"),
                     (F.size(F.split("_line", " ")) >= min_words).alias("by_words")))
    words = stored(words.dropDuplicates(["line"]), "suspect-words")
    hashes = deletion_hashes(F.transform("words", lambda word: F.xxhash64("by_words", word)))
    entries = stored(words.select("line", F.size("words").alias("n"), F.posexplode(hashes).alias("without", "hash")), "deletions")
    met = entries.groupBy("hash").agg(F.count("*").alias("k")).filter("k > 1").select("hash")
    entries = stored(entries.join(met, "hash", "left_semi"), "met-deletions")
    whole = entries.filter("without = n").select("line", "hash")
    less = entries.filter("without < n").select("line", "hash", "without", "n")
    earliest = lambda df, *keys: df.groupBy(*keys).agg(F.min("line").alias("earlier"))
    found = [less.join(earliest(less, "hash", "without", "n"), ["hash", "without", "n"]),
             less.join(earliest(whole, "hash"), "hash"), whole.join(earliest(less, "hash"), "hash")]
    pairs = [f.filter("earlier < line").select("line", "earlier") for f in found]
    pairs = pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).distinct()
    both = (pairs.join(words, "line").withColumnRenamed("words", "a")
            .join(words.select(F.col("line").alias("earlier"), F.col("words").alias("b")), "earlier"))
    return both.filter(within_one_edit("a", "b")).select("line").distinct()


def within_one_edit(a: str, b: str) -> Column:
    """True where two arrays differ by at most one replaced, added or removed entry."""
    same = f"coalesce(array_min(filter(sequence(0, size({a})), i -> NOT get({a}, i) <=> get({b}, i))), size({a}))"
    rest = lambda x, skip: f"slice({x}, {same} + 1 + {skip}, size({x}) + 1)"
    return F.expr(f"""CASE size({a}) - size({b}) WHEN 0 THEN {rest(a, 1)} = {rest(b, 1)}
        WHEN 1 THEN {rest(a, 1)} = {rest(b, 0)} WHEN -1 THEN {rest(a, 0)} = {rest(b, 1)} ELSE false END""")


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``docs`` with the lines that repeat an earlier one taken out of ``text``.

    Lines are ordered by ``doc_id`` and place. A line goes if it equals an earlier
    one, apart from white space at its ends, or if an earlier line is at most one edit
    away. Among lines of ``min_words`` words or more, an edit replaces, adds or removes a
    word; among lines of fewer words but at least ``MIN_CHARS`` characters, a character. Shorter
    lines must be equal. Blank lines stay. A
    text that loses nothing is returned as it was, a null text stays null. Rows that
    share a ``doc_id`` count as copies of one document. Added columns: ``n_lines``
    with a word before, and ``n_removed``.
    """
    with temporary_tables(docs.sparkSession):
        firsts = stored(earliest_lines(docs, min_words), "earliest-lines")
        kept = firsts.select("line").join(near_repeats(docs, firsts, min_words), "line", "left_anti")
        kept = kept.groupBy("line.doc_id").agg(F.collect_list("line.line_no").alias("_kept"))
        kept = stored(kept.withColumnRenamed("doc_id", "_doc"), "kept-lines", keep=True)
    joined = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").drop("_doc")
    blank = F.expr("filter(transform(_trimmed, (line, i) -> if(line = '', i, -1)), i -> i >= 0)")
    kept_here = F.coalesce("_kept", F.array().cast("array<int>"))
    joined = (joined.withColumn("_lines", F.split("text", "\n")).withColumn("_trimmed", trimmed_lines(F.col("text")))
              .withColumn("_blank", blank).withColumn("n_lines", F.size("_trimmed") - F.size("_blank"))
              .withColumn("n_removed", F.col("n_lines") - F.when(F.col("text").isNull(), 0).otherwise(F.size(kept_here))))
    # wrapping the lines in an array keeps Spark from splitting the text again for every line
    chosen = F.transform(F.array("_lines"), lambda lines: F.transform(F.array_sort(F.concat(kept_here, "_blank")),
                                                                      lambda i: F.get(lines, i)))[0]
    left = F.array_join(chosen, "\n")
    return (joined.withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text")))
            .drop("_lines", "_trimmed", "_blank", "_kept"))


def dedup_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat earlier ones."""
    return dedup_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")
