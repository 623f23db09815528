"""Linking documents that share most of their word sequences.

Every document gets a MinHash signature, cut into paths of several trees, an LSH
forest. Documents that share a long enough start of a path in any tree are
candidates. How long is found by shortening the prefix until the wanted share of
similar pairs is met. Candidates are then compared exactly, block by block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.llm.decontamination import plain_words
from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.operators.graph import connected_components
from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES, LABELS = 24, 8
#: Documents of one group are compared in blocks of about this many.
BLOCK = 256
MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, labels: int = LABELS) -> int:
    """The longest path prefix at which a pair of the given similarity meets in some tree with probability ``recall``."""
    length = labels
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    codes = np.asarray(words, np.int64).view(np.uint64)
    if not len(codes):
        return codes
    size = min(size, len(codes))
    out = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ codes[i:len(codes) - size + 1 + i]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def forest_paths(shingles: np.ndarray, trees: int = TREES, labels: int = LABELS) -> list[bytes]:
    """One path of ``labels`` four-byte MinHash labels per tree, so that sorted paths form a trie."""
    random = np.random.default_rng(7)
    factors = random.integers(1, 1 << 63, trees * labels, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(trees * labels, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        mixed = shingles[start:start + 2048, None] * factors[None, :]
        least = np.minimum(least, mixed.min(axis=0))
    packed = (least >> np.uint64(32)).astype(">u4").tobytes()
    return [packed[i:i + 4 * labels] for i in range(0, len(packed), 4 * labels)]


def word_codes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.transform(plain_words(F.col("text")), lambda word: F.xxhash64(word)).alias("codes"))


def sign_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, d1, d2, paths): two hashes of the word sequence and the forest paths; null paths without words."""

    @F.pandas_udf("array<binary>")
    def paths(codes: pd.Series) -> pd.Series:
        return codes.map(lambda words: forest_paths(shingle_hashes(words)) if len(words) else None)

    return word_codes(docs).select("doc_id", F.xxhash64(F.lit(1), "codes").alias("d1"),
                                   F.xxhash64(F.lit(2), "codes").alias("d2"), paths("codes").alias("paths"))


def compare_blocks(rows: pd.DataFrame, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of similar rows: inside a block, or only across where the group joins two blocks."""
    sets = [np.frombuffer(b, np.uint64) for b in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    names, columns = np.unique(columns[shared], return_inverse=True)
    owners = owners[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    for start in range(0, len(names), 4096):
        low, high = np.searchsorted(columns, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owners[low:high], columns[low:high] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    alike = np.triu(common >= similarity * union - 1e-3, 1)
    block = rows["block"].to_numpy()
    if rows["low"].iat[0] != rows["high"].iat[0]:
        alike &= block[:, None] != block[None, :]
    return np.nonzero(alike)


def link_rows(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """(rep, links, root): documents linked to each row here, copies counted, and the least row it is joined to."""
    i, j = compare_blocks(rows, similarity)
    reps, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
    links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    order = np.argsort(np.argsort(reps, kind="stable"), kind="stable")
    root = order.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        if (least == root).all():
            break
        root = least
    found = links > 0
    return pd.DataFrame({"rep": reps[found], "links": links[found].astype("int64"), "root": np.sort(reps)[root[found]]})


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, class_id, n_links, representative) for every document.

    Similarity is the Jaccard index of the sets of five-word shingles, over words as
    in :func:`plain_words`. ``n_links`` counts the other documents that are similar
    enough, ``class_id`` is the smallest id that can be reached over such links.
    Documents with equal words share a ``representative``, which alone is compared.
    Documents without words, null texts included, have no links. Repeated rows with
    one id count as copies. ``doc_id`` must be an integer.
    """
    with temporary_tables(docs.sparkSession):
        signed = stored(sign_documents(docs), "forest")
        groups = signed.filter("paths IS NOT NULL").groupBy("d1", "d2").agg(
            F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
        groups = stored(groups, "equal-texts")
        length = prefix_length(similarity, recall)
        reps = signed.filter("paths IS NOT NULL").join(groups.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
        met = reps.select("doc_id", F.posexplode("paths").alias("tree", "path")).select(
            "doc_id", F.xxhash64("tree", F.substring("path", 1, 4 * length)).alias("prefix"))
        met = stored(met, "prefixes")
        shared = met.groupBy("prefix").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("last")).filter("v < last")
        edges = stored(met.join(shared, "prefix").filter("doc_id != v").select(F.col("doc_id").alias("u"), "v").distinct(), "met")
        ends = edges.select(F.col("u").alias("vertex")).unionByName(edges.select(F.col("v").alias("vertex")))
        clusters = stored(connected_components(ends, edges), "clusters")
        links = stored(verified_links(docs, clusters, groups, similarity), "links")
        linked = links.groupBy("rep").agg(F.sum("links").alias("links"))
        joined = links.select(F.col("rep").alias("u"), F.col("root").alias("v"))
        classes = connected_components(joined.select(F.col("u").alias("vertex")), joined)
        known = groups.join(linked, "rep", "left").join(classes.withColumnRenamed("vertex", "rep"), "rep", "left")
        known = known.select("d1", "d2", "rep", F.coalesce("component", "rep").alias("class_id"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        has_words = F.col("paths").isNotNull().alias("_words")
        answer = signed.select("doc_id", "d1", "d2", has_words).join(known, ["d1", "d2"], "left")
        answer = answer.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                               F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                               F.coalesce("rep", "doc_id").alias("representative"))
        return stored(answer, "classes", keep=True)


def verified_links(docs: DataFrame, clusters: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """(rep, links, root): exact comparison inside each cluster of candidates.

    A cluster is dealt into blocks by hash. Each pair of blocks is one group, so
    a large cluster spreads over many tasks and no task holds more than two blocks.
    """

    @F.pandas_udf("binary")
    def shingles(codes: pd.Series) -> pd.Series:
        return codes.map(lambda words: shingle_hashes(words).tobytes())

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return link_rows(rows, similarity)

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").withColumnRenamed("vertex", "rep")
    members = stored(members.join(groups.groupBy("rep").agg(F.max("copies").alias("copies")), "rep"), "candidates")
    texts = word_codes(docs.join(members.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi"))
    texts = texts.select(F.col("doc_id").alias("rep"), shingles("codes").alias("shingles")).join(members, "rep")
    texts = texts.withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return pairs.groupBy("component", "low", "high").applyInPandas(compare, "rep long, links long, root long")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similar_documents(read_table(spark, folder, "documents"))
