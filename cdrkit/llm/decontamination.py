"""Finding benchmark passages in training text with a positional inverted index.

The index stores where the words of the benchmark stand in the training
documents. A benchmark window can only occur where its two rarest words stand at
the right distance, so only the posting lists of those words are intersected.
Each place found is then compared word by word. For reordered windows the two
words may meet anywhere in a short stretch of text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SLACK = 5


def plain_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, with A-Z lower-cased; none for null."""
    text = F.coalesce(text, F.lit(""))
    # only plain ASCII text may go through lower(), which would change other letters too
    low = (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
           .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
    return F.array_remove(F.split(low, BETWEEN_WORDS), "")


def benchmark_passages(items: DataFrame) -> DataFrame:
    """(passage, words, item_ids): distinct word sequences of the items; items without words have none."""
    words = items.select("item_id", plain_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    return (words.groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
            .select(F.sha2(F.array_join("words", " "), 256).alias("passage"), "words", "item_ids"))


def index_postings(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Store (term, doc_id, pos) for every occurrence of a benchmark word in ``docs``."""
    terms = stored(passages.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    tokens = docs.select("doc_id", F.posexplode(plain_words(F.col("text"))).alias("pos", "term"))
    return stored(tokens.join(terms, "term"), "postings")


def rarest_terms(passages: DataFrame, postings: DataFrame, window: int = WINDOW) -> DataFrame:
    """(passage, term, at): for each window of a passage, the places of its two rarest words in the corpus.

    A window holding a word that the corpus lacks has none, since it cannot occur.
    """
    seen = postings.groupBy("term").agg(F.count("*").alias("n"))
    at = passages.select("passage", F.posexplode("words").alias("at", "term")).join(seen, "term", "left")
    lists = at.groupBy("passage").agg(F.sort_array(F.collect_list(
        F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms"))
    windows = F.expr(f"""transform(sequence(1, greatest(size(terms) - {window - 1}, 1)), s ->
        slice(sort_array(transform(slice(terms, s, {window}), t -> struct(t.n, t.at, t.term))), 1, 2))""")
    chosen = lists.select("passage", F.explode(windows).alias("rare")).filter(F.col("rare")[0]["n"] > 0)
    return (chosen.select("passage", F.explode("rare").alias("t"))
            .select("passage", F.col("t.term").alias("term"), F.col("t.at").alias("at")).distinct())


def candidate_places(passages: DataFrame, postings: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, passage, start): where a passage may lie, counted from its first word.

    Posting lists are shifted by each word's place in the passage. Where two
    shifted lists meet, two rare words stand at the right distance. Passages of
    one word need one list only.
    """
    rare = stored(rarest_terms(passages, postings, window), "rare-terms")
    shifted = postings.join(rare, "term").select("doc_id", "passage", (F.col("pos") - F.col("at")).alias("start"), "at")
    met = shifted.groupBy("doc_id", "passage", "start").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    single = passages.filter(F.size("words") == 1).select("passage", F.lit(True).alias("single"))
    return (met.join(single, "passage", "left").filter((F.col("low") < F.col("high")) | F.col("single"))
            .select("doc_id", "passage", "start"))


def near_places(passages: DataFrame, postings: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """(doc_id, passage, start, windows): where the words of some ``windows`` of a passage may stand in any order.

    Positions are put into overlapping buckets, so that every stretch of ``window`` and
    twice ``slack`` words lies within one. Where the two rarest words of a window
    share a bucket, it may hold the whole window.
    """
    step = window + 2 * slack
    seen = postings.groupBy("term").agg(F.count("*").alias("n"))
    at = passages.select("passage", F.posexplode("words").alias("at", "term")).join(seen, "term", "left")
    lists = at.groupBy("passage").agg(F.sort_array(F.collect_list(
        F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms"))
    windows = F.expr(f"""transform(sequence(1, greatest(size(terms) - {window - 1}, 1)), s ->
        array_sort(array_distinct(transform(slice(terms, s, {window}), t -> struct(t.n, t.term)))))""")
    chosen = lists.select("passage", F.explode(windows).alias("w")).filter(F.col("w")[0]["n"] > 0)
    chosen = chosen.select("passage", F.slice("w.term", 1, 2).alias("rare"), F.col("w.term").alias("window"))
    chosen = chosen.groupBy("passage", "rare").agg(F.collect_set("window").alias("windows"))
    chosen = stored(chosen.withColumn("pair", F.xxhash64("passage", "rare")), "rare-pairs")
    sides = chosen.select("pair", F.size("rare").alias("needed"), F.posexplode("rare").alias("side", "term"))
    bucket = F.floor(F.col("pos") / step)
    spots = postings.join(sides.select("term").distinct(), "term", "left_semi").select("term", "doc_id", F.explode(F.array(bucket, bucket + 1)).alias("bucket")).distinct()
    met = spots.join(sides, "term").groupBy("doc_id", "pair", "bucket").agg(F.count("*").alias("n"), F.max("needed").alias("needed"))
    start = ((F.col("bucket") - 1) * step).cast("int").alias("start")
    return met.filter("n = needed").join(chosen, "pair").select("doc_id", "passage", start, "windows")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK,
                  reordered: bool = True) -> DataFrame:
    """Add to each document the benchmark text that it holds.

    * ``n_words``: words of the text, 0 for null
    * ``hits``: positions of words inside an exact occurrence of ``window``
      consecutive benchmark words (or of a whole shorter item)
    * ``item_ids``: items with such an occurrence, sorted as text
    * ``near_item_ids``: items of which some window has all its words, in any
      order, in a stretch that exceeds the window by ``slack`` words on each side;
      null without ``reordered``, which saves the search for them

    Repeated rows and null ids are answered row by row.
    """
    with temporary_tables(docs.sparkSession):
        passages = stored(benchmark_passages(items), "benchmark-passages")
        postings = index_postings(docs, passages)
        places = candidate_places(passages, postings, window).join(passages, "passage").select(
            "doc_id", F.struct("start", "words", "item_ids").alias("exact"))
        near = F.lit(None).cast("struct<start:int,windows:array<array<string>>,length:int,item_ids:array<string>>")
        if reordered:
            close = near_places(passages, postings, window, slack).join(passages, "passage").select("doc_id", F.struct(
                "start", "windows", F.least(F.lit(window), F.size("words")).alias("length"), "item_ids").alias("near"))
            places = places.unionByName(close, allowMissingColumns=True)
        else:
            places = places.withColumn("near", near)
        by_doc = places.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("exact").alias("_places"),
                                                                   F.collect_list("near").alias("_near"))
        by_doc = stored(by_doc, "candidate-places", keep=True)
        # only documents with a candidate place are compared; the others are counted where they are read
        suspects = stored(by_doc.select("_doc"), "candidate-documents", keep=True)
    same_doc = F.col("doc_id").eqNullSafe(F.col("_doc"))
    clean = docs.join(suspects, same_doc, "left_anti").withColumn("n_words", F.size(plain_words(F.col("text"))).cast("long"))
    for name, kind in (("hits", "int"), ("item_ids", "string"), ("near_item_ids", "string")):
        clean = clean.withColumn(name, F.array().cast(f"array<{kind}>"))
    found = docs.join(suspects, same_doc, "left_semi").join(by_doc, same_doc)
    found = found.withColumn("_tokens", plain_words(F.col("text"))).withColumn("n_words", F.size("_tokens").cast("long"))
    # the words stand in an array of their own, which keeps Spark from splitting the text again for every word compared
    within = lambda body: F.expr(f"transform(array(_tokens), tokens -> {body})[0]")
    compared = within(f"""transform(_places, p -> named_struct('item_ids', p.item_ids, 'start', p.start,
        'length', least({window}, size(p.words)), 'words', p.words,
        'same', array_join(transform(p.words, (w, i) -> if(get(tokens, p.start + i) <=> w, '1', '0')), '')))""")
    runs = """transform(_compared, p -> named_struct('item_ids', p.item_ids, 'start', p.start, 'length', p.length,
        'at', filter(sequence(0, size(p.words) - p.length), s -> substring(p.same, s + 1, p.length) = repeat('1', p.length))))"""
    step = window + 2 * slack
    # most windows lack a word in the whole bucket; only the others are looked for stretch by stretch
    close = within(f"""filter(_near, p -> exists(p.windows, w ->
        size(array_except(w, slice(tokens, greatest(p.start, 0) + 1, {2 * step}))) = 0 AND
        exists(sequence(greatest(p.start, 0), greatest(p.start, 0) + {2 * step} - p.length - {2 * slack}), s ->
            size(array_except(w, slice(tokens, s + 1, p.length + {2 * slack}))) = 0)))""")
    empty = "cast(array() AS array<{}>)"
    # runs are wrapped for the same reason
    hits = F.expr(f"""coalesce(array_distinct(flatten(transform(flatten(array(_runs)), p -> flatten(transform(p.at,
        s -> sequence(p.start + s, p.start + s + p.length - 1)))))), {empty.format('int')})""")
    ids = lambda column: F.expr(f"coalesce(array_sort(array_distinct(flatten(transform({column}, p -> p.item_ids)))), "
                                + empty.format("string") + ")")
    found = (found.withColumn("_compared", compared).withColumn("_runs", F.expr(runs)).withColumn("_close", close)
             .withColumn("hits", hits).withColumn("item_ids", ids("filter(_runs, p -> size(p.at) > 0)"))
             .withColumn("near_item_ids", ids("_close"))
             .drop("_tokens", "_doc", "_places", "_near", "_compared", "_runs", "_close"))
    every = clean.unionByName(found)
    return every if reordered else every.withColumn("near_item_ids", F.lit(None).cast("array<string>"))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that belong to benchmark passages, and the items concerned."""
    found = find_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                          read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"),
                        F.size("near_item_ids").cast("long").alias("n_near_items"))
