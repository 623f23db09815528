"""Rejecting unusual documents by robust distance from their peers.

Each document becomes a short vector of text statistics. For every language and
source, the minimum-covariance-determinant method finds the centre and spread of
the most concentrated three quarters of the documents. A document far from that
centre, by Mahalanobis distance, is rejected. Junk cannot hide by being common,
as long as it stays under a quarter of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
#: Components of a document's vector, with the least standard deviation that each is given.
FEATURES = {"word_length": 0.08, "symbols": 0.15, "capitals": 0.12, "repeated_lines": 0.15, "repeated_words": 0.12}
COVERAGE = 0.75
CONCENTRATION_STEPS = 4
MIN_PEERS = 200
MAX_DISTANCE = 60.0


def split_words(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol and repetition counts of the whole text; a null text has none.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line.
    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the document, first occurrences included: hashed windows are
    sorted, so that equal ones become neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.withColumn("_words", split_words(text)).withColumn("_lines", lines)
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
               .withColumn("n_capitals", F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"))
               .withColumn("n_lines", F.size("_lines").cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    codes = F.transform("_words", lambda word: F.xxhash64(word))
    windows = F.expr("""transform(slice(_codes, 1, greatest(size(_codes) - 2, 0)),
        (c, i) -> xxhash64(c, _codes[i + 1], _codes[i + 2]))""")
    common = F.expr("array_distinct(filter(_sorted, (h, i) -> h = get(_sorted, i + 1)))")
    # few repeated windows are looked up one by one; for many, sorting windows with their positions is faster
    places = F.expr("""CASE WHEN size(_common) = 0 THEN cast(array() AS array<int>)
        WHEN size(_common) <= 64 THEN filter(transform(_windows, (h, i) -> if(array_contains(_common, h), i, -1)), i -> i >= 0)
        ELSE transform(transform(array(sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i)))),
            s -> filter(s, (x, j) -> x.h <=> get(s, j - 1).h OR x.h <=> get(s, j + 1).h))[0], x -> x.i) END""")
    covered = F.size(F.array_distinct(F.flatten(F.transform("_places", lambda i: F.array(i, i + 1, i + 2)))))
    return (counted.withColumn("_codes", codes).withColumn("_windows", windows)
            .withColumn("_sorted", F.sort_array("_windows")).withColumn("_common", common).withColumn("_places", places)
            .withColumn("n_repeat_words", covered.cast("long"))
            .drop("_words", "_lines", "_codes", "_windows", "_sorted", "_common", "_places"))


def feature_vector(stats: DataFrame) -> DataFrame:
    """Add the transformed statistics: logarithms of lengths and square roots of shares."""
    words = F.greatest("n_words", F.lit(1))
    return (stats.withColumn("word_length", F.log(F.greatest("word_chars", F.lit(1)) / words))
            .withColumn("symbols", F.sqrt(F.col("n_symbols") / words))
            .withColumn("capitals", F.sqrt(F.col("n_capitals") / words))
            .withColumn("repeated_lines", F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))))
            .withColumn("repeated_words", F.sqrt(F.col("n_repeat_words") / words)))


def _with_peers(rows: DataFrame, min_peers: int) -> DataFrame:
    """Add ``peers``: language and source, or the pooled small sources of a language, or what is left of all."""
    for level in (F.to_json(F.array("lang", "source")), F.to_json(F.array("lang"))):
        rows = rows.withColumn("_level", level if "peers" not in rows.columns else F.coalesce("peers", level))
        large = rows.groupBy("_level").count().filter(F.col("count") >= min_peers).select("_level", F.lit(True).alias("_ok"))
        rows = rows.join(large, "_level", "left").withColumn("peers", F.when(F.col("_ok"), F.col("_level"))).drop("_ok", "_level")
    return rows.withColumn("peers", F.coalesce("peers", F.lit("[]")))


def _squared_distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def _centre_and_factor(chosen: DataFrame, features: dict[str, float]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each peer group."""
    names, floors = list(features), list(features.values())
    size = range(len(names))
    moments = [F.avg(n).alias(f"m{i}") for i, n in enumerate(names)]
    moments += [F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in size for j in range(i + 1)]
    out = chosen.groupBy("peers").agg(*moments)
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:
                entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2)
            else:
                entry = rest / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", entry)
    return out.select("peers", *[f"m{i}" for i in size], *[f"l{i}{j}" for i in size for j in range(i + 1)])


def robust_distances(rows: DataFrame, features: dict[str, float], coverage: float = COVERAGE,
                     steps: int = CONCENTRATION_STEPS) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the robust centre of the row's ``peers``.

    The search starts at the medians of each group. Each step keeps the
    ``coverage`` share of rows nearest to the current centre and estimates
    centre and covariance again from them, which never raises the determinant.
    Distances are scaled so that their median is that of a normal sample.
    """
    names = list(features)
    size = len(names)
    quartiles = [F.percentile_approx(n, [0.25, 0.5, 0.75], 10000).alias(f"q{i}") for i, n in enumerate(names)]
    start = rows.groupBy("peers").agg(*quartiles)
    spread = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(list(features.values())[i]))
    fit = start.select("peers", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(size)],
                       *[(spread(i) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in range(size) for j in range(i + 1)])
    for step in range(steps + 1):
        fit = stored(fit, "concentration")
        measured = rows.join(fit, "peers").withColumn("_d", _squared_distance(names)).select(*rows.columns, "_d")
        share = coverage if step < steps else 0.5
        cut = measured.groupBy("peers").agg(F.percentile_approx("_d", share, 10000).alias("_cut"))
        joined = measured.join(stored(cut, "distance-cuts"), "peers")
        if step < steps:
            fit = _centre_and_factor(joined.filter(F.col("_d") <= F.col("_cut")), features)
    normal_median = size * (1 - 2 / (9 * size)) ** 3
    scaled = F.col("_d") * normal_median / F.greatest("_cut", F.lit(normal_median / 4))
    return joined.withColumn("distance", scaled).drop("_d", "_cut")


def judge_documents(docs: DataFrame, max_distance: float = MAX_DISTANCE, min_peers: int = MIN_PEERS) -> DataFrame:
    """One row per document: its text statistics, ``base_failed``, ``distance`` and ``kept``.

    Documents under 50 words, or with over half of their words in repeated
    three-word windows, fail at once and do not take part in the estimates; their
    distance is null. Sources with fewer than ``min_peers`` other documents are
    pooled by language, and small languages together. Null languages and sources
    are groups of their own. A null or empty text has no words and fails.
    """
    with temporary_tables(docs.sparkSession):
        stats = text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
        failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
        stats = stored(feature_vector(stats).withColumn("base_failed", failed), "text-statistics")
        fair = stored(_with_peers(stats.filter(~F.col("base_failed")), min_peers), "peers")
        judged = robust_distances(fair, FEATURES).drop("peers")
        none = stats.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
        kept = F.coalesce(F.col("distance") <= max_distance, F.lit(False))
        return stored(judged.unionByName(none).withColumn("kept", kept), "judgements", keep=True)


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its statistics and whether the quality rules keep it."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")
