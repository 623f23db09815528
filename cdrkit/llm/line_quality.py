"""Judging document quality line by line with a linear-chain conditional random field.

Each line is good or bad. The model looks at the line's own features, at those of
its neighbours, and at how labels follow one another. Forward and backward passes
give the probability that each line is good. A document's quality is their mean,
weighted by line length.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bound of the training sample, and how many of its documents one task learns from.
SAMPLE_DOCUMENTS, PART_DOCUMENTS = 6000, 750
#: Long documents are learned from in stretches of so many lines.
STRETCH = 64
LONG_WORD = 30
MARKS = re.compile(r"[#*$%&|<>{}\[\]=_~^\\]")


def line_features(line: str) -> tuple[float, ...]:
    """Shares of marks, exclamation and words in capitals, repetition, word length and line length."""
    words = line.split()
    n, size = len(words) or 1, len(line) or 1
    marks = len(MARKS.findall(line))
    follow = sum(map(str.__eq__, words, words[1:]))
    return (min(marks / n, 3.0), min(line.count("!") / n, 3.0), sum(map(str.isupper, words)) / n, follow / n, len(set(words)) / n,
            min(size / n, LONG_WORD) / 10, min(size, 400) / 400, float(n < 4), float(line[-1:] in ".!?:\"'"))


def featurize(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features with neighbours, line lengths, document number) for all lines that are not blank."""
    rows, sizes, owners = [], [], []
    for number, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip()]
        rows.extend(map(line_features, lines))
        sizes.extend(map(len, lines))
        owners.extend([number] * len(lines))
    own = np.array(rows, float).reshape(len(rows), len(line_features("")))
    owner = np.array(owners, int)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = owner[1:] == owner[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.hstack([own, own ** 2, before, after, np.ones((len(own), 1))]), np.array(sizes, float), owner


@dataclass
class LineModel:
    """Weights of the label "good" per feature, scores of label pairs, and the share of good training documents."""

    weights: np.ndarray
    steps: np.ndarray
    prior: float

    def marginals(self, features: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of "good" per line, and of each label pair per line and its predecessor in the document.

        All documents advance together: step t handles the t-th line of each that has one.
        """
        count = len(owner)
        scores = np.zeros((count, 2))
        scores[:, 1] = features @ self.weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        moves = np.exp(self.steps)
        first = np.r_[True, owner[1:] != owner[:-1]] if count else np.zeros(0, bool)
        starts = np.flatnonzero(first)
        place = np.arange(count) - np.repeat(starts, np.diff(np.r_[starts, count]))
        order = np.argsort(place, kind="stable")
        turns = np.split(order, np.cumsum(np.bincount(place))[:-1]) if count else []
        forward, backward, pairs = scores.copy(), np.ones((count, 2)), np.zeros((count, 2, 2))
        for lines in turns[1:]:
            forward[lines] *= forward[lines - 1] @ moves
            forward[lines] /= forward[lines].sum(axis=1, keepdims=True)
        for lines in reversed(turns[1:]):
            onward = scores[lines] * backward[lines]
            pairs[lines] = forward[lines - 1][:, :, None] * moves * onward[:, None, :]
            back = onward @ moves.T
            backward[lines - 1] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
        return both[:, 1] / both.sum(axis=1), pairs

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality of each text from 0 to 1; a text without lines gets the prior."""
        features, sizes, owner = featurize(texts)
        good, _ = self.marginals(features, owner)
        total = np.bincount(owner, sizes, len(texts))
        return np.where(total > 0, np.bincount(owner, sizes * good, len(texts)) / np.maximum(total, 1), self.prior)


def fit_lines(features: np.ndarray, chains: np.ndarray, labels: np.ndarray, prior: float, rounds: int = 200) -> LineModel:
    """Fit by gradient ascent on the likelihood. Every line has a label, and a chain of lines is one sequence."""
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)), prior)
    if not 0 < prior < 1 or not len(labels):
        share = min(max(prior, 1e-4), 1 - 1e-4)
        model.weights[-1] = np.log(share / (1 - share))
        return model
    followed = np.r_[False, chains[1:] == chains[:-1]]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[np.flatnonzero(followed) - 1], labels[followed]), 1)
    memory = [np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)]
    for step in range(1, rounds + 1):
        good, pairs = model.marginals(features, chains)
        slope = np.r_[features.T @ (labels - good), (seen - pairs[followed].sum(axis=0)).ravel()] / len(chains)
        slope -= 1e-4 * np.r_[model.weights, model.steps.ravel()]
        memory[0] = 0.9 * memory[0] + 0.1 * slope
        memory[1] = 0.99 * memory[1] + 0.01 * slope ** 2
        move = 0.1 * (memory[0] / (1 - 0.9 ** step)) / (np.sqrt(memory[1] / (1 - 0.99 ** step)) + 1e-8)
        model.weights = model.weights + move[:-4]
        model.steps = model.steps + move[-4:].reshape(2, 2)
    return model


def fit_documents(docs: pd.DataFrame) -> pd.DataFrame:
    """Model of some whole labelled documents as one row: number of documents, share of good ones, weights and steps."""
    docs = docs.sort_values(["quality", "text"])
    labels = docs["quality"].to_numpy(int)
    features, _, owner = featurize(list(docs["text"]))
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    # a stretch ends where the document or the count of its lines does
    chains = np.cumsum(place % STRETCH == 0)
    model = fit_lines(features, chains, labels[owner], labels.mean())
    return pd.DataFrame([{"n": len(docs), "prior": model.prior, "weights": model.weights, "steps": model.steps.ravel()}])


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fit on all lines of at most ``most`` labelled documents, chosen by hash.

    The documents are dealt to tasks, each task fits a model, and the models' weights are averaged, so
    long texts never meet in one place. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are
    left out. Without any labelled line, all texts get one score: the share of good labels, or one half.
    """
    chosen = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    parts = max(1, round(chosen.count() / PART_DOCUMENTS))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    rows = rows.select("quality", "text", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(parts)).alias("part"))
    fitted = rows.groupBy("part").applyInPandas(fit_documents, "n long, prior double, weights array<double>, steps array<double>").toPandas()
    if fitted.empty:
        return LineModel(np.zeros(len(featurize(["x"])[0][0])), np.zeros((2, 2)), 0.5)
    mean = lambda name: np.average(np.stack(fitted[name]), axis=0, weights=fitted["n"])
    return LineModel(mean("weights"), mean("steps").reshape(2, 2), float(mean("prior")))


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score): quality of every whole text; null and empty texts get the prior of the training labels."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": model.score([t or "" for t in part["text"]])})

    return docs.select("doc_id", "text").mapInPandas(score, schema)


def line_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a fifth of them, by checksum of the id, is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    scored = score_documents(docs, train_quality_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
