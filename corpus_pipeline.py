"""Turning raw documents into training data, stage by stage.

Each stage reads what the one before has written, as Parquet in the shared
scratch folder, so a failed stage can start again from there.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrkit.llm.decontamination import find_passages
from cdrkit.llm.jaccard import similar_documents
from cdrkit.llm.line_dedup import dedup_lines
from cdrkit.llm.outliers import judge_documents
from cdrkit.llm.pieces import MODEL_FILE, encode_documents
from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, since ids may be missing or repeated.

    It is the row's place in its file, so it stays the same whenever the table is
    read. Rows that do not come from files are stored first.
    """
    place = ["_metadata.file_path", "_metadata.row_index"]
    try:
        docs.select(place)
    except AnalysisException:
        docs = stored(docs, "documents", keep=True)
    placed = docs.select("*", F.col(place[0]).alias("_file"), F.col(place[1]).alias("_at"))
    # one row per file
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    files = stored(files, "document-files", keep=True)
    return placed.join(files, "_file").withColumn("_row", F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_at"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = numbered(docs)
    with temporary_tables(spark):
        judged = judge_documents(rows.withColumn("doc_id", F.col("_row")))
        rejected = stored(judged.filter("NOT kept").select(F.col("doc_id").alias("_row")), "rejected-documents", keep=True)
    return rows.join(rejected, "_row", "left_anti").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, and drop documents of which nothing is left."""
    rows = numbered(docs).withColumn("doc_id", F.struct("doc_id", "_row")).select(docs.columns)
    cleaned = dedup_lines(rows).filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    changed = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).withColumn("doc_id", F.col("doc_id.doc_id")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near copies, the one with the smallest id; missing ids come last."""
    rows = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    with temporary_tables(spark):
        classes = similar_documents(rows.withColumn("doc_id", F.col("_row"))).select(F.col("doc_id").alias("_row"), "class_id")
        members = stored(rows.select("_row", "doc_id").join(classes, "_row").select("class_id", order.alias("order")), "members")
        first = members.groupBy("class_id").agg(F.min("order").alias("order"))
        others = members.join(first, ["class_id", "order"], "left_anti").select("order._row")
        others = stored(others, "further-copies", keep=True)
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"), reordered=False)
    return found.filter(F.size("hits") == 0).select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into subword pieces, checking that they decode to the same text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
