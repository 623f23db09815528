"""Text documents: legacy word count and bulk loading into a wide-column table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.session import scratch_path
from cdrkit.sources.tables import read_table


def legacy_tokens(line: Column) -> Column:
    """Split on single spaces like Java's ``String.split(" ")``.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty line
    gives one empty token and a line of only spaces gives none.
    """
    trimmed = F.regexp_replace(line, " +\\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def text_lines(texts: DataFrame, column: str = "text") -> DataFrame:
    """One row per line of each text, cut at '\\n', a trailing '\\r' removed."""
    return texts.select(F.explode(F.split(F.col(column), "\n", -1)).alias("line")).select(
        F.regexp_replace("line", "\r\\z", "").alias("line"))


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each exact token over all lines (partial counts before the shuffle)."""
    tokens = text_lines(texts, column).select(F.explode(legacy_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def document_cells(documents: DataFrame, version: int = 0, family: str = "article",
                   qualifier: str = "value") -> DataFrame:
    """One cell per document: key = doc_id as text, value = its text."""
    return documents.select(F.col("doc_id").cast("string").alias("row_key"), F.lit(family).alias("family"),
                            F.lit(qualifier).alias("qualifier"), F.col("text").alias("value"),
                            F.lit(version).cast("bigint").alias("version"))


def bulk_load_cells(cells: DataFrame, target: str, mode: str = "create") -> None:
    """Write cells range-partitioned and sorted by row key.

    ``mode='create'`` fails when the target exists; ``'replace'`` swaps the whole
    target for the new cells.
    """
    save_mode = {"create": "errorifexists", "replace": "overwrite"}[mode]
    (cells.repartitionByRange("row_key").sortWithinPartitions("row_key")
     .write.mode(save_mode).parquet(target))


def word_count_job(spark, folder):
    return word_count(read_table(spark, folder, "documents"))


def bulk_load_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_path(spark, "article-cells")
    bulk_load_cells(document_cells(read_table(spark, folder, "documents")), target, "create")
    return spark.read.parquet(target)


WORD_COUNT_SQL = """
WITH l AS (SELECT regexp_replace(unnest(string_split(text, chr(10))), chr(13) || '$', '') AS line FROM documents),
t AS (SELECT CASE WHEN line = '' THEN ['']
                  WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks FROM l)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
"""

BULK_LOAD_CELLS_SQL = """
SELECT CAST(doc_id AS VARCHAR) AS row_key, 'article' AS family, 'value' AS qualifier, text AS value,
       CAST(0 AS BIGINT) AS version FROM documents
"""
