"""Repeatable samples of call records (for spot checks and test extracts)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cdrkit.operators.sampling import sample_exact, sample_fraction
from cdrkit.sources.tables import read_table

POSITION = ["source_file", "sheet", "row_no"]


def sample_calls_fraction(calls: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction`` by a hash of the row and seed."""
    return sample_fraction(calls, fraction, seed).select(*POSITION)


def sample_calls_exact(calls: DataFrame, n: int = 1000, replace: bool = True, seed: int = 7) -> DataFrame:
    """Exactly n rows named by file position; with replacement a row may repeat."""
    return sample_exact(calls.select(*POSITION), n, replace, seed)


def sample_calls_fraction_job(spark, folder):
    return sample_calls_fraction(read_table(spark, folder, "call_records"))


def sample_calls_exact_job(spark, folder):
    return sample_calls_exact(read_table(spark, folder, "call_records"))
