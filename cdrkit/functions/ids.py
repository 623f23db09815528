"""Row identifiers that are stable across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEP = "\u001f"     # unit separator between key parts
_NULL = "\u001e"    # stands for a null key part


def key_text(*cols: Column | str) -> Column:
    """Key parts as one text, nulls marked, so distinct keys give distinct texts."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(_NULL))
             for c in cols]
    return F.concat_ws(_SEP, *parts)


def stable_id(*cols: Column | str) -> Column:
    """32 upper-case hex digits derived from the key columns (MD5 of their text)."""
    return F.upper(F.md5(key_text(*cols)))


def random_id() -> Column:
    """32 upper-case hex digits of a random UUID (differs on every evaluation)."""
    return F.upper(F.regexp_replace(F.expr("uuid()"), "-", ""))


def stable_id_sql(*exprs: str) -> str:
    """The same id as SQL text (DuckDB and Spark SQL), for SQL checks of the jobs."""
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), chr(30))" for e in exprs)
    return f"upper(md5(concat_ws(chr(31), {parts})))"


def row_fingerprint(df: DataFrame) -> Column:
    """64-bit hash of every column: tells apart rows that share a file position.

    The hash skips nulls, so where they stand is hashed too.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return F.xxhash64(nulls, *[F.col(c) for c in df.columns])
