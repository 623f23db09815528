"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a lookup side only after checking that it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows. Beyond the bound the side is
    returned as it is and the planner shuffles both sides (or AQE converts the
    join at run time if the side turns out to be small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
