"""Row selections and derived keys shared by the call-record jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrkit.functions.carriers import carrier_code
from cdrkit.functions.parsing import code_or_null
from cdrkit.schema import DATA_SESSION


def without_data_sessions(calls: DataFrame) -> DataFrame:
    """Keep rows whose record_type_two is present and not exactly 'GPRS' (case-sensitive)."""
    rt = F.col("record_type_two")
    return calls.filter(rt.isNotNull() & (rt != F.lit(DATA_SESSION)))


def cell_and_carrier(calls: DataFrame, number_col: str = "user_number",
                     ticket_col: str | None = "source_file") -> DataFrame:
    """Project the statement, cell codes and carrier that the tower jobs group on.

    ``station_code`` = lai and ``plot_code`` = ci as bigint (null unless 1 to 18
    digits); ``operator`` = carrier code of ``number_col``.
    """
    cols = []
    if ticket_col is not None:
        cols.append(F.col(ticket_col).alias("ticket_id"))
    cols += [code_or_null("lai").alias("station_code"),
             code_or_null("ci").alias("plot_code"),
             carrier_code(number_col).alias("operator")]
    return calls.select(*cols)
