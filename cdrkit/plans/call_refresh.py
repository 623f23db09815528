"""Keeping the typed call-detail table up to date after puts to the wide-column call table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.functions.ids import stable_id
from cdrkit.operators.calls import without_data_sessions
from cdrkit.operators.cells import upsert_cells
from cdrkit.plans.call_tables import CALL_DETAILS_SQL, call_details, call_records_from_cells, details_rows, split_records
from cdrkit.plans.cell_store import UPSERT_CELLS_SQL
from cdrkit.session import scratch_path
from cdrkit.sinks.files import stored_table
from cdrkit.sinks.scratch import stored, temporary_tables
from cdrkit.sources.tables import read_table

#: Columns that the loader fills in itself, so that they say nothing about a change.
LOADER_COLUMNS = ["ticket_details_id", "ticket_id", "create_user", "create_time"]


def refresh_call_details(details: DataFrame, rejects: DataFrame, cells: DataFrame, updates: DataFrame, target: str,
                         ticket_id: str = "") -> DataFrame:
    """Write the call-detail table as it stands after ``updates``, and return the rows that changed.

    ``details`` and ``rejects`` are what :func:`cdrkit.plans.call_tables.call_details` made of
    ``cells``. Only records that a put names are built again; all others are copied. Below ``target``,
    which must be new, ``call_details`` and ``call_details_rejects`` equal a full rebuild, and ``changes`` is the
    returned table: ``row_key``, ``change`` (insert, update or delete) and the new values, or the old ones of a
    deleted row. Puts that change nothing give no rows.
    """
    with temporary_tables(cells.sparkSession):
        keys = stored(updates.select("row_key").distinct(), "put-keys")
        before = stored(cells.join(keys, "row_key", "left_semi"), "cells-before")

        def typed(state: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
            good, bad = split_records(without_data_sessions(stored(call_records_from_cells(state), name)))
            return details_rows(good, ticket_id, keep=["row_key"]), bad

        old, _ = typed(before, "records-before")
        new, new_rejects = typed(upsert_cells(before, updates), "records-after")
        names = [name for name in old.columns if name not in ["row_key", *LOADER_COLUMNS]]
        both = old.select("row_key", F.struct(names).alias("old")).join(new.select("row_key", F.struct(names).alias("new")), "row_key", "full")
        change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
        changed = both.filter(~F.col("old").eqNullSafe(F.col("new")))
        changed = changed.select("row_key", change.alias("change"), F.coalesce("new", "old").alias("row")).select("row_key", "change", "row.*")
        named = keys.select(stable_id(F.lit("details"), "row_key").alias("ticket_details_id"))
        stored_table(details.join(named, "ticket_details_id", "left_anti").unionByName(new.drop("row_key")), f"{target}/call_details")
        stored_table(rejects.join(keys, "row_key", "left_anti").unionByName(new_rejects), f"{target}/call_details_rejects")
        return stored_table(changed, f"{target}/changes")


# --- jobs over a folder of tables --------------------------------------------------

def refresh_call_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the call-detail table, bring it up to date with the waiting puts and return the changes."""
    cells, updates = read_table(spark, folder, "call_cells"), read_table(spark, folder, "cell_updates")
    with temporary_tables(spark):
        records = stored(call_records_from_cells(cells), "call-records")
        details, rejects = (stored(table, "call-details") for table in call_details(records, from_records=True))
        return refresh_call_details(details, rejects, cells, updates, scratch_path(spark, "refreshed-call-details"))


# --- the same results in SQL over views named after the tables -------------------

_SHOWN = f"SELECT row_key, * EXCLUDE (row_key, {', '.join(LOADER_COLUMNS)}) FROM"
_DETAILS = CALL_DETAILS_SQL.replace("AS ticket_details_id,", "AS ticket_details_id, row_key,")
REFRESH_CALL_DETAILS_SQL = f"""
WITH merged AS ({UPSERT_CELLS_SQL}),
old AS ({_SHOWN} ({_DETAILS})),
new AS ({_SHOWN} ({_DETAILS.replace("FROM call_cells", "FROM merged")}))
SELECT row_key, CASE WHEN row_key NOT IN (SELECT row_key FROM old) THEN 'insert' ELSE 'update' END AS change, * EXCLUDE row_key
FROM (FROM new EXCEPT FROM old)
UNION ALL SELECT row_key, 'delete', * EXCLUDE row_key FROM old WHERE row_key NOT IN (SELECT row_key FROM new)
"""
