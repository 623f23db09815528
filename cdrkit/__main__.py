"""Run one job over a folder of Parquet tables and write its result.

    python -m cdrkit station_frequency /data/cdr /out/station_frequency --mode append
    python -m cdrkit --list

Three commands start from files instead of tables:

    python -m cdrkit workbook_folder /in/statements /out/cells
    python -m cdrkit csv_folder /in/exports /out/calls --charset GBK
    python -m cdrkit feed_folder /in/20240101 /out/feed --layouts /in/layouts.csv

The session comes from ``spark-submit`` (or a local one when run directly).
Output is Parquet unless ``--format`` says otherwise.
"""

from __future__ import annotations

import argparse
import sys

from cdrkit.plans import (call_graph, call_tables, cell_store, csv_files, documents, events, exports, feeds, ingest, links,
                          records, rowkeys, samples, sightings, towers, workbook_import)
from cdrkit.sources.text import read_csv_named, read_feed_folder
from cdrkit.sources.workbooks import workbook_call_records

MODULES = [towers, records, links, cell_store, call_tables, ingest, csv_files, feeds, documents, events,
           exports, rowkeys, samples, call_graph, sightings, workbook_import]


def available_jobs() -> dict:
    """Every ``<name>_job(spark, folder)`` of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def load_workbook_folder(spark, args) -> None:
    """Cells of all call statements and bills among a folder's workbooks, partitioned by target."""
    ingest.write_cells_by_target(ingest.ingest_call_files(workbook_call_records(spark, args.folder)), args.output, args.mode)


def load_csv_folder(spark, args) -> None:
    """The call table of a folder of exported CSV files."""
    rows = csv_files.load_csv_files(spark, args.folder, args.charset)
    rows.write.mode(args.mode).format(args.format).save(args.output)


def convert_feed_folder(spark, args) -> None:
    """Delimited text and rejects of a folder of fixed-width files, cut by a CSV of (table_name, widths)."""
    layouts = read_csv_named(spark, args.layouts, ["table_name", "widths"])
    lines = read_feed_folder(spark, args.folder)
    feeds.write_converted(*feeds.convert_feed(spark, lines, layouts), args.output, delivered=lines)


FILE_COMMANDS = {"workbook_folder": load_workbook_folder, "csv_folder": load_csv_folder, "feed_folder": convert_feed_folder}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cdrkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, orc)")
    parser.add_argument("--mode", default="errorifexists", help="save mode: errorifexists, append, overwrite")
    parser.add_argument("--charset", default="UTF-8", help="charset of CSV files")
    parser.add_argument("--layouts", help="headed CSV file of table names and field widths, for feed_folder")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*jobs, *FILE_COMMANDS])))
        return 0
    if args.job not in {**jobs, **FILE_COMMANDS} or not args.folder or not args.output:
        parser.error(f"need a known job, a folder and an output; jobs: {', '.join(sorted([*jobs, *FILE_COMMANDS]))}")
    if args.job == "feed_folder" and not args.layouts:
        parser.error("feed_folder needs --layouts")
    from cdrkit.session import build_session
    spark = build_session()
    if args.job in FILE_COMMANDS:
        FILE_COMMANDS[args.job](spark, args)
        return 0
    jobs[args.job](spark, args.folder).write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
