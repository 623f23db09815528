"""Cases in which rows once went missing, merged or changed; all values are made up."""

import csv
import os
import subprocess
import sys

from pyspark.sql import functions as F

from cdrkit.plans.feeds import write_converted
from cdrkit.plans.links import handset_sharing, subscriber_identity_changes
from cdrkit.schema import CALL_COLUMNS
from cdrkit.sinks.files import write_workbook_csvs
from cdrkit.sources.feeds import read_fixed_width
from cdrkit.sources.text import read_feed


def test_session_keeps_master_and_partitions_of_the_submit_command():
    code = ("from cdrkit.session import build_session; s = build_session(); "
            "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    args = "--master local[2] --conf spark.sql.shuffle.partitions=400 --conf spark.ui.enabled=false pyspark-shell"
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": args, "PYTHONPATH": os.getcwd()},
                         capture_output=True, text=True, timeout=120).stdout
    assert "GOT local[2] 400" in out


def test_feed_reads_only_its_own_table(spark, tmp_path):
    day = tmp_path / "20240101"
    day.mkdir()
    for name, text in (("CUST", "ab 1\n"), ("CUST_ADDR", "zz 9\n")):
        (day / f"{name}_20240101.dat").write_text(text)
        (day / f"{name}_20240101.flg").write_text(f"{name} 5\n")
    layouts = spark.createDataFrame([("CUST", "2:2")], "table_name string, widths string")
    assert [tuple(r) for r in read_feed(spark, str(tmp_path), "20240101", "CUST", layouts).collect()] == [("ab", "1", "ok")]


def test_squeezing_spares_ascii_lines(spark, tmp_path):
    (tmp_path / "feed").write_bytes("a b \n中 b\n".encode("gbk"))
    rows = read_fixed_width(spark, str(tmp_path / "feed"), [4], squeeze=True).collect()
    assert [r.f1 for r in rows] == ["a b", "中b"]


def test_rejects_of_other_tables_survive_a_rerun(spark, tmp_path):
    key = "source string, feed_date string, table_name string, line_no long"
    for table in ("A", "B"):
        rejects = spark.createDataFrame([("s", "20240101", table, 1, "length")], key + ", reason string")
        text = spark.createDataFrame([("s", "20240101", table, 2, "x")], key + ", text string")
        write_converted(text, rejects, str(tmp_path), replace=True)
    assert {r.table_name for r in spark.read.parquet(f"{tmp_path}/rejects").collect()} == {"A", "B"}


def test_quotes_in_workbook_csv_fields(spark, tmp_path):
    values = {name: "x" for name in CALL_COLUMNS} | {CALL_COLUMNS[-1]: 'say "hi", twice'}
    rows = spark.range(1).select(F.lit("f").alias("source_file"), F.lit(1).alias("row_no"), *[F.lit(v).alias(k) for k, v in values.items()])
    write_workbook_csvs(rows, str(tmp_path / "out"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert ['say "hi", twice'] == [row[-1] for row in csv.reader(lines) if row[0] == "x"]


def test_spellings_of_one_number_are_one_subscriber(spark):
    rows = [("+86 13900000001", "i1", "e1", "2024-01-01"), ("13900000001", "i1", "e1", "2024-01-03"), ("13900000002", "i2", "e2", "2024-01-01"),
            ("13900000003", "i3", "e2", "2024-01-01")]
    calls = spark.createDataFrame(rows, "user_number string, imsi string, imei string, call_date string")
    assert [tuple(r) for r in handset_sharing(calls).collect()] == [("e2", 2, 2)]
    assert subscriber_identity_changes(calls).count() == 3
