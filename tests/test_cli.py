from cdrkit.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "station_frequency" in names and "convert_feed" in names


def test_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "freq")
    assert main(["base_stations", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == available_jobs()["base_stations"](spark, sf0001).count()


def test_commands_that_start_from_files(spark, tmp_path):
    from cdrkit.schema import CALL_HEADER_TITLES
    from tests.test_workbooks import _call, _call_book
    # a made-up statement, export and feed day, one record each
    call = _call("13800000001", "2024-01-01", "08:00:00", "13900000002")
    for name in ("books", "csv", "feed"):
        (tmp_path / name).mkdir()
    _call_book(tmp_path / "books" / "号码13800000001.xlsx", [call])
    (tmp_path / "csv" / "calls.csv").write_text(",".join(CALL_HEADER_TITLES) + "\n" + ",".join(call) + "\n", "utf-8")
    (tmp_path / "feed" / "CUST_ADDR_20240101.dat").write_bytes("中文  ab".encode("gbk") + b"\nshort\n")
    (tmp_path / "layouts.csv").write_text("table_name,widths\nCUST,1:1\nCUST_ADDR,6:2\n")
    assert main(["workbook_folder", str(tmp_path / "books"), str(tmp_path / "cells")]) == 0
    assert spark.read.parquet(str(tmp_path / "cells")).count() == 18
    assert main(["csv_folder", str(tmp_path / "csv"), str(tmp_path / "calls")]) == 0
    assert spark.read.parquet(str(tmp_path / "calls")).first().user_number == "13800000001"
    assert main(["feed_folder", str(tmp_path / "feed"), str(tmp_path / "text"), "--layouts", str(tmp_path / "layouts.csv")]) == 0
    texts = spark.read.text(str(tmp_path / "text/text")).collect()
    assert [(t.value, t.table_name) for t in texts] == [("中文\u0001ab", "CUST_ADDR")]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "text/rejects")).collect()] == ["length"]
