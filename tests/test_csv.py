import pytest

from cdrkit.plans import csv_files as CF
from tests.compare import assert_same, duck

CASES = [
    (CF.load_csv_folder_job, CF.LOAD_CSV_FOLDER_SQL),
    (CF.csv_rows_as_maps_job, CF.CSV_ROWS_AS_MAPS_SQL),
    (CF.union_call_sources_job, CF.UNION_CALL_SOURCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_header_mapping_by_title(spark):
    from cdrkit.sources.csv_text import call_rows, rows_as_maps
    # a made-up export whose header lists only some titles, in another order
    lines = spark.createDataFrame(
        [("f.csv", 1, "﻿CI,LAI,记录类型,记录类型,X"), ("f.csv", 2, "7,8,1,语音,z,extra"),
         ("f.csv", 3, "CI,LAI,记录类型,记录类型,X"), ("f.csv", 4, ""), ("f.csv", 5, "9,,,")],
        "file_name string, line_no int, line string")
    rows = {r.line_no: r for r in call_rows(lines).collect()}
    assert sorted(rows) == [2, 5]
    assert (rows[2].ci, rows[2].lai, rows[2].record_type_one, rows[2].record_type_two) == ("7", "8", "1", "语音")
    assert rows[2].call_date is None and rows[5].lai is None
    maps = {r.line_no: r.fields for r in rows_as_maps(lines).collect()}
    assert maps[2] == {"CI": "7", "LAI": "8", "记录类型": "1", "记录类型_2": "语音", "X": "z"}
    assert maps[5]["X"] is None


def test_read_csv_files(spark, tmp_path):
    from cdrkit.sources.csv_text import read_csv_lines
    (tmp_path / "a.csv").write_bytes("h1,h2\r\n1,2\r\n\r\n3,4\n".encode("utf-8"))
    (tmp_path / "b.csv").write_bytes("h1,h2\n5,6".encode("gbk"))
    got = {(r.file_name, r.line_no): r.line for r in read_csv_lines(spark, str(tmp_path)).collect()}
    assert got[("a.csv", 4)] == "3,4" and ("a.csv", 5) not in got and got[("a.csv", 3)] == ""
    assert got[("b.csv", 2)] == "5,6"


def test_load_csv_files_from_folder(spark, tmp_path):
    # two made-up GBK exports with the standard header, one with a byte-order mark
    from cdrkit.schema import CALL_HEADER_TITLES
    header = ",".join(CALL_HEADER_TITLES)
    row = "1,语音,2024-01-01,08:00:00,60,主叫,voice,13800000001,0510,460,860,13900000002,0511,100,3,a,b,0510"
    (tmp_path / "a.csv").write_bytes(("﻿" + header + "\n" + row + "\n").encode("utf-8"))
    (tmp_path / "b.csv").write_bytes((header + "\r\n" + row + "\r\n\r\n" + header + "\r\n").encode("gbk"))
    utf = CF.load_csv_files(spark, str(tmp_path / "a.csv"))
    gbk = CF.load_csv_files(spark, str(tmp_path / "b.csv"), charset="GBK")
    for df in (utf, gbk):
        rows = df.collect()
        assert len(rows) == 1 and rows[0].record_type_two == "语音" and rows[0].call_address == "0510"


def test_large_file_is_read_in_splits(spark, tmp_path):
    from cdrkit.session import enable_gbk
    from cdrkit.sources.csv_text import read_csv_lines

    # made-up lines, some of them empty, in two files with different line ends
    files = {"话单 1+2%.csv": ([f"号码{i},{'x' * (i % 50)}" if i % 7 else "" for i in range(4000)], "\r\n"), "b.csv": (["a,b", "", "c,d"], "\n")}
    for name, (lines, end) in files.items():
        (tmp_path / name).write_bytes((end.join(lines) + end * (name != "b.csv")).encode("gbk"))
    (tmp_path / "empty.csv").write_bytes(b"")
    enable_gbk(spark)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        rows = read_csv_lines(spark, str(tmp_path), "GBK").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == sorted((name, i, line) for name, (lines, _) in files.items() for i, line in enumerate(lines, 1))
