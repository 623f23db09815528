import glob
import os

import pytest
from pyspark.sql import functions as F

from cdrkit.plans import documents as D
from cdrkit.plans import exports as X
from cdrkit.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (D.word_count_job, D.WORD_COUNT_SQL),
    (D.bulk_load_cells_job, D.BULK_LOAD_CELLS_SQL),
    (X.workbooks_to_csv_job, X.WORKBOOKS_TO_CSV_SQL),
    (X.read_towers_partitioned_job, X.READ_TOWERS_PARTITIONED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_legacy_tokens(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("   ",), (" x",), ("a\tb c",)], "line string")
    got = [r[0] for r in df.select(D.legacy_tokens(F.col("line"))).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "x"], ["a\tb", "c"]]


def test_split_output_files(spark, sf001, tmp_path):
    calls = read_table(spark, sf001, "call_records")
    out = str(tmp_path / "dump")
    files = X.split_output_files(spark, calls.repartition(3), out, max_rows=1000).collect()
    assert all(1 <= r.rows <= 1000 for r in files)
    assert sum(r.rows for r in files) == calls.count()
    from cdrkit.sinks.files import read_bounded_files
    back = read_bounded_files(spark, out, calls.schema)
    assert back.exceptAll(calls).count() == 0 and calls.exceptAll(back).count() == 0


def test_workbook_csv_files(spark, sf0001, tmp_path):
    calls = read_table(spark, sf0001, "call_records")
    out = str(tmp_path / "csv")
    rows = X.workbooks_to_csv(calls, out)
    dirs = glob.glob(os.path.join(out, "source_file=*"))
    assert len(dirs) == rows.select("source_file").distinct().count()
    for d in dirs:
        parts = [p for p in glob.glob(os.path.join(d, "*")) if not os.path.basename(p).startswith(".")]
        assert len(parts) == 1
        with open(parts[0], "rb") as fh:
            data = fh.read()
        assert not data.startswith(b"\xef\xbb\xbf")
        assert data.decode("utf-8").split("\n", 1)[0].startswith("记录类型,记录类型,呼叫日期")


def test_bulk_load_create_fails_when_present(spark, sf0001, tmp_path):
    cells = D.document_cells(read_table(spark, sf0001, "documents"))
    target = str(tmp_path / "t")
    D.bulk_load_cells(cells, target, "create")
    with pytest.raises(Exception):
        D.bulk_load_cells(cells, target, "create")
    D.bulk_load_cells(cells.limit(5), target, "replace")
    assert spark.read.parquet(target).count() == 5


def test_range_predicates_cover_everything():
    from cdrkit.sources.jdbc import id_range_predicates
    preds = id_range_predicates("id", 0, 200000, 20)
    assert len(preds) == 20 and preds[0].endswith("IS NULL") and preds[-1] == "id >= 190000"


def test_delimited_writer(spark, tmp_path):
    from cdrkit.sinks.files import write_delimited
    df = spark.createDataFrame([("a", None, 3), ("", "b", None)], "x string, y string, z int")
    out = str(tmp_path / "d")
    write_delimited(df, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["\u0001b\u0001", "a\u0001\u00013"]
    with pytest.raises(Exception):
        write_delimited(df, out)
    write_delimited(df.limit(1), out, mode="overwrite")
    assert spark.read.text(out).count() == 1


def test_line_writer_keeps_the_place_of_nulls(spark, tmp_path):
    from cdrkit.sinks.files import write_lines
    write_lines(spark.createDataFrame([("a", None, "c")], "x string, y string, z string"), str(tmp_path / "out"), ",")
    assert spark.read.text(str(tmp_path / "out")).first().value == "a,,c"


def test_header_comes_before_rows_without_a_number(spark, tmp_path):
    from cdrkit.schema import CALL_COLUMNS
    from cdrkit.sinks.files import write_workbook_csvs
    # made-up rows of one workbook
    rows = spark.createDataFrame([("f", 2, "c"), ("f", None, "a"), ("f", 0, "b")], "source_file string, row_no int, v string")
    write_workbook_csvs(rows.select("source_file", "row_no", *[F.col("v").alias(c) for c in CALL_COLUMNS]), str(tmp_path / "out"))
    (file,) = [path for path in (tmp_path / "out" / "source_file=f").iterdir()]  # and no checksum file beside it
    assert [line[:4] for line in file.read_text("utf-8").splitlines()] == ["记录类型", "a,a,", "b,b,", "c,c,"]
