"""Taking in workbooks and feed files, on small inputs made up for the test, some of them deliberately damaged."""

import datetime as dt
import io
import zipfile

from cdrkit.operators.sampling import sample_fraction
from cdrkit.plans import feeds, ingest, workbook_import
from cdrkit.schema import CALL_COLUMNS
from cdrkit.sinks.files import read_bounded_files, write_bounded_files
from cdrkit.sources.tables import read_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def book(rows, second="<worksheet/>"):
    """An .xlsx file whose first sheet is stored as the second part."""
    cell = lambda i, v: f'<c r="{chr(65 + i)}{{r}}" t="inlineStr"><is><t>{v}</t><rPh sb="0" eb="1"><t>カナ</t></rPh></is></c>'
    sheet = "".join(f'<row r="{r + 1}">{"".join(cell(i, v) for i, v in enumerate(row)).replace("{r}", str(r + 1))}</row>' for r, row in enumerate(rows))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="A" r:id="r2"/><sheet name="B" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", second)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
    return out.getvalue()


def call(number, time, address, kind="语音", other="139"):
    fields = dict(record_type_two=kind, call_date="2024-1-2", call_time=time, call_duration="7", user_number=number, other_number=other, call_address=address)
    return [fields.get(c, "") for c in CALL_COLUMNS] + ["beyond"]


def test_workbooks_become_call_tables(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 2, n)
    good = book([["title"], call("1", "1:00:00", "old"), call("1", "2:00:00", "東京"), call("1", "bad", "x"), call("1", "3:00:00", "g", "GPRS")])
    files = [("号码01.xlsx", day(1), good), ("号码01补.xlsx", day(2), book([["title"], call("1", "1:00:00", "new")])),
             ("号码.xlsx", day(1), book([["title"], call("2", "1:00:00", "no digits", other="95533")])), ("other.xlsx", day(3), good),
             ("号码3.xlsx", day(1), good[:-40]), ("号码4.xlsx", day(1), b"<html>"), ("号码5.xlsx", day(1), book([["title"], call("5", "1:00:00", "x")], "<worksheet>"))]
    df = spark.createDataFrame(files, "file_name string, file_time timestamp_ntz, content binary")
    found = workbook_import.import_workbooks(spark, df, str(tmp_path / "out")).collect()
    assert sorted((r.ticket_id, r.user_number, r.call_date.hour, r.call_address) for r in found) == [
        ("", 2, 1, "no digits"), ("01", 1, 1, "new"), ("01", 1, 2, "東京")]
    assert len({r.ticket_details_id for r in found}) == 3
    table = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    assert sorted((r.ticket_id, r.call_date.hour) for r in table("call_translation").collect()) == [("01", 1), ("01", 2), ("01", 3)]
    assert sorted(map(tuple, table("rejects").collect())) == [(n, "01", "1_2024-1-2_bad", "bad_time") for n in ("call_details", "call_translation")]
    assert {r.file_name for r in table("unreadable_files").collect()} == {"号码3.xlsx", "号码4.xlsx", "号码5.xlsx"}
    assert {r.target for r in table("cells").collect()} == {"", "01"}


def test_unreadable_workbooks_among_many(spark, sf001, tmp_path):
    from xml.etree import ElementTree
    files = read_table(spark, sf001, "workbook_files")
    damaged = set()
    for row in files.collect():
        try:
            with zipfile.ZipFile(io.BytesIO(row.content)) as z:
                for name in z.namelist():
                    ElementTree.fromstring(z.read(name))
        except (zipfile.BadZipFile, ElementTree.ParseError):
            damaged.add(row.file_name)
    details = workbook_import.import_workbooks(spark, files, str(tmp_path / "out"))
    assert {r.file_name for r in spark.read.parquet(str(tmp_path / "out/unreadable_files")).collect()} == damaged
    assert details.count() > 0


LAYOUTS = [("t", "1:2")]


def deliver(spark, target, files, lines, **only):
    frames = [spark.createDataFrame(rows, schema) for rows, schema in (
        (files, "source string, feed_date string, file_name string, kind string, size_bytes long, first_line string"),
        (lines, "source string, feed_date string, table_name string, line_no long, line binary"), (LAYOUTS, "table_name string, widths string"))]
    report = {(r.feed_date, r.file_name): (r.outcome, r.converted, r.rejected) for r in feeds.load_feed_delivery(spark, *frames, target, **only).collect()}
    text = sorted(r.value for r in spark.read.text(f"{target}/text").collect() if r.value)
    return report, text, sorted((r.feed_date, r.line_no, r.reason) for r in feeds.read_rejects(spark, target).collect())


def test_a_delivery_replaces_its_own_output_only(spark, tmp_path):
    target = str(tmp_path / "feeds")
    pair = lambda day, size, said: [("s", day, f"t_{day}.dat", "dat", size, None), ("s", day, f"t_{day}.flg", "flg", 9, f"t_{day}.dat {said}")]
    line = lambda day, no, data: ("s", day, "t", no, bytearray(data))
    files = pair("0101", 8, 8) + pair("0102", 4, 4) + [("s", "0101", "u_0101.dat", "dat", 0, None)]
    lines = [line("0101", 1, b"1ab"), line("0101", 2, b"1abc"), line("0102", 1, b"2cd"), ("s", "0101", "u", 1, bytearray(b"xyz"))]
    first = deliver(spark, target, files, lines)
    assert first == ({("0101", "t_0101.dat"): ("loaded", 1, 1), ("0102", "t_0102.dat"): ("loaded", 1, 0), ("0101", "u_0101.dat"): ("unknown_table", 0, 0)},
                     ["1\u0001ab", "2\u0001cd"], [("0101", 2, "length")])
    assert deliver(spark, target, files, lines) == first
    # a corrected file leaves no old reject
    corrected = [line("0101", 1, b"1ab"), line("0101", 2, b"3ef")]
    assert deliver(spark, target, pair("0101", 8, 8), corrected)[1:] == (["1\u0001ab", "2\u0001cd", "3\u0001ef"], [])
    # a file that is now held back leaves nothing, and one outside the restriction stays
    held = deliver(spark, target, pair("0101", 8, 9) + pair("0102", 4, 9), lines, feed_date="0101")
    assert held == ({("0101", "t_0101.dat"): ("size_mismatch", 0, 0)}, ["2\u0001cd"], [])


def test_cells_keep_empty_and_padded_targets(spark, tmp_path):
    cells = spark.createDataFrame([("", "k", "cf", "ci", "1", 1), ("0123", "k", "cf", "ci", "1", 1)],
                                  "target string, row_key string, family string, qualifier string, value string, version long")
    ingest.write_cells_by_target(cells, str(tmp_path / "cells"))
    assert {r.target for r in spark.read.parquet(str(tmp_path / "cells")).collect()} == {"", "0123"}


def test_dump_keeps_texts_that_look_like_nulls(spark, tmp_path):
    rows = [("\\N", 1), (None, 2), ("", 3), ("\\\\N", 4), ("N", None), ("\\", 6), ("a\n\\N", 7)]
    df = spark.createDataFrame(rows, "a string, b int")
    write_bounded_files(df, str(tmp_path / "dump"), 2)
    assert sorted(map(tuple, read_bounded_files(spark, str(tmp_path / "dump"), df.schema).collect()), key=str) == sorted(rows, key=str)


def test_place_of_nulls_matters_in_samples(spark):
    rows = [(str(i), None) for i in range(400)] + [(None, str(i)) for i in range(400)]
    kept = {tuple(r) for r in sample_fraction(spark.createDataFrame(rows, "a string, b string"), 0.5).collect()}
    same = sum(((str(i), None) in kept) == ((None, str(i)) in kept) for i in range(400))
    assert 140 < same < 260
