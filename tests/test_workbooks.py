import zipfile

from cdrkit.sources import workbooks as W

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write_book(path, sheet_xml, shared=()):
    # a hand-made two-sheet workbook with one cell of every kind (made up for the test)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Calls" sheetId="1" r:id="rId1"/><sheet name="Empty" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><numFmts count="1">'
                   '<numFmt numFmtId="164" formatCode="yyyy/mm/dd"/></numFmts><cellXfs count="3">'
                   '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c></row></sheetData></worksheet>')


def test_render_every_cell_kind(spark, tmp_path):
    sheet = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>1</v></c></row>'
             '<row r="2"><c r="A2"><v>2.5</v></c><c r="B2"><v>3.5</v></c><c r="C2"><v>13800000001</v></c>'
             '<c r="D2" t="b"><v>1</v></c><c r="E2"><f>SUM(A2:B2)</f><v>6</v></c><c r="F2" t="e"><v>#DIV/0!</v></c>'
             '<c r="H2" s="1"><v>45292</v></c><c r="I2" s="2"><v>45293.75</v></c><c r="J2" t="inlineStr"><is><t> x </t></is></c>'
             '<c r="K2" t="b"><v>0</v></c><c r="L2"><v>1.3800000001E10</v></c></row>'
             '<row r="4"><c r="A4" t="s"><v>1</v></c></row>')
    _write_book(tmp_path / "book.xlsx", sheet, shared=["num", "dup"])
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip")
    rows = W.rendered_rows(W.workbook_rows(spark, str(tmp_path), all_sheets=True))
    ok = {(r.sheet, r.row_idx): r.values for r in rows.filter("error IS NULL").collect()}
    assert ok[("Calls", 1)] == ["2", "4", "13800000001", "true", "SUM(A2:B2)", "非法字符", "", "2024-01-01",
                                "2024-01-02", " x ", "false", "13800000001"]
    assert ok[("Calls", 2)] == []
    errors = {r.file_name for r in W.workbook_errors(spark, str(tmp_path)).collect()}
    assert errors == {"broken.xlsx"}

    first = {r.row_no: r.fields for r in W.read_workbooks(spark, str(tmp_path)).collect()}
    assert first[1] == {"num": "2", "dup": "4", "dup_2": "13800000001"}
    assert first[2] == {"num": "", "dup": "", "dup_2": ""}
    sheets = W.read_workbook_sheets(spark, str(tmp_path)).collect()
    assert sorted((r.sheet, r.row_no) for r in sheets) == [("Calls", 1), ("Calls", 3)]
    calls = W.read_call_workbooks(spark, str(tmp_path), ["a", "b", "c", "d"]).orderBy("row_no").collect()
    assert [(r.a, r.d) for r in calls] == [("2", "true"), ("", ""), ("dup", "")]
    headers = [(r.position, r.title) for r in W.workbook_headers(spark, str(tmp_path)).orderBy("position").collect()]
    assert headers == [(1, "num"), (2, "dup"), (3, "dup")]


def _call_book(path, rows):
    # a made-up call statement: header row plus the given 18-field rows
    from cdrkit.schema import CALL_HEADER_TITLES

    def row(r, values):
        cells = "".join(f'<c r="{chr(65 + j)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                        for j, v in enumerate(values) if v is not None)
        return f'<row r="{r}">{cells}</row>'
    body = row(1, CALL_HEADER_TITLES) + "".join(row(i + 2, v) for i, v in enumerate(rows))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def _call(user, date, time, other):
    return ["1", "语音", date, time, "60", "主叫", "voice", user, "0510", "4600", "8600", other,
            "0511", "100", "3", "a", "b", "0510"]


def test_workbook_inbox_loads_each_file_once(spark, tmp_path):
    import os
    import time

    from cdrkit.plans.ingest import ingest_call_files
    from cdrkit.streaming.inbox import inbox_cell_table, start_workbook_inbox
    inbox, out, ckpt = tmp_path / "inbox", str(tmp_path / "rows"), str(tmp_path / "ckpt")
    inbox.mkdir()
    _call_book(inbox / "号码13800000001_1.xlsx", [_call("13800000001", "2024-01-01", "08:00:00", "13900000002")])
    os.utime(inbox / "号码13800000001_1.xlsx", (time.time() - 100, time.time() - 100))
    q = start_workbook_inbox(spark, str(inbox), out, ckpt)
    q.awaitTermination()
    first = inbox_cell_table(spark, out).count()
    assert first == 18
    # a later statement rewrites one call's other number and adds a call
    _call_book(inbox / "号码13800000001_2.xlsx", [_call("13800000001", "2024-01-01", "08:00:00", "13900000003"),
                                                   _call("13800000001", "2024-01-02", "09:00:00", "13900000004")])
    q = start_workbook_inbox(spark, str(inbox), out, ckpt)
    q.awaitTermination()
    cells = {(r.row_key, r.qualifier): r.value for r in inbox_cell_table(spark, out).collect()}
    assert len(cells) == 36
    assert cells[("13800000001_2024-01-01_08:00:00", "other_number")] == "13900000003"
    assert sorted(os.listdir(inbox)) == ["号码13800000001_1.xlsx", "号码13800000001_2.xlsx"]
    batch = ingest_call_files(W.workbook_call_records(spark, str(inbox)))
    assert {(r.row_key, r.qualifier): r.value for r in batch.collect()} == cells


def test_truncated_sheet_gives_only_an_error(spark, tmp_path):
    # a made-up workbook whose sheet breaks off after its second row
    _write_book(tmp_path / "cut.xlsx", '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2"><v>2</v></c></row><row', ["x"])
    rows = W.workbook_rows(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0].error


def test_rows_travel_together_with_one_header(tmp_path):
    import datetime as dt

    import pyarrow as pa
    # a made-up workbook of 2,500 rows
    _write_book(tmp_path / "long.xlsx", "".join(f'<row r="{i + 1}"><c r="A{i + 1}"><v>{i}</v></c></row>' for i in range(2500)), ["x"])
    files = pa.RecordBatch.from_pydict({"path": ["a/long.xlsx"], "modificationTime": [dt.datetime(2024, 1, 1)],
                                        "content": [(tmp_path / "long.xlsx").read_bytes()]})
    parts = [part for batch in W._decode_files(False, None)([files]) for part in batch.to_pylist()]
    assert len(parts) == 3 and all(part["titles"][0]["number"] == 0 for part in parts)
    assert [(row["row_idx"], row["cells"][0]["number"]) for part in parts for row in part["rows"]] == [(i, i) for i in range(2500)]


def test_plain_sheets_are_read_in_columns_as_the_xml_parser_reads_them():
    import io

    import pytest

    def sheet(rows, start="", end=""):
        return f'{start}<worksheet xmlns="{MAIN}"><cols/><sheetData>{rows}</sheetData>{end}</worksheet>'.encode()

    # made-up rows: gaps, all plain kinds, escaped and foreign text, line breaks
    plain = ('<row r="2" spans="1:5"><c r="B2" s="1"><v>45000.5</v></c><c r="D2" t="inlineStr"><is><t xml:space="preserve"> a&amp;&#13;b\r\n\t语 </t></is></c></row>'
             '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3" t="b"><v>1</v></c><c r="C3" t="e"><v>#N/A</v></c><c r="D3" s="1"/><c r="AA3" t="str"><v></v></c></row>'
             '<row r="6"><c r="A6" t="inlineStr"><is><t></t></is></c><c r="B6" s="2"><v>-1E-3</v></c><c r="C6"></c></row>')
    shared, dates = ["x", "y<z"], {1}
    parsed = W._row_array(list(W._parsed_rows(io.BytesIO(sheet(plain)), shared, dates)))
    assert W._plain_sheet(sheet(plain), shared, dates).to_pylist() == parsed.to_pylist()
    cell = '<row r="1"><c r="A1"><v>1</v></c></row>'
    for unusual in ('<row r="1"><c r="A1"><f>1+1</f><v>2</v></c></row>', cell + "<!-- x -->" + cell, cell + cell, cell.replace("A1", "a1"),
                    '<row r="1"><c r="A1" t="inlineStr"><is><r><t>x</t></r></is></c></row>', '<row r="1"><c r="A1" t="s"><v>2</v></c></row>',
                    '<row r="1"><c r="B1"><v>1</v></c><c r="A1"><v>1</v></c></row>', cell.replace("</v>", "</t>"), cell.replace(">1<", ">\x01<"), "", cell[:-3]):
        with pytest.raises((ValueError, KeyError, W.ET.ParseError)):
            W._plain_sheet(sheet(unusual), shared, dates)
    with pytest.raises(W.ET.ParseError):
        W._plain_sheet(sheet(cell, end="<broken>"), shared, dates)


def test_sheets_of_text_alone_are_read_in_columns():
    sheet = (f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c>'
             '<c r="B1" t="inlineStr"><is><t></t></is></c></row></sheetData></worksheet>').encode()
    assert [cell["text"] for cell in W._plain_sheet(sheet, [], set()).to_pylist()[0]["cells"]] == ["a", ""]


def test_cells_are_rendered_once_for_all_later_steps(spark, tmp_path):
    _write_book(tmp_path / "book.xlsx", '<row r="1"><c r="A1"><v>1</v></c></row>', ["x"])
    plan = W.read_workbook_sheets(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("Generate explode")
    assert "CASE WHEN" in before and "CASE WHEN" not in after
