"""Spreadsheet workbooks read in parallel, one task per file.

A ``binaryFile`` scan lists the workbooks; ``mapInArrow`` decodes each file's
bytes into rows of typed cells (the only Python step, since no JVM reader ships
with Spark). It passes on many rows of a sheet at once, with their header row once. Everything after that -- rendering cells to text, header mapping,
blank-row and header-only-sheet filtering -- is JVM-side column expressions.

``.xlsx`` files are decoded with the standard library (zip + XML). Binary
``.xls`` files need the optional ``xlrd`` package; without it each such file
yields one row with an ``error`` instead of failing the job, as do corrupt files.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoder runs in Python workers; ship this module's code with it so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_TYPE = "struct<kind:string,text:string,number:double,is_date:boolean>"
SHEET_SCHEMA = (f"file_name string, file_time timestamp, sheet string, sheet_index int, error string, titles array<{CELL_TYPE}>, "
                f"rows array<struct<row_idx:int,cells:array<{CELL_TYPE}>>>")
_ARROW_CELL = pa.struct([("kind", pa.string()), ("text", pa.string()), ("number", pa.float64()), ("is_date", pa.bool_())])
_BLANK = ("blank", None, None, False)
#: Rows of a sheet that are passed on together, and about how many rows make a batch.
_ROWS_TOGETHER, _ROWS_IN_BATCH = 1_000, 10_000

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_SHEET, _ROW, _CELL, _VALUE, _FORMULA, _TEXT, _AID = (f"{{{_NS['m']}}}{tag}" for tag in ("worksheet", "row", "c", "v", "f", "t", "rPh"))
# A row's start and a cell as spreadsheet programs write them, from the first attribute on. "shape" is all between reference and value.
_NO_TEXT = r"<>\x00-\x08\x0b\x0c\x0e-\x1f\x{FFFE}\x{FFFF}"
_ROW_START = r'^r="(?P<row>[0-9]{1,7})"(?: [A-Za-z0-9:]+="[^"&' + _NO_TEXT + r']*")*>$'
_PLAIN_CELL = (r'^r="(?P<column>[A-Z]{1,3})[0-9]+"(?P<shape>(?: [st]="[A-Za-z0-9]+")*(?:/>|></c>|><v>|><is><t(?: xml:space="preserve")?>))'
               r'(?P<value>[^' + _NO_TEXT + r']*)(?P<end>(?:</v></c>|</t></is></c>)?)$')
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates (ECMA-376 ids and the CJK date ids).
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))


def _is_date_code(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code or "")
    return bool(re.search(r"[yYdD]|[hH].*[sS]|m.*d|d.*m", cleaned))


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref)
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """The text below ``node``, without the reading aids that may accompany Chinese and Japanese text."""
    if len(node) == 1 and node[0].tag == _TEXT:
        return node[0].text or ""
    return "".join(child.text or "" if child.tag == _TEXT else _text_of(child) for child in node if child.tag != _AID)


def _xlsx_sheets(data: bytes, all_sheets: bool, most_rows: int | None) -> Iterator[tuple[str, int, pa.StructArray]]:
    """(name, index, rows) of each sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        files = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in files:
            shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        date_styles = set()
        if "xl/styles.xml" in files:
            styles = ET.fromstring(z.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode") for f in styles.iter(f"{{{_NS['m']}}}numFmt")}
            xfs = styles.find("m:cellXfs", _NS)
            for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                    date_styles.add(i)
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        sheets = book.find("m:sheets", _NS).findall("m:sheet", _NS)
        for index, sheet in enumerate(sheets if all_sheets else sheets[:1]):
            target = targets[sheet.get(_REL)].lstrip("/")
            path = target if target.startswith("xl/") else f"xl/{target}"
            with z.open(path) as file:
                text = file.read() if most_rows is None else _first_rows(file, most_rows)
            try:
                rows = _plain_sheet(text, shared, date_styles)
            except (ValueError, KeyError, ET.ParseError):  # anything unusual is left to the XML parser
                with z.open(path) as file:
                    rows = _row_array(list(islice(_parsed_rows(file, shared, date_styles), most_rows)))
            yield sheet.get("name"), index, rows


def _first_rows(file: IO[bytes], most_rows: int) -> bytes:
    """A sheet's XML, closed after its first rows."""
    text = b""
    while (chunk := file.read(4096)):
        text += chunk
        if text.count(b"</row>") >= most_rows:
            return b"</row>".join(text.split(b"</row>", most_rows)[:most_rows]) + b"</row></sheetData></worksheet>"
    return text


def _plain_sheet(text: bytes, shared: list[str], date_styles: set[int]) -> pa.StructArray:
    """The rows of a sheet whose rows and cells are written in the usual way, read in columns.

    Raises an error where they are not, as with formulas, formatted text or comments.
    """
    start, end = text.index(b"<sheetData>") + len(b"<sheetData>"), text.rindex(b"</sheetData>")
    body = text[start:end]
    around = ET.fromstring(text[:start] + text[end:])
    if around.tag != _SHEET or around.find("m:sheetData", _NS) is None or b"<!DOCTYPE" in text[:start] \
            or re.search(rb"encoding=.(?!utf-8.)", text[:100], re.I) or not (body.startswith(b"<row ") and body.endswith(b"</row>")):
        raise ValueError("not a plain sheet")
    pieces = pc.split_pattern(pa.array(body[5:-6].split(b"</row><row "), pa.binary()).cast(pa.string()), "<c ")
    offsets = pieces.offsets.to_numpy()
    is_row = np.zeros(offsets[-1], bool)
    is_row[offsets[:-1]] = True
    every = pieces.values
    starts = every.filter(pa.array(is_row))
    numbers = pc.struct_field(pc.extract_regex(starts, _ROW_START), "row")
    cells = pc.extract_regex(every.filter(pa.array(~is_row)), _PLAIN_CELL)
    if numbers.null_count or cells.null_count or pc.any(pc.match_substring(starts, "xmlns")).as_py():
        raise ValueError("not a plain sheet")
    numbers = numbers.cast(pa.int32()).to_numpy() - 1
    letters, shapes = (pc.struct_field(cells, name).dictionary_encode() for name in ("column", "shape"))
    columns = np.array([_col_index(name) for name in letters.dictionary.to_pylist()], np.int64)[letters.indices.to_numpy()]
    row_of = np.repeat(np.arange(len(numbers)), np.diff(offsets) - 1)
    if (np.diff(numbers, prepend=-1) < 1).any() or (np.diff(columns)[np.diff(row_of) == 0] < 1).any():
        raise ValueError("rows or cells out of order")
    found = _plain_cells(shapes, pc.struct_field(cells, "value"), pc.struct_field(cells, "end"), shared, date_styles)
    # rows and cells absent from the file are blank
    widths = np.zeros(numbers[-1] + 1, np.int64)
    widths[numbers[row_of]] = columns + 1  # the last cell of a row counts
    ends = np.r_[0, np.cumsum(widths)]
    if ends[-1] > len(found):
        places = np.full(ends[-1], len(found))
        places[ends[numbers[row_of]] + columns] = np.arange(len(found))
        found = pa.concat_arrays([found, _cell_array([_BLANK])]).take(pa.array(places))
    return _numbered(pa.array(np.arange(len(widths), dtype=np.int32)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found))


def _plain_cells(shapes: pa.DictionaryArray, values: pa.StringArray, ends: pa.StringArray, shared: list[str],
                 date_styles: set[int]) -> pa.StructArray:
    """Typed cells from the XML before, in and after their values."""
    which = shapes.indices.to_numpy()
    kinds, dates, closings = [], [], []
    for shape in shapes.dictionary.to_pylist():
        told = dict(re.findall(r' (\w+)="(\w*)"', shape.partition(">")[0]))
        kind, tag = told.get("t", "n"), "v" if shape.endswith("<v>") else "is" if "<is>" in shape else None
        kinds.append({("inlineStr", "is"): "string", ("str", "v"): "string", ("s", "v"): "shared", ("b", "v"): "boolean", ("e", "v"): "error",
                      ("n", "v"): "number", ("n", None): "blank", ("s", None): "blank"}[kind, tag])
        dates.append(kinds[-1] == "number" and int(told.get("s", "0")) in date_styles)
        closings.append({"v": "</v></c>", "is": "</t></is></c>", None: ""}[tag])
    kind = pa.array(kinds, pa.string()).take(pa.array(which))
    empty = pc.equal(values, "")
    if not pc.all(pc.equal(ends, pa.array(closings, pa.string()).take(pa.array(which)))).as_py() \
            or not pc.all(pc.or_(pc.equal(kind, "string"), pc.equal(empty, pc.equal(kind, "blank")))).as_py():
        raise ValueError("not a plain cell")
    marked = pc.match_substring_regex(values, "[&\r]")
    if pc.any(marked).as_py():
        values = pc.replace_with_mask(values, marked, pa.array(
            [ET.fromstring(f"<t>{value}</t>").text for value in values.filter(marked).to_pylist()], pa.string()))
    if "shared" in kinds:
        is_shared = pc.equal(kind, "shared")
        places = values.filter(is_shared).cast(pa.int32()).to_pylist()
        if places and not 0 <= min(places) <= max(places) < len(shared):
            raise ValueError("no such shared text")
        values = pc.replace_with_mask(values, is_shared, pa.array([shared[i] for i in places], pa.string()))
        kind = pc.if_else(is_shared, "string", kind)
    no_text = pa.scalar(None, pa.string())
    columns = [kind, pc.if_else(pc.is_in(kind, pa.array(["string", "error"])), values, no_text),
               pc.if_else(pc.is_in(kind, pa.array(["number", "boolean"])), values, no_text).cast(pa.float64()),
               pa.array(np.array(dates, bool)[which])]
    return pa.StructArray.from_arrays(columns, fields=list(_ARROW_CELL))


def _parsed_rows(file: IO[bytes], shared: list[str], date_styles: set[int]) -> Iterator[tuple[int, list[tuple]]]:
    """(row index, cells) of each row of any sheet."""
    expected, columns = 0, {}
    for _, row in ET.iterparse(file):
        if row.tag != _ROW:
            continue
        r = int(row.get("r", expected + 1)) - 1
        while expected < r:  # rows absent from the file are blank
            yield expected, []
            expected += 1
        cells = []
        for c in row.iterfind(_CELL):
            letters = c.get("r", "").rstrip("0123456789")
            col = columns.get(letters)
            if col is None:
                col = columns[letters] = _col_index(letters)
            while len(cells) < col:
                cells.append(_BLANK)
            cells.append(_cell(c, shared, date_styles))
        yield r, cells
        expected = r + 1
        row.clear()


def _cell(c, shared, date_styles) -> tuple:
    """(kind, text, number, is_date) of a cell."""
    t, v = c.get("t", "n"), None
    for child in c:
        if child.tag == _FORMULA:
            return "formula", child.text or "", None, False
        if child.tag == _VALUE and v is None:
            v = child
    value = v.text if v is not None else None
    if t == "inlineStr":
        return "string", _text_of(c), None, False
    if t == "s" and value is not None:
        return "string", shared[int(value)], None, False
    if t == "str":
        return "string", value or "", None, False
    if t == "b":
        return "boolean", None, float(value or 0), False
    if t == "e":
        return "error", value, None, False
    if value is None:
        return _BLANK
    if t == "n":
        return "number", None, float(value), int(c.get("s", "0")) in date_styles
    return "other", value, None, False


def _xls_sheets(data: bytes, all_sheets: bool, most_rows: int | None) -> Iterator[tuple[str, int, pa.StructArray]]:
    import xlrd  # optional dependency for binary workbooks
    book = xlrd.open_workbook(file_contents=data)
    kinds = {xlrd.XL_CELL_TEXT: "string", xlrd.XL_CELL_NUMBER: "number", xlrd.XL_CELL_DATE: "number",
             xlrd.XL_CELL_BOOLEAN: "boolean", xlrd.XL_CELL_BLANK: "blank", xlrd.XL_CELL_EMPTY: "blank",
             xlrd.XL_CELL_ERROR: "error"}
    for index in range(book.nsheets if all_sheets else min(1, book.nsheets)):
        sh, rows = book.sheet_by_index(index), []
        for r in range(sh.nrows if most_rows is None else min(sh.nrows, most_rows)):
            cells = []
            for c in sh.row(r):
                kind = kinds.get(c.ctype, "other")
                numeric = kind in ("number", "boolean")
                cells.append((kind, None if numeric else str(c.value), float(c.value) if numeric else None, c.ctype == xlrd.XL_CELL_DATE))
            rows.append((r, cells))
        yield sh.name, index, _row_array(rows)


def _cell_array(cells: list[tuple]) -> pa.StructArray:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*cells) if cells else [()] * 4, _ARROW_CELL)]
    return pa.StructArray.from_arrays(columns, fields=list(_ARROW_CELL))


def _numbered(numbers: pa.Array, cells: pa.ListArray) -> pa.StructArray:
    return pa.StructArray.from_arrays([numbers, cells], names=["row_idx", "cells"])


def _row_array(rows: list[tuple[int | None, list[tuple]]]) -> pa.StructArray:
    """Rows given as (row index, cells)."""
    cells = _cell_array([cell for _, found in rows for cell in found])
    return _numbered(pa.array([number for number, _ in rows], pa.int32()),
                     pa.ListArray.from_arrays(_offsets([found for _, found in rows]), cells))


def _offsets(lists: list) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, lists)]).astype(np.int32))


def _sheet_parts(times: pa.Array, parts: list[tuple]) -> pa.RecordBatch:
    """A batch of (file's place in ``times``, file, sheet, sheet index, error, header row, rows)."""
    files, names, sheets, indexes, errors, titles, rows = map(list, zip(*parts))
    return pa.RecordBatch.from_arrays(
        [pa.array(names), times.take(pa.array(files)), pa.array(sheets, pa.string()), pa.array(indexes, pa.int32()), pa.array(errors, pa.string()),
         pa.concat_arrays(titles), pa.ListArray.from_arrays(_offsets(rows), pa.concat_arrays(rows))],
        names=["file_name", "file_time", "sheet", "sheet_index", "error", "titles", "rows"])


def _decode_files(all_sheets: bool, most_rows: int | None):
    def decode(batches):
        for batch in batches:
            times, parts, waiting = batch.column("modificationTime"), [], 0
            for file, (path, content) in enumerate(zip(batch.column("path"), batch.column("content"))):
                name = path.as_py().rsplit("/", 1)[-1]
                try:
                    read = _xls_sheets if name.lower().endswith(".xls") else _xlsx_sheets
                    # a file that breaks off half-way gives no rows, only its error
                    for sheet, index, rows in list(read(content.as_py(), all_sheets, most_rows)):
                        titles = rows.field("cells")[:1]
                        parts += [(file, name, sheet, index, None, titles, rows[i:i + _ROWS_TOGETHER]) for i in range(0, len(rows), _ROWS_TOGETHER)]
                        waiting += len(rows)
                except Exception as exc:  # a bad file becomes an error row, not a failed job
                    parts.append((file, name, None, None, f"{type(exc).__name__}: {exc}", pa.array([None], pa.list_(_ARROW_CELL)),
                                  _row_array([(None, [])])))
                    waiting += 1
                if waiting >= _ROWS_IN_BATCH:
                    yield _sheet_parts(times, parts)
                    parts, waiting = [], 0
            if parts:
                yield _sheet_parts(times, parts)
    return decode


def workbook_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """The workbook files under ``path`` (``.xls``/``.xlsx``, any case), one row each."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    files = reader.load(path).select("path", "modificationTime", "content")
    return files.filter(F.lower("path").rlike(r"\.xlsx?\z"))


def workbook_rows(spark: SparkSession, source: str | DataFrame, all_sheets: bool = False,
                  most_rows: int | None = None, rendered: bool = False) -> DataFrame:
    """Typed cells of every row of the first sheet (or all sheets) of every workbook.

    ``source`` is a folder, or a DataFrame of file contents as :func:`workbook_files`
    returns it. Each file is decoded as a unit by the task that reads it.
    """
    return decode_workbooks(workbook_files(spark, source) if isinstance(source, str) else source, all_sheets, most_rows, rendered)


def decode_workbooks(files: DataFrame, all_sheets: bool = False, most_rows: int | None = None, rendered: bool = False) -> DataFrame:
    """Decode a DataFrame of (path, modificationTime, content) files; works on streams too.

    Each row comes with its sheet's header row in ``titles``, and in ``keys`` as map keys.
    ``most_rows`` stops reading a workbook after so many rows. With ``rendered``, rows
    have their cells' text in ``values`` instead of ``cells``.
    """
    sheets = files.select("path", "modificationTime", "content").mapInArrow(_decode_files(all_sheets, most_rows), SHEET_SCHEMA)
    keys = header_keys(F.transform("titles", render_cell))  # once for many rows
    sheets = sheets.withColumn("keys", keys)
    if rendered:  # before the rows are parted: later steps then share the texts instead of rendering the cells once each
        sheets = sheets.withColumn("rows", F.transform("rows", lambda row: F.struct(
            row["row_idx"].alias("row_idx"), F.transform(row["cells"], render_cell).alias("values"))))
    rows = sheets.withColumn("row", F.explode("rows"))
    return rows.select("file_name", "file_time", "sheet", "sheet_index", "row.row_idx", "row.values" if rendered else "row.cells",
                       "error", "titles", "keys")


def serial_to_date(serial: Column) -> Column:
    """Spreadsheet day number (1900 date system, with its phantom 1900-02-29) to a date."""
    days = F.floor(serial).cast("int")
    return F.when(days >= 61, F.date_add(F.lit("1899-12-30").cast("date"), days)) \
        .otherwise(F.date_add(F.lit("1899-12-31").cast("date"), days))


def render_cell(cell: Column) -> Column:
    """A typed cell as the legacy reader renders it.

    Date -> yyyy-MM-dd; number -> integer, rounded half-even; boolean ->
    true/false; formula -> its text; blank -> ''; error -> 非法字符; anything
    else -> 未知类型.
    """
    kind = cell["kind"]
    integer = F.bround(cell["number"], 0).cast("decimal(38,0)").cast("string")
    return (F.when(kind == "string", F.coalesce(cell["text"], F.lit("")))
            .when(cell.isNull() | (kind == "blank"), F.lit(""))
            .when((kind == "number") & cell["is_date"], F.date_format(serial_to_date(cell["number"]), "yyyy-MM-dd"))
            .when(kind == "number", integer)
            .when(kind == "boolean", F.when(cell["number"] != 0, "true").otherwise("false"))
            .when(kind == "formula", F.coalesce(cell["text"], F.lit("")))
            .when(kind == "error", F.lit("非法字符"))
            .otherwise(F.lit("未知类型")))


def rendered_rows(rows: DataFrame) -> DataFrame:
    """Adds ``values``: every cell rendered to text."""
    return rows.withColumn("values", F.transform("cells", render_cell))


def is_blank_row(values: Column) -> Column:
    """First cell missing or empty, which also holds where every cell is."""
    return F.coalesce(F.try_element_at(values, F.lit(1)), F.lit("")) == ""


def header_keys(titles: Column) -> Column:
    """Header titles as map keys: a repeated title's n-th occurrence gets the suffix '_n'."""
    from cdrkit.sources.csv_text import map_keys_of
    return map_keys_of(titles)


def rows_with_headers(rows: DataFrame) -> DataFrame:
    """Data rows (row 1 on) of each sheet, given as rendered, with a map from its row-0 titles to the values."""
    rendered = rows.filter(F.col("error").isNull() & (F.col("row_idx") > 0))
    width = F.size("keys")
    padded = F.slice(F.concat("values", F.array_repeat(F.lit(""), width)), F.lit(1), width)
    return rendered.select("file_name", "file_time", "sheet", F.col("row_idx").alias("row_no"),
                           F.map_from_arrays("keys", padded).alias("fields"),
                           padded.alias("values"), F.col("values").alias("raw_values"))


WORKBOOK_ROW_COLUMNS = ["file_name", "sheet", "row_no", "fields"]


def read_workbooks(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """First sheet of every workbook: one row per data row, fields keyed by the header row."""
    return rows_with_headers(workbook_rows(spark, source, all_sheets=False, rendered=True)).select(*WORKBOOK_ROW_COLUMNS)


def read_workbook_sheets(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """All sheets, tagged by name; header-only sheets and blank rows are skipped."""
    rows = rows_with_headers(workbook_rows(spark, source, all_sheets=True, rendered=True))
    return rows.filter(~is_blank_row(F.col("values"))).select(*WORKBOOK_ROW_COLUMNS)


def read_call_workbooks(spark: SparkSession, source: str | DataFrame, columns: list[str] | None = None) -> DataFrame:
    """First-sheet data rows with the 18 call columns (or ``columns``) assigned by position."""
    from cdrkit.schema import CALL_COLUMNS
    rows = rows_with_headers(workbook_rows(spark, source, all_sheets=False, rendered=True))
    return call_rows_by_position(rows, columns or CALL_COLUMNS)


def workbook_headers(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Header titles (row 0 of the first sheet) of every workbook, by position."""
    rows = rendered_rows(workbook_rows(spark, source, most_rows=1).filter(F.col("row_idx") == 0))
    return rows.select("file_name", F.posexplode("values").alias("position", "title")) \
        .select("file_name", (F.col("position") + 1).cast("int").alias("position"), "title")


def workbook_errors(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Files that could not be decoded, with the reason."""
    return workbook_rows(spark, source).filter(F.col("error").isNotNull()).select("file_name", "error")


def call_rows_by_position(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Data rows with the given column names assigned by position (header text ignored)."""
    return rows.select(F.col("file_name").alias("source_file"), "sheet", F.col("row_no").cast("int"),
                       F.col("file_time").cast("timestamp_ntz").alias("file_time"),
                       *[F.coalesce(F.try_element_at("raw_values", F.lit(i + 1)), F.lit("")).alias(c)
                         for i, c in enumerate(columns)])


def workbook_call_records(spark: SparkSession, source: str | DataFrame, all_sheets: bool = True) -> DataFrame:
    """Call-record rows (source_file, sheet, row_no, file_time, 18 call columns) from a workbook folder.

    Columns are assigned by position; ``file_time`` is the file's modification
    time. This is the shape the ingest jobs take.
    """
    from cdrkit.schema import CALL_COLUMNS
    rows = rows_with_headers(workbook_rows(spark, source, all_sheets=all_sheets, rendered=True))
    return call_rows_by_position(rows, CALL_COLUMNS)
