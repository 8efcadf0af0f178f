"""Decode xlsx workbooks, bare or inside zip archives, into one cell table.

Spark has no spreadsheet source, so files are read with ``binaryFile`` and
decoded on executors by ``mapInArrow``: ``zipfile`` opens the package and
``xml.etree`` streams each sheet, resolving shared and inline strings and
turning date-formatted serials into dates. Each workbook is one task's work;
everything after this step is Spark over the cell table.

Cell table: ``path, sheet, sheet_index, row, col, text, number, date`` with
1-based positions; ``text`` is always filled (numbers in plain decimals, dates
as ISO ``yyyy-mm-dd``), ``number`` only for numeric cells and ``date`` only
for date cells. A time of day is a number.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 22}
# Day 0 of serial dates, by whether the workbook counts from 1904.
DAY_ZERO = {False: dt.date(1899, 12, 30), True: dt.date(1904, 1, 1)}

CELL_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("number", T.DoubleType()),
    T.StructField("date", T.DateType()),
])
ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("sheet", pa.string()), ("sheet_index", pa.int32()), ("row", pa.int32()),
    ("col", pa.int32()), ("text", pa.string()), ("number", pa.float64()), ("date", pa.date32()),
])
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def number_text(value: float) -> str:
    """A whole number without decimal point, any other rounded to six decimals
    without trailing zeros ('183', '0.830598')."""
    if value.is_integer():
        return str(int(value))
    text = ("%.6f" % value).rstrip("0").rstrip(".")
    return "0" if text == "-0" else text


def shows_date(format_id: int, custom: dict[int, str]) -> bool:
    """Whether a number format shows a date; ``custom`` holds the workbook's own format codes."""
    if format_id not in custom:
        return format_id in BUILTIN_DATE_FORMATS
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|General', "", custom[format_id]).lower()
    return bool(re.search("[dy]", code)) or ("m" in code and not re.search("[hs]", code))


def numeric_cell(value: float, is_date: bool, from_1904: bool) -> tuple[str, float | None, dt.date | None]:
    """Text, number and date of a cell that stores a number. A serial that no calendar date has stays a number."""
    if is_date:
        try:
            date = DAY_ZERO[from_1904] + dt.timedelta(days=int(value))
            return date.isoformat(), None, date
        except OverflowError:
            pass
    return number_text(value), value, None


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem: ET.Element) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{MAIN}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iterfind(f"{MAIN}numFmts/{MAIN}numFmt")}
    styles = root.iterfind(f"{MAIN}cellXfs/{MAIN}xf")
    return {i for i, xf in enumerate(styles) if shows_date(int(xf.get("numFmtId", "0")), custom)}


def _from_1904(zf: zipfile.ZipFile) -> bool:
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{MAIN}workbookPr")
    return properties is not None and properties.get("date1904") in ("1", "true")


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(name, part path) of each sheet in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{MAIN}sheet"):
        target = targets[s.get(f"{DOC_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out


def decode_xlsx(path: str, data: bytes) -> Iterator[tuple]:
    """Yield one tuple per non-empty cell of the workbook's sheets."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text_of(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
        date_styles, from_1904 = _date_styles(zf), _from_1904(zf)
        for index, (name, part) in enumerate(_sheets(zf), start=1):
            with zf.open(part) as fh:
                for _, elem in ET.iterparse(fh):
                    if elem.tag != f"{MAIN}c":
                        continue
                    m = _REF.match(elem.get("r", ""))
                    kind, style = elem.get("t", "n"), int(elem.get("s", "0"))
                    v = elem.find(f"{MAIN}v")
                    raw = v.text if v is not None else None
                    text = number = date = None
                    if kind == "s" and raw is not None:
                        text = shared[int(raw)]
                    elif kind == "inlineStr":
                        is_ = elem.find(f"{MAIN}is")
                        text = _text_of(is_) if is_ is not None else None
                    elif kind in ("str", "e"):
                        text = raw
                    elif kind == "b" and raw is not None:
                        text = "TRUE" if raw == "1" else "FALSE"
                    elif kind == "d" and raw:
                        date = dt.date.fromisoformat(raw[:10])
                        text = date.isoformat()
                    elif raw is not None:
                        text, number, date = numeric_cell(float(raw), style in date_styles, from_1904)
                    elem.clear()
                    if text is None or text == "" or m is None:
                        continue
                    yield (path, name, index, int(m.group(2)), column_number(m.group(1)), text, number, date)


def cell_batches(rows: Iterator[tuple], size: int = 65536) -> Iterator[pa.RecordBatch]:
    buf: list[tuple] = []
    for r in rows:
        buf.append(r)
        if len(buf) >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*buf), ARROW_SCHEMA)],
                                             schema=ARROW_SCHEMA)
            buf = []
    if buf:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*buf), ARROW_SCHEMA)],
                                         schema=ARROW_SCHEMA)


def decode_file(path: str, data: bytes) -> Iterator[tuple]:
    """Cells of an xlsx file, or of every xlsx member of a zip archive (whose
    path is the archive path and the member name joined by '/')."""
    if path.lower().endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            for info in zf.infolist():
                if info.filename.lower().endswith(".xlsx"):
                    yield from decode_xlsx(f"{path}/{info.filename}", zf.read(info))
    else:
        yield from decode_xlsx(path, data)


def read_workbook_cells(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """The cell table of every xlsx workbook (bare or zipped) under ``path``.
    With ``relative_to``, paths are given relative to that folder."""
    base = None if relative_to is None else relative_to.rstrip("/") + "/"

    def local(p: str) -> str:
        if base is None:
            return p
        stripped = re.sub(r"^file:/*", "/", p)
        return stripped[len(base):] if stripped.startswith(base) else p

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                yield from cell_batches(decode_file(local(p), content))

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{xlsx,zip}")
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    return files.mapInArrow(decode, CELL_SCHEMA)
