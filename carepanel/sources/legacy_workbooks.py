"""Decode binary .xls workbooks (BIFF8 in a compound file) into the cell table.

Older releases exist only in this format, for which Spark has no source. The
files arrive as rows of ``path`` and ``content``; each is decoded within one
task by ``mapInArrow``, and everything after is Spark over the cell table
described in ``carepanel.sources.workbooks``.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import error as struct_error
from struct import unpack_from

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepanel.sources.workbooks import CELL_SCHEMA, cell_batches, numeric_cell, shows_date

COMPOUND_FILE = bytes.fromhex("D0CF11E0A1B11AE1")
#: Sector numbers from here on mark the end of a chain or an unused sector.
NO_SECTOR = 0xFFFFFFFA

# Record types of the workbook stream.
FORMULA, END, DATE_MODE, CONTINUE, SHEET, MULTI_RK, STYLE, SHARED_STRINGS, SHARED_TEXT = 0x06, 0x0A, 0x22, 0x3C, 0x85, 0xBD, 0xE0, 0xFC, 0xFD
NUMBER, LABEL, BOOL_OR_ERROR, FORMULA_TEXT, RK, FORMAT = 0x203, 0x204, 0x205, 0x207, 0x27E, 0x41E
# Error values by their stored code.
ERRORS = {0x00: "#NULL!", 0x07: "#DIV/0!", 0x0F: "#VALUE!", 0x17: "#REF!", 0x1D: "#NAME?", 0x24: "#NUM!", 0x2A: "#N/A"}


def _chain(table: list[int], sector: int) -> Iterator[int]:
    """The sectors of a stream in order."""
    for _ in range(len(table)):
        if sector >= NO_SECTOR:
            return
        yield sector
        sector = table[sector]
    if sector < NO_SECTOR:
        raise ValueError("the sectors of a stream form a loop")


def workbook_stream(data: bytes) -> bytes:
    """The stream of a compound file that holds the workbook's records."""
    size, small_size = 1 << data[30], 1 << data[32]

    def sector(n: int) -> bytes:
        return data[(n + 1) * size : (n + 2) * size]

    def numbers(part: bytes) -> list[int]:
        return list(unpack_from(f"<{len(part) // 4}I", part))

    directory, small_limit, small_table, _, more = unpack_from("<I4xIIII", data, 48)
    tables = list(unpack_from("<109I", data, 76))
    for _ in range(len(data) // size):  # files over about 7 MB list further table sectors
        if more >= NO_SECTOR:
            break
        *further, more = numbers(sector(more))
        tables += further
    following = [n for t in tables if t < NO_SECTOR for n in numbers(sector(t))]

    def stream(first: int) -> bytes:
        return b"".join(map(sector, _chain(following, first)))

    entries = stream(directory)
    found = {}
    for at in range(0, len(entries), 128):
        name_bytes, = unpack_from("<H", entries, at + 64)
        name = entries[at : at + max(0, name_bytes - 2)].decode("utf-16-le")
        found[name.lower()] = unpack_from("<II", entries, at + 116)
    if "workbook" not in found:
        raise ValueError("no workbook stream of the 1997 format or later")
    first, length = found["workbook"]
    if length >= small_limit:
        return stream(first)[:length]
    small = stream(unpack_from("<I", entries, 116)[0])  # small streams share the root entry's
    parts = _chain(numbers(stream(small_table)), first)
    return b"".join(small[n * small_size : (n + 1) * small_size] for n in parts)[:length]


def _records(stream: bytes, at: int) -> Iterator[tuple[int, bytes]]:
    """Type and content of each record from ``at`` to the end of its sheet or of the workbook's globals."""
    while at + 4 <= len(stream):
        kind, length = unpack_from("<HH", stream, at)
        if kind == END:
            return
        yield kind, stream[at + 4 : at + 4 + length]
        at += 4 + length


class _Texts:
    """Reads texts that may run on from one record into the next."""

    def __init__(self, parts: list[bytes], at: int = 0) -> None:
        self._parts, self._data, self._at = iter(parts[1:]), parts[0], at

    def _next_part(self) -> None:
        self._data, self._at = next(self._parts, b""), 0
        if not self._data:
            raise ValueError("a text ends before its length")

    def take(self, count: int) -> bytes:
        out = b""
        while len(out) < count:
            if self._at == len(self._data):
                self._next_part()
            piece = self._data[self._at : self._at + count - len(out)]
            self._at += len(piece)
            out += piece
        return out

    def text(self, count_bytes: int = 2) -> str:
        left = int.from_bytes(self.take(count_bytes), "little")
        flags = self.take(1)[0]
        after = 4 * int.from_bytes(self.take(2), "little") if flags & 8 else 0  # runs of fonts
        after += int.from_bytes(self.take(4), "little") if flags & 4 else 0  # phonetic guides
        out = b""
        while left:
            if self._at == len(self._data):
                self._next_part()
                flags = self.take(1)[0]  # each record says anew how wide its characters are
            width = 1 + (flags & 1)
            piece = self.take(width * min(left, max(1, (len(self._data) - self._at) // width)))
            left -= len(piece) // width
            out += piece if width == 2 else piece.decode("latin-1").encode("utf-16-le")
        self.take(after)
        return out.decode("utf-16-le", errors="replace")


def _rk(value: int) -> float:
    """A number in the short form: 30 bits of an integer or of a double, perhaps times 100."""
    if value & 2:
        number = float((value - (1 << 32) if value >> 31 else value) >> 2)
    else:
        number = unpack_from("<d", bytes(4) + (value & 0xFFFFFFFC).to_bytes(4, "little"))[0]
    return number / 100 if value & 1 else number


def decode_xls(path: str, data: bytes) -> Iterator[tuple]:
    """One tuple per non-empty cell of the workbook's sheets. A formula gives its stored result."""
    stream = workbook_stream(data)
    sheets, styles, custom, strings, from_1904, last = [], [], {}, [], False, 0
    for kind, body in _records(stream, 0):
        if kind == SHEET:
            sheets.append((unpack_from("<I", body)[0], _Texts([body], 6).text(1)))
        elif kind == STYLE:
            styles.append(unpack_from("<H", body, 2)[0])
        elif kind == FORMAT:
            custom[unpack_from("<H", body)[0]] = _Texts([body], 2).text()
        elif kind == DATE_MODE:
            from_1904 = body[0] == 1
        elif kind == SHARED_STRINGS or (kind == CONTINUE and last == SHARED_STRINGS):
            strings.append(body)
        last = last if kind == CONTINUE else kind
    dates = [shows_date(f, custom) for f in styles]
    shared: list[str] = []
    if strings:
        texts = _Texts(strings, 8)
        shared = [texts.text() for _ in range(unpack_from("<I", strings[0], 4)[0])]

    for index, (start, sheet) in enumerate(sheets, start=1):
        waiting = None  # place of a formula whose text follows

        def cell(row: int, col: int, text: str, number: float | None = None, date: object = None) -> tuple:
            return path, sheet, index, row + 1, col + 1, text, number, date

        def value(row: int, col: int, style: int, number: float) -> tuple:
            return cell(row, col, *numeric_cell(number, dates[style], from_1904))

        for kind, body in _records(stream, start):
            out = None
            if kind in (SHARED_TEXT, LABEL, NUMBER, RK, BOOL_OR_ERROR, FORMULA):
                row, col, style = unpack_from("<HHH", body)
            if kind == SHARED_TEXT:
                out = cell(row, col, shared[unpack_from("<I", body, 6)[0]])
            elif kind == LABEL:
                out = cell(row, col, _Texts([body], 6).text())
            elif kind == NUMBER:
                out = value(row, col, style, unpack_from("<d", body, 6)[0])
            elif kind == RK:
                out = value(row, col, style, _rk(unpack_from("<I", body, 6)[0]))
            elif kind == MULTI_RK:
                row, first = unpack_from("<HH", body)
                for n in range((len(body) - 6) // 6):
                    style, number = unpack_from("<HI", body, 4 + 6 * n)
                    yield value(row, first + n, style, _rk(number))
            elif kind == BOOL_OR_ERROR:
                out = cell(row, col, _bool_or_error(body[7] == 1, body[6]))
            elif kind == FORMULA and body[12:14] != b"\xff\xff":
                out = value(row, col, style, unpack_from("<d", body, 6)[0])
            elif kind == FORMULA and body[6] == 0:
                waiting = row, col
            elif kind == FORMULA and body[6] in (1, 2):
                out = cell(row, col, _bool_or_error(body[6] == 2, body[8]))
            elif kind == FORMULA_TEXT and waiting:
                out, waiting = cell(*waiting, _Texts([body]).text()), None
            if out and out[5]:
                yield out


def _bool_or_error(is_error: bool, code: int) -> str:
    return ERRORS.get(code, "#N/A") if is_error else "TRUE" if code else "FALSE"


def is_legacy_workbook(content: str = "content") -> Column:
    """Whether the bytes begin as a compound file does; a stored error page, for example, doesn't."""
    return F.coalesce(F.substring(content, 1, 8) == F.lit(COMPOUND_FILE), F.lit(False))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Paths of the files that ``legacy_cells`` leaves out because they are no binary workbooks."""
    return files.where(~is_legacy_workbook()).select("path")


def legacy_cells(files: DataFrame) -> DataFrame:
    """The cell table of all binary workbooks among ``files`` (path, content).

    A damaged workbook stops the job with an error that names it."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                try:
                    yield from cell_batches(decode_xls(path.as_py(), content.as_py()))
                except (ValueError, IndexError, struct_error) as e:
                    raise ValueError(f"cannot read the workbook {path}: {e}") from e

    return files.where(is_legacy_workbook()).select("path", "content").mapInArrow(decode, CELL_SCHEMA)
