"""Binary workbooks on small files that the tests build (contents made up)."""

import datetime as dt
from struct import pack

import pytest

from carepanel.sources.legacy_workbooks import decode_xls, legacy_cells, unreadable_files
from carepanel.sources.workbooks import number_text, numeric_cell, shows_date

END, TABLE, FREE = 0xFFFFFFFE, 0xFFFFFFFD, 0xFFFFFFFF


def record(kind: int, body: bytes = b"") -> bytes:
    return pack("<HH", kind, len(body)) + body


def compound_file(stream: bytes) -> bytes:
    """A compound file of 512-byte sectors: table, directory, small-sector table, then the stream."""
    small = len(stream) < 4096
    sectors = -(-len(stream) // 512)
    chain = [TABLE, END, END, *range(4, 3 + sectors), END]
    small_chain = [*range(1, -(-len(stream) // 64)), END] if small else []

    def entry(name: str, kind: int, start: int, size: int) -> bytes:
        text = name.encode("utf-16-le")
        return text.ljust(64, b"\0") + pack("<HBB3I", len(text) + 2, kind, 1, FREE, FREE, FREE) + bytes(36) + pack("<IQ", start, size)

    header = bytes.fromhex("D0CF11E0A1B11AE1") + bytes(16) + pack("<5H", 62, 3, 0xFFFE, 9, 6) + bytes(10)
    header += pack("<8I", 1, 1, 0, 4096, 2, 1, END, 0) + pack("<109I", 0, *[FREE] * 108)
    directory = entry("Root Entry", 5, 3 if small else END, len(stream) if small else 0) + entry("Workbook", 2, 0 if small else 3, len(stream))
    tables = [b"".join(pack("<I", n) for n in t).ljust(512, b"\xff") for t in (chain, small_chain)]
    return header + tables[0] + directory.ljust(512, b"\0") + tables[1] + stream.ljust(sectors * 512, b"\0")


def workbook(sheet: bytes, filler: int = 0, from_1904: int = 0) -> bytes:
    """Styles: 0 plain, 1 a built-in date, 2 a time, 3 a date format of the workbook's own."""
    own = b"dd mmm yyyy"
    # The second text has eight characters in this record and three wide ones in the next.
    texts = record(0xFC, pack("<II", 3, 3) + pack("<HB", 7, 0) + b"Period:" + pack("<HB", 11, 0) + b"Beds at ")
    texts += record(0x3C, b"\x01" + "– x".encode("utf-16-le") + pack("<HBH", 2, 8, 1) + b"Q1" + bytes(4))
    before = record(0x809, bytes(16)) + record(0x22, pack("<H", from_1904)) + record(0x41E, pack("<HHB", 164, len(own), 0) + own)
    before += b"".join(record(0xE0, pack("<HH", 0, f) + bytes(16)) for f in (0, 14, 20, 164))
    after = texts + record(0x5C, bytes(filler)) + record(0x0A)
    start = len(before) + 4 + 8 + 4 + len(after)
    return compound_file(before + record(0x85, pack("<IHBB", start, 0, 4, 0) + b"Data") + after + record(0x809, bytes(16)) + sheet + record(0x0A))


SHEET = b"".join([
    *(record(0xFD, pack("<HHHI", 0, c, 0, c)) for c in range(3)),
    record(0x203, pack("<HHHd", 1, 0, 0, 0.25)), record(0x203, pack("<HHHd", 1, 1, 1, 44287)), record(0x203, pack("<HHHd", 1, 2, 2, 0.5)),
    record(0x27E, pack("<HHHI", 2, 0, 3, 44287 << 2 | 2)), record(0x27E, pack("<HHHi", 2, 1, 0, -5 << 2 | 3)),
    record(0xBD, pack("<HHHIHIH", 3, 4, 0, 7 << 2 | 2, 0, 0x3FF80000, 5)),
    record(0x06, pack("<HHHd", 4, 0, 0, 12.0) + bytes(8)), record(0x06, pack("<HHH", 4, 1, 0) + b"\0\0\0\0\0\0\xff\xff" + bytes(8)),
    record(0x207, pack("<HB", 3, 0) + b"sum"), record(0x06, pack("<HHH", 4, 2, 0) + b"\2\0\7\0\0\0\xff\xff" + bytes(8)),
    record(0x205, pack("<HHHBB", 5, 0, 0, 1, 0)), record(0x201, pack("<HHH", 5, 1, 0)),
])
DAY = dt.date(2021, 4, 1)
CELLS = [
    (1, 1, "Period:", None, None), (1, 2, "Beds at – x", None, None), (1, 3, "Q1", None, None),
    (2, 1, "0.25", 0.25, None), (2, 2, "2021-04-01", None, DAY), (2, 3, "0.5", 0.5, None),
    (3, 1, "2021-04-01", None, DAY), (3, 2, "-0.05", -0.05, None), (4, 5, "7", 7.0, None), (4, 6, "1.5", 1.5, None),
    (5, 1, "12", 12.0, None), (5, 2, "sum", None, None), (5, 3, "#DIV/0!", None, None), (6, 1, "TRUE", None, None),
]


@pytest.mark.parametrize("filler", [0, 6000], ids=["small stream", "full sectors"])
def test_every_kind_of_cell(filler):
    assert [c[3:] for c in decode_xls("a.xls", workbook(SHEET, filler))] == CELLS


def test_dates_counted_from_1904():
    dates = [c[7] for c in decode_xls("a.xls", workbook(SHEET, from_1904=1)) if c[7]]
    assert dates == [DAY + dt.timedelta(days=1462)] * 2


def test_other_files_are_listed_and_damaged_ones_stop_the_job(spark):
    good = workbook(SHEET)
    files = spark.createDataFrame([("a.xls", good), ("page.xls", b"<html>"), ("none.xls", None)], "path string, content binary")
    assert {tuple(r)[:3] for r in legacy_cells(files).collect()} == {("a.xls", "Data", 1)}
    assert {r.path for r in unreadable_files(files).collect()} == {"page.xls", "none.xls"}
    cut = spark.createDataFrame([("cut.xls", good[:600])], "path string, content binary")
    with pytest.raises(Exception, match="cannot read the workbook cut.xls"):
        legacy_cells(cut).collect()


def test_number_formats_and_texts():
    own = {164: "hh:mm", 165: "yyyy-mm-dd hh:mm", 166: '0.0" days"', 167: "mmm", 168: "[Red]0"}
    assert [shows_date(f, own) for f in (14, 20, 46, *own)] == [True, False, False, False, True, False, True, False]
    assert [number_text(v) for v in (183.0, 1234567.0, 0.8305975049244911, 12.3456789, -0.0000001)] == ["183", "1234567", "0.830598", "12.345679", "0"]
    assert numeric_cell(1e12, True, False) == ("1000000000000", 1e12, None)
