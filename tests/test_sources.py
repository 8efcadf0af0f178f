"""File readers on small files written by the tests (contents made up)."""

import csv
import io
import os
import zipfile

import pytest
from carepanel.sources.csv_files import read_sickness_csv
from carepanel.sources.workbooks import read_workbook_cells


def test_csv_layouts_align_by_meaning(spark, tmp_path):
    with open(tmp_path / "hist.csv", "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["Date", "Org Code", "Org Name", "Org Type", "FTE Days Sick", "FTE Days Available", "SA Rate (%)"])
        w.writerow(["2009-APR", " r1 ", "TRUST, ONE", "Acute", "", "10.5", "1.5"])
    with open(tmp_path / "month.csv", "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["ORG_CODE", "DATE", "ORG_NAME", "ORG_TYPE", "FTE_DAYS_AVAILABLE", "FTE_DAYS_LOST",
                    "SICKNESS_ABSENCE_RATE_PERCENT"])
        w.writerow(["R2", "30/04/2022", "Trust two", "Acute", "20", "2", "10"])
    with open(tmp_path / "other.csv", "w", newline="") as fh:
        fh.write("a,b\n1,2\n")
    rows, unmatched = read_sickness_csv(spark, str(tmp_path))
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("hist.csv", "2009-APR", " r1 ", "TRUST, ONE", "Acute", None, 10.5, 1.5),
                   ("month.csv", "30/04/2022", "R2", "Trust two", "Acute", 2.0, 20.0, 10.0)]
    assert [os.path.basename(r.file_path) for r in unmatched.collect()] == ["other.csv"]


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def tiny_xlsx() -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="Front" sheetId="1" '
                           f'r:id="rId1"/><sheet name="Data" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      f'relationships"><Relationship Id="rId1" Type="{REL}/worksheet" '
                                      f'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Type="{REL}/worksheet"'
                                      ' Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'
                         '</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>Period:</t></si><si><r><t>Q1 </t></r><r><t>2021</t>'
                                '</r></si></sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="2"><c r="B2" t="s"><v>0</v></c>'
                                    '<c r="C2" t="s"><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is>'
                                    '<t>Org &amp; code</t></is></c><c r="AB1"><v>183</v></c><c r="AC1"><v>0.1</v></c>'
                                    '<c r="AD1" s="1"><v>44287</v></c><c r="AE1"/></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in parts.items():
            zf.writestr(k, v)
    return buf.getvalue()


def test_xlsx_cells_bare_and_zipped(spark, tmp_path):
    data = tiny_xlsx()
    (tmp_path / "book.xlsx").write_bytes(data)
    with zipfile.ZipFile(tmp_path / "pack.zip", "w") as zf:
        zf.writestr("inner.xlsx", data)
    got = sorted(tuple(r) for r in read_workbook_cells(spark, str(tmp_path), relative_to=str(tmp_path)).collect())
    import datetime as dt
    expected = []
    for p in ("book.xlsx", "pack.zip/inner.xlsx"):
        expected += [(p, "Front", 1, 2, 2, "Period:", None, None), (p, "Front", 1, 2, 3, "Q1 2021", None, None),
                     (p, "Data", 2, 1, 1, "Org & code", None, None), (p, "Data", 2, 1, 28, "183", 183.0, None),
                     (p, "Data", 2, 1, 29, "0.1", 0.1, None),
                     (p, "Data", 2, 1, 30, "2021-04-01", None, dt.date(2021, 4, 1))]
    assert got == sorted(expected)


PAGE = ('<html><body><a href="/files/Jan-2023.xlsx?x=1">Jan <b>data</b> &amp; more</a>'
        '<a name="top">no href</a><A HREF=\'https://other.example/x.CSV\'>Other</A>'
        '<a href="page2">Next\n  page</a><table><thead><tr><th>CCG</th></tr></thead><tbody>'
        '<tr><td>Z1</td><td>NHS <i>One</i></td><td>QZ1</td><td>Care One</td></tr><tr><td>bad</td></tr>'
        '</tbody></table></body></html>')


def test_incremental_ingest_loads_each_archive_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    with zipfile.ZipFile(landing / "a.zip", "w") as zf:
        zf.writestr("Apr_22.csv", "STP_CODE,APPT_STATUS,COUNT_OF_APPOINTMENTS\nQZ01,Attended,5\nQZ02,DNA,1\n")
    manifest, table = str(tmp_path / "manifest"), str(tmp_path / "table")
    assert opened(spark, landing, manifest, table) == ["a.zip"]
    assert opened(spark, landing, manifest, table) == []
    with zipfile.ZipFile(landing / "b.zip", "w") as zf:
        zf.writestr("May_22.csv", "STP_CODE,APPT_STATUS,COUNT_OF_APPOINTMENTS\nQZ01,Attended,7\n")
    os.utime(landing / "b.zip", (0, 0))  # copied with its old time
    assert opened(spark, landing, manifest, table) == ["b.zip"]
    got = sorted((r.member, r.stp_code, r.count_of_appointments) for r in spark.read.parquet(table).collect())
    assert got == [("Apr_22.csv", "QZ01", 5), ("Apr_22.csv", "QZ02", 1), ("May_22.csv", "QZ01", 7)]


def opened(spark, landing, manifest, table):
    from carepanel.sources.ingest import ingest_new_archives
    return sorted(r.archive for r in ingest_new_archives(spark, str(landing), manifest, table).collect())


def test_ingest_skips_months_that_an_earlier_archive_brought(spark, tmp_path):
    from carepanel.sources.ingest import loaded_rows
    landing, manifest, table = tmp_path / "landing", str(tmp_path / "manifest"), str(tmp_path / "table")
    landing.mkdir()

    def arrive(name, members):
        with zipfile.ZipFile(landing / name, "w") as zf:
            for member, count in members.items():
                zf.writestr(member, f"STP_CODE,COUNT_OF_APPOINTMENTS\nQZ01,{count}\nQZ01,{count}\n")

    arrive("a.zip", {"Apr_22.csv": 1, "notes.csv": 9})
    arrive("b.zip", {"x/Apr_22.csv": 2, "x/May_22.csv": 3})
    assert opened(spark, landing, manifest, table) == ["a.zip", "b.zip"]
    arrive("c.zip", {"May_22.csv": 4, "Jun_22.csv": 5})
    arrive("d.zip", {"readme.txt": 6})
    assert opened(spark, landing, manifest, table) == ["c.zip", "d.zip"]
    assert opened(spark, landing, manifest, table) == []
    got = sorted((r.archive, r.member, r.count_of_appointments) for r in loaded_rows(spark, table).collect())
    assert got == [("a.zip", "Apr_22.csv", 1)] * 2 + [("b.zip", "x/May_22.csv", 3)] * 2 + [("c.zip", "Jun_22.csv", 5)] * 2


def test_ingest_replays_a_run_that_stopped_before_it_was_recorded(spark, tmp_path):
    from carepanel.sources.ingest import loaded_rows
    landing, manifest, table = tmp_path / "landing", str(tmp_path / "manifest"), str(tmp_path / "table")
    landing.mkdir()
    for name, count in (("a.zip", 1), ("b.zip", 2)):
        with zipfile.ZipFile(landing / name, "w") as zf:
            zf.writestr("Apr_22.csv" if count == 1 else "May_22.csv", f"STP_CODE,COUNT_OF_APPOINTMENTS\nQZ01,{count}\n")
        assert opened(spark, landing, manifest, table) == [name]
    before = sorted(map(tuple, loaded_rows(spark, table).collect()))
    for commit in (tmp_path / "manifest" / "taken" / "commits").glob("*1*"):
        commit.unlink()  # as if the second run had stopped after writing its rows
    assert opened(spark, landing, manifest, table) == ["b.zip"]
    assert sorted(map(tuple, loaded_rows(spark, table).collect())) == before


def test_area_lookups_of_differing_headers(spark, tmp_path):
    from carepanel.plans.area_changes import IncompleteLookup, people_by_change, read_area_lookups
    (tmp_path / "a STP 2017.csv").write_text("\ufeffLSOA11CD,FID,STP17CD\nE1,,S1\nE2,,S1\nE2,,S1\nW1,,S9\n")
    (tmp_path / "b 2018.csv").write_text('STP18CD,LSOA11CD,UTLA18CD\nS1,E1,"U, 1"\nS2,E2,\nS2,E3,U2\n')
    persons = spark.createDataFrame([("E1", 10.0), ("E2", 5.5)], "lsoa11cd string, population double")
    found = people_by_change(read_area_lookups(spark, str(tmp_path)), persons)
    assert {tuple(r) for r in found.collect()} == {
        ("STP", 2017, "S1", "S1", 2, 15.5), ("STP", 2018, "S1", "S1", 1, 10.0), ("STP", 2018, "S1", "S2", 1, 5.5), ("STP", 2018, None, "S2", 1, 0.0),
        ("UTLA", 2018, "U, 1", "U, 1", 1, 10.0), ("UTLA", 2018, "U2", "U2", 1, 0.0)}
    (tmp_path / "c 2019.csv").write_text("LSOA11CD,STP19CD\nE1,\n")
    with pytest.raises(IncompleteLookup, match="c 2019.csv"):
        read_area_lookups(spark, str(tmp_path))


def test_byte_order_marks_in_headers(spark):
    from carepanel.operators.columns import clean_headers
    names = ["\ufeffa", "\u00ef\u00bb\u00bfb", "\u00ef..c", "X...d", "Xe", "f"]
    assert clean_headers(spark.createDataFrame([tuple(names)], names)).columns == ["a", "b", "c", "d", "Xe", "f"]
