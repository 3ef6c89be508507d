"""The workbook decoder on a hand-built .xlsx: shared and inline strings, numbers, booleans, gaps and dates."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from shelfwise.sources.workbooks import decode_workbook, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build(path: str) -> None:
    # Made-up workbook for the test: one sales sheet and one sheet whose name needs sanitising.
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            '<sheet name="Sales" sheetId="1" r:id="rId1"/><sheet name="Notes été" sheetId="2" r:id="rId2"/>'
            "</sheets></workbook>",
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>",
        )
        zf.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}"><si><t>activity_day</t></si><si><t>product_id</t></si>'
            "<si><r><t>ordered</t></r><r><t>_units</t></r></si><si><t>n/a</t></si></sst>",
        )
        zf.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
            '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        )
        zf.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
            '<row r="2"><c r="A2" s="1"><v>44972</v></c><c r="B2"><v>500000</v></c><c r="C2"><v>185.0</v></c></row>'
            '<row r="3"><c r="A3" t="inlineStr"><is><t>2023-02-16</t></is></c><c r="C3" t="s"><v>3</v></c></row>'
            '<row r="4"><c r="A4" s="2"><v>44972.5</v></c><c r="B4" t="b"><v>1</v></c></row>'
            "</sheetData></worksheet>",
        )
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"/></sheetData></worksheet>')


def test_decode_workbook_cells(scratch_dir):
    path = os.path.join(scratch_dir, "book.xlsx")
    build(path)
    rows = list(decode_workbook(open(path, "rb").read()))
    assert rows == [
        ("Sales", 0, ["activity_day", "product_id", "ordered_units"]),
        ("Sales", 1, ["2023-02-15", "500000", "185.0"]),
        ("Sales", 2, ["2023-02-16", "", "n/a"]),
        ("Sales", 3, ["2023-02-15 12:00:00", "TRUE"]),
        ("Notes été", 0, []),
    ]
    assert dt.date(1899, 12, 30) + dt.timedelta(days=44972) == dt.date(2023, 2, 15)


def test_read_workbooks_keeps_relative_paths(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "inbox", "week07"))
    build(os.path.join(scratch_dir, "inbox", "week07", "export.xlsx"))
    rows = read_workbooks(spark, os.path.join(scratch_dir, "inbox")).collect()
    assert {r.workbook for r in rows} == {"week07/export.xlsx"}
    assert len(rows) == 5 and rows[0].cells == ["activity_day", "product_id", "ordered_units"]


def test_dates_from_1904_and_phonetic_guides(scratch_dir):
    path, other = (os.path.join(scratch_dir, n) for n in ("book.xlsx", "other.xlsx"))
    build(path)
    with zipfile.ZipFile(path) as old, zipfile.ZipFile(other, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            text = text.replace("<sheets>", '<workbookPr date1904="1"/><sheets>')
            text = text.replace("<si><t>n/a</t></si>", '<si><t>東京</t><rPh sb="0" eb="2"><t>トウキョウ</t></rPh></si>')
            new.writestr(name, text)
    rows = {row_no: cells for sheet, row_no, cells in decode_workbook(open(other, "rb").read()) if sheet == "Sales"}
    assert rows[1][0] == "2027-02-16" and rows[3][0] == "2027-02-16 12:00:00"
    assert rows[0][2] == "ordered_units" and rows[2][2] == "東京"
