"""Excel workbooks decoded on executors, from a folder and from uploads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from bazaar.schema import EXPORT_FILES
from bazaar.sources import workbooks

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(path: str) -> None:
    """A made-up two-sheet workbook: shared and inline strings, a sparse row
    and a date-formatted serial number on the first sheet."""
    files = {
        "[Content_Types].xml": "<Types xmlns='http://schemas.openxmlformats.org/package/2006/content-types'/>",
        "xl/workbook.xml": (
            f"<workbook xmlns='{_MAIN}' xmlns:r='{_REL}'><sheets>"
            "<sheet name='Sales' sheetId='1' r:id='rId1'/><sheet name='Other' sheetId='2' r:id='rId2'/>"
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            "<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'>"
            "<Relationship Id='rId1' Target='worksheets/sheet1.xml'/>"
            "<Relationship Id='rId2' Target='worksheets/sheet2.xml'/></Relationships>"
        ),
        "xl/sharedStrings.xml": (
            f"<sst xmlns='{_MAIN}'><si><t>date</t></si><si><t>item</t></si><si><t>sales</t></si>"
            "<si><r><t>کرم </t></r><r><t>آبرسان</t></r></si></sst>"
        ),
        "xl/styles.xml": (
            f"<styleSheet xmlns='{_MAIN}'><cellXfs count='2'><xf numFmtId='0'/><xf numFmtId='14'/></cellXfs></styleSheet>"
        ),
        "xl/worksheets/sheet1.xml": (
            f"<worksheet xmlns='{_MAIN}'><sheetData>"
            "<row r='1'><c r='A1' t='s'><v>0</v></c><c r='B1' t='s'><v>1</v></c><c r='C1' t='s'><v>2</v></c></row>"
            "<row r='2'><c r='A2' s='1'><v>45192</v></c><c r='B2' t='s'><v>3</v></c><c r='C2'><v>200</v></c></row>"
            "<row r='3'><c r='B3' t='inlineStr'><is><t>ژل</t></is></c><c r='C3'><v>50.5</v></c></row>"
            "</sheetData></worksheet>"
        ),
        "xl/worksheets/sheet2.xml": f"<worksheet xmlns='{_MAIN}'><sheetData/></worksheet>",
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in files.items():
            archive.writestr(name, text)


def test_first_sheet_rows(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    make_workbook(os.path.join(folder, "sales.xlsx"))
    rows = workbooks.read_workbooks(spark, folder).orderBy("record_no").collect()
    assert [r["sheet"] for r in rows] == ["Sales", "Sales"]
    assert rows[0]["header"] == ["date", "item", "sales"]
    assert rows[0]["cells"] == [dt.date(2023, 9, 23).isoformat(), "کرم آبرسان", "200"]
    assert rows[1]["cells"] == ["", "ژل", "50.5"]


def test_uploaded_workbook_and_broken_bytes(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    path = os.path.join(folder, "sales.xlsx")
    make_workbook(path)
    with open(path, "rb") as handle:
        text = workbooks.encode_for_upload(handle.read())
    uploaded = dt.datetime(2024, 4, 1)
    # Made-up uploads: a real workbook, deliberately corrupt bytes ("not a zip"), and no bytes.
    files = spark.createDataFrame(
        [(1, "sales.xlsx", uploaded, text), (2, "broken.xlsx", uploaded, "bm90IGEgemlw"), (3, "x.xlsx", uploaded, None)],
        EXPORT_FILES,
    )
    rows = workbooks.exported_workbooks(files).collect()
    assert len(rows) == 2 and {r["source"] for r in rows} == {"sales.xlsx"}
