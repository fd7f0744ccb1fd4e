"""Excel workbooks (.xlsx): the first sheet of each file as header and rows.

Spark has no Excel source, so workbooks are read as binary files and decoded
on executors, one workbook per record, with the standard library's zip and
XML readers: shared strings, inline strings, sparse cells (missing columns
become empty strings) and date-formatted serial numbers are handled. A
workbook cannot be split, so parallelism is one task slot per file.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)

WORKBOOK_ROWS = StructType(
    [
        StructField("source", StringType()),
        StructField("sheet", StringType()),
        StructField("record_no", LongType()),
        StructField("header", ArrayType(StringType())),
        StructField("cells", ArrayType(StringType())),
    ]
)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in archive.namelist():
        return set()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dy]", code))
    dates = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fmt_id = int(xf.get("numFmtId", "0"))
        if fmt_id in _DATE_FORMAT_IDS or custom.get(fmt_id, False):
            dates.add(i)
    return dates


def _first_sheet(archive: zipfile.ZipFile) -> tuple[str, str]:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("rel:Relationship", _NS) if r.get("Id") == rel_id)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return sheet.get("name"), path


def _serial_to_text(value: str) -> str:
    moment = _EXCEL_EPOCH + dt.timedelta(days=float(value))
    if moment.time() == dt.time(0, 0):
        return moment.date().isoformat()
    return moment.isoformat(sep=" ", timespec="seconds")


def decode_workbook(data: bytes) -> tuple[str, list[list[str]]]:
    """Sheet name and rows (lists of cell texts) of a workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iterfind("m:si", _NS)]
        date_styles = _date_styles(archive)
        name, path = _first_sheet(archive)
        sheet = ElementTree.fromstring(archive.read(path))
    rows = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str] = {}
        for position, cell in enumerate(row.iterfind("m:c", _NS)):
            ref = cell.get("r")
            index = _column_index(ref) if ref else position
            kind = cell.get("t", "n")
            value = cell.find("m:v", _NS)
            raw = value.text if value is not None and value.text is not None else ""
            if kind == "s":
                text = shared[int(raw)] if raw else ""
            elif kind == "inlineStr":
                inline = cell.find("m:is", _NS)
                text = _text(inline) if inline is not None else ""
            elif kind == "b":
                text = "TRUE" if raw == "1" else "FALSE"
            elif kind == "n" and raw and int(cell.get("s", "0")) in date_styles:
                text = _serial_to_text(raw)
            else:
                text = raw
            cells[index] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, "") for i in range(width)])
    while rows and not any(c.strip() for c in rows[-1]):
        rows.pop()
    return name, rows


def _records(source: str, data: bytes | None) -> list[tuple]:
    if data is None:
        return []
    try:
        sheet, rows = decode_workbook(data)
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, StopIteration, ValueError):
        return []
    rows = [r for r in rows if any(c.strip() for c in r)]
    if not rows:
        return []
    header = rows[0]
    return [(source, sheet, i, header, cells) for i, cells in enumerate(rows[1:], start=1)]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for source, data in zip(batch["source"], batch["data"]):
            out.extend(_records(source, data))
        yield pd.DataFrame(out, columns=WORKBOOK_ROWS.fieldNames())


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Rows of the first sheet of each workbook in ``(source, data)`` rows."""
    return workbooks.select("source", "data").mapInPandas(_decode_batches, WORKBOOK_ROWS)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Every ``.xlsx`` file under ``path`` decoded to its first sheet's rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option(
        "recursiveFileLookup", "true"
    ).load(path)
    return decode_workbooks(files.select(F.col("path").alias("source"), F.col("content").alias("data")))


def exported_workbooks(files: DataFrame) -> DataFrame:
    """Workbook rows of uploaded exports whose content holds the workbook bytes
    as base64 text (uploads of .xlsx files); other rows give nothing."""
    ext = F.lower(F.substring_index("file_name", ".", -1))
    workbooks = files.where((ext == "xlsx") & F.col("content").isNotNull()).select(
        F.col("file_name").alias("source"), F.unbase64(F.regexp_replace("content", r"\s", "")).alias("data")
    )
    return decode_workbooks(workbooks)


def encode_for_upload(data: bytes) -> str:
    """Base64 text of workbook bytes, as stored in an export's content."""
    return base64.b64encode(data).decode("ascii")
