"""Export files: classification, header cells and records against a plain
Python reading of the same texts, on the real export table and on small
hand-made files with awkward layouts."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import duckdb
import pytest
from conftest import HEADER_NAMES, data_dir

from bazaar.operators import conform, merge, metrics
from bazaar.operators.filters import Bundle, filter_bundle
from bazaar.operators.vocabulary import CANONICAL_NAMES, with_headers
from bazaar.schema import EXPORT_FILES
from bazaar.sources import exports, tables

UPLOADED = dt.datetime(2024, 4, 1, 9, 0, 0)

# Small made-up export files covering the layouts the loader must survive.
ODD_FILES = [
    (1, "bom_crlf.csv", "\ufefforder_id,date,total\r\n1,2023-09-23,200\r\n\r\n2,2023-09-24,50\r\n"),
    (2, "quoted.csv", 'item,note,sales\n"A, large",plain,10\n"B ""best""","two\nlines",20\n'),
    (3, "semi.txt", "تاریخ;نام کالا;تعداد;فی\n1402/07/01;کرم;2;100\n۱۴۰۲/۰۷/۰۲;ژل;1;50\n"),
    (4, "tabs.TXT", "date\titem\tsales\n2023-09-23\tA\t10\n"),
    (5, "header_only.csv", "date,item,sales\n   \n"),
    (6, "empty.csv", "  \n\n"),
    (7, "report.pdf", None),
    (8, "book.xlsx", None),
    (9, "notes.doc", "date,item\n1,2\n"),
    (10, "no_match.csv", "col_a,col_b\n1,2\n"),
]


@pytest.fixture(scope="module")
def odd_files(spark):
    rows = [(fid, name, UPLOADED, content) for fid, name, content in ODD_FILES]
    return spark.createDataFrame(rows, EXPORT_FILES)


def _lines(text: str) -> list[str]:
    text = text[1:] if text.startswith("\ufeff") else text
    return [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]


def _delimiter(header: str) -> str:
    counts = {d: header.count(d) for d in (",", ";", "\t")}
    best = max(counts.values())
    return next(d for d in (",", ";", "\t") if counts[d] == best)


def brute_scan(file_id, name, content):
    ext = name.rsplit(".", 1)[-1].lower()
    if ext not in ("csv", "txt", "xlsx", "xls"):
        return (file_id, name, ext, "unsupported", None, None, 0)
    if content is None:
        return (file_id, name, ext, "unreadable", None, None, 0)
    nonblank = [line for line in _lines(content) if line.strip()]
    if not nonblank:
        return (file_id, name, ext, "empty", None, None, 0)
    header = nonblank[0]
    delim = _delimiter(header)
    fields = len(next(csv.reader([header], delimiter=delim)))
    status = "ok" if len(nonblank) > 1 else "header_only"
    return (file_id, name, ext, status, delim, fields, len(nonblank) - 1)


def _export_rows(folder: str):
    con = duckdb.connect()
    return con.execute(
        f"SELECT file_id, file_name, content FROM read_parquet('{folder}/export_files.parquet')"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_brute_force(spark, folder):
    path = data_dir(folder)
    expected = sorted(brute_scan(*row) for row in _export_rows(path))
    got = sorted(tuple(r) for r in exports.scan_export_files(tables.read_table(spark, path, "export_files")).collect())
    assert got == expected


def test_scan_odd_layouts(spark, odd_files):
    got = {r["file_id"]: r for r in exports.scan_export_files(odd_files).collect()}
    assert got[1]["status"] == "ok" and got[1]["data_lines"] == 2 and got[1]["header_fields"] == 3
    assert got[3]["delimiter"] == ";"
    assert got[4]["extension"] == "txt" and got[4]["delimiter"] == "\t"
    assert got[5]["status"] == "header_only" and got[5]["data_lines"] == 0
    assert got[6]["status"] == "empty"
    assert got[7]["status"] == "unsupported"
    assert got[8]["status"] == "unreadable"
    assert got[9]["status"] == "unsupported"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_python_csv(spark, folder):
    path = data_dir(folder)
    files = tables.read_table(spark, path, "export_files")
    got = {}
    for r in exports.read_export_rows(files).collect():
        got.setdefault(r["file_id"], []).append((r["record_no"], list(r["header"]), list(r["cells"])))
    for file_id, name, content in _export_rows(path):
        ext = name.rsplit(".", 1)[-1].lower()
        if content is None or ext not in ("csv", "txt"):
            assert file_id not in got
            continue
        lines = [line for line in _lines(content) if line.strip()]
        if not lines:
            assert file_id not in got
            continue
        delim = _delimiter(lines[0])
        text = content[1:] if content.startswith("\ufeff") else content
        records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delim)]
        records = [r for r in records if any(c.strip() for c in r) or len(r) > 1]
        header, data = records[0], records[1:]
        mine = sorted(got.get(file_id, []))
        assert [m[2] for m in mine] == data, name
        assert all(m[1] == header for m in mine)
        assert [m[0] for m in mine] == list(range(1, len(data) + 1))


def test_records_of_odd_layouts(spark, odd_files):
    rows = {(r["file_id"], r["record_no"]): list(r["cells"]) for r in exports.read_export_rows(odd_files).collect()}
    assert rows[(1, 1)] == ["1", "2023-09-23", "200"]
    assert rows[(1, 2)] == ["2", "2023-09-24", "50"]
    assert rows[(2, 1)] == ["A, large", "plain", "10"]
    assert rows[(2, 2)] == ['B "best"', "two\nlines", "20"]
    assert rows[(3, 2)] == ["۱۴۰۲/۰۷/۰۲", "ژل", "1", "50"]
    assert not any(k[0] in (5, 6, 7, 8, 9) for k in rows)


def test_trim_headers(spark, odd_files):
    got = {(r["file_id"], r["position"]): (r["raw_name"], r["name"]) for r in exports.trim_headers(odd_files).collect()}
    assert got[(1, 1)] == ("order_id", "order_id")
    assert got[(1, 3)] == ("total\r", "total")
    assert got[(3, 2)] == ("نام کالا", "نام کالا")
    assert (5, 1) in got and (6, 1) not in got and (9, 1) not in got


def test_header_matching_rules():
    invoice = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    names = conform.field_names(HEADER_NAMES)
    strict = dict(zip(names, conform.match_headers(invoice, HEADER_NAMES)))
    assert strict["unit_price"][0] == 5 and strict["total_price"][0] is None
    loose = dict(zip(names, conform.match_headers(invoice, HEADER_NAMES, "loose")))
    assert loose["total_price"][0] == 5 and loose["unit_price"][0] is None
    minimal = dict(zip(names, conform.match_headers(["date", "item", "sales", "Country"], HEADER_NAMES)))
    assert minimal["quantity"][0] is None
    loose_minimal = conform.match_headers(["date", "item", "sales", "Country"], HEADER_NAMES, "loose")
    assert dict(zip(names, loose_minimal))["quantity"][0] == 3
    # The later of two fields keeps a header that both claim.
    unit_price_last = sorted(HEADER_NAMES, key=lambda entry: entry[0] == "unit_price")
    m = dict(zip(conform.field_names(unit_price_last), conform.match_headers(["date", "product", "price"], unit_price_last)))
    assert (m["order_date"][0], m["product_name"][0], m["unit_price"][0]) == (0, 1, 2)


def test_ingest_derives_and_parses(spark, odd_files):
    rows = {(r["file_id"], r["record_no"]): r for r in conform.ingest_export_files(odd_files, HEADER_NAMES).collect()}
    first = rows[(1, 1)]
    assert first["order_date"] == dt.date(2023, 9, 23) and first["total_price"] == 200 and first["quantity"] == 1
    persian = rows[(3, 2)]
    assert persian["order_date"] == dt.date(2023, 9, 24)
    assert persian["total_price"] == 50 and persian["unit_cost"] == pytest.approx(30.0)
    assert (10, 1) not in rows


def test_merge_drops_repeats_within_a_source(spark):
    # Made-up sources: 'a' repeats one row, 'b' has the same row and a region column.
    files = spark.createDataFrame(
        [
            (1, "a.csv", UPLOADED, "order_date,product_name,total_price\n2023-09-23,A,200\n2023-09-23,A,200\n"),
            (2, "b.csv", UPLOADED, "order_date,product_name,total_price,region\n2023-09-23,A,200,Tehran\n"),
        ],
        EXPORT_FILES,
    )
    merged = merge.merge_exports(files).collect()
    assert len(merged) == 2
    assert {r["source_file"]: r["region"] for r in merged} == {"a.csv": None, "b.csv": "Tehran"}
    common = merge.merge_common_columns(files)
    assert "region" not in common.columns and common.count() == 2
    coverage = {(r["field"], r["source_file"]): r["coverage"] for r in merge.column_coverage(files).collect()}
    assert coverage[("region", "a.csv")] == "partial"
    assert ("order_date", "a.csv") not in coverage
    appended = merge.append_uploaded_orders(files)
    assert appended.count() == 3
    report = {r["source_file"]: (r["rows_in"], r["rows_out"], r["removed"]) for r in merge.merge_report(files).collect()}
    assert report == {"a.csv": (2, 1, 1), "b.csv": (1, 1, 0)}


def test_exports_read_from_a_folder(spark):
    from bazaar.sources import files as file_source

    folder = tempfile.mkdtemp(prefix="exports-")
    for _, name, content in ODD_FILES:
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write((content or "").encode("utf-8") if content is not None else b"%PDF-1.4 made-up bytes")
    rows = file_source.read_export_folder(spark, folder)
    scan = {r["file_name"]: r["status"] for r in exports.scan_export_files(rows).collect()}
    assert scan["semi.txt"] == "ok" and scan["report.pdf"] == "unsupported" and scan["empty.csv"] == "empty"
    assert scan["book.xlsx"] == "unreadable"
    ingested = conform.ingest_export_files(rows, HEADER_NAMES)
    assert ingested.where("source_file = 'semi.txt'").count() == 2


def test_more_header_layouts():
    names = conform.field_names(HEADER_NAMES)

    def strict(headers):
        return {f: (None if p is None else headers[p]) for f, (p, _) in zip(names, conform.match_headers(headers, HEADER_NAMES))}

    persian = strict(["تاریخ", "نام کالا", "تعداد", "فی", "موبایل", "شماره فاکتور"])
    assert persian["order_date"] == "تاریخ" and persian["product_name"] == "نام کالا"
    assert persian["quantity"] == "تعداد" and persian["unit_price"] == "فی"
    assert persian["customer_phone"] == "موبایل" and persian["order_id"] == "شماره فاکتور"
    assert persian["total_price"] is None and persian["unit_cost"] is None
    orders = strict([
        "order_id", "order_datetime", "order_date", "order_hour", "customer_phone", "product_name", "category",
        "quantity", "unit_price", "unit_cost", "total_price", "discount_pct", "device", "utm_campaign", "order_status",
    ])
    kept = {f: h for f, h in orders.items() if h is not None}
    assert len(kept) == 12 and orders["order_date"] == "order_date" and orders["campaign"] == "utm_campaign"
    assert "order_hour" not in kept.values() and "device" not in kept.values()
    short = strict(["order_date", "product", "total"])
    assert short["order_date"] == "order_date" and short["order_id"] is None and short["total_price"] == "total"
    loose = dict(zip(names, conform.match_headers(["order_date", "product", "total"], HEADER_NAMES, "loose")))
    assert loose["order_id"][0] == 0 and loose["order_date"][0] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trim_headers_match_python_csv(spark, folder):
    path = data_dir(folder)
    expected = []
    for file_id, name, content in _export_rows(path):
        ext = name.rsplit(".", 1)[-1].lower()
        if content is None or ext not in ("csv", "txt"):
            continue
        lines = [line for line in _lines(content) if line.strip()]
        if not lines:
            continue
        cells = next(csv.reader([lines[0]], delimiter=_delimiter(lines[0])))
        expected.extend((file_id, i + 1, cell.strip(" \t\r")) for i, cell in enumerate(cells))
    got = exports.trim_headers(tables.read_table(spark, path, "export_files"))
    assert sorted(tuple(r) for r in got.select("file_id", "position", "name").collect()) == sorted(expected)


def test_uploaded_orders_keep_their_source_and_take_picked_headers(spark):
    # Made-up export whose revenue stands under a name that no list holds.
    text = "order_id,date,platform,campaign,Takings,total\n1,2023-09-23, google,Autumn,500,7\n2,2023-09-24,email,Autumn,90,8\n"
    files = spark.createDataFrame([(1, "a.csv", UPLOADED, text)], EXPORT_FILES)
    names = with_headers(HEADER_NAMES, {"total_price": "Takings"})
    lines = conform.ingest_export_files(files, names)
    assert [(r.utm_source, r.total_price) for r in lines.orderBy("order_id").collect()] == [("google", 500), ("email", 90)]
    kept = filter_bundle(Bundle(lines, None, None), utm_sources=["google"]).order_lines
    assert [r.order_id for r in kept.collect()] == ["1"]
    with pytest.raises(ValueError, match="takings"):
        with_headers(HEADER_NAMES, {"takings": "Takings"})


def test_merged_exports_are_typed_like_order_lines(spark, odd_files):
    merged = merge.merge_exports(odd_files, HEADER_NAMES)
    assert dict(merged.dtypes)["order_date"] == "date" and dict(merged.dtypes)["total_price"] == "bigint"
    days = [r.order_date for r in merged.collect()]
    dated = [d for d in days if d]
    assert dated == sorted(dated) and len(dated) == 5 and not any(days[len(dated) :])
    assert metrics.kpi_summary(merged.drop("order_status")).first().total_revenue is not None


def test_header_names_are_read_from_the_shops_table(spark):
    names = tables.header_names(spark, data_dir("sf0.001"))
    assert len(names) == 14 and names[0][0] == "order_date" and "invoicedate" in names[0][1]
    assert tables.header_names(spark, tempfile.mkdtemp(prefix="no-tables-")) == CANONICAL_NAMES
