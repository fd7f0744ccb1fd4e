"""Figures from uploaded exports with different headers, against results worked out
by hand. All exports are made up for the test."""

from __future__ import annotations

import datetime as dt

from bazaar.operators import uploads

VOCABULARY = [
    ("order_date", 1, ["date", "تاریخ"]), ("quantity", 2, ["qty", "sales"]), ("unit_price", 3, ["price"]),
    ("total_price", 4, ["total", "sales"]), ("unit_cost", 5, ["cost"]), ("order_id", 6, ["invoice", None, " "]),
    ("order_status", 7, ["status"]), ("discount_pct", 8, ["discount"]), ("customer_phone", 9, ["Buyer"]),
]
EXPORTS = [
    (1, "a.csv", "Date,Sales,Unit_Cost\n2024-03-01,100,60\n2024-03-01,100,60\n3/2/2024 9:05,50,NA\n"),
    (2, "b.txt", "invoice;تاریخ;price;qty;status;discount;buyer\nA;1402/12/11;۱۰;2;تکمیل شده;10;x\nA;1402/12/11;5;1;completed;0.2;x\n"
                 "B;soon;7;1;لغو شده;;y\n"),
    (3, "c.csv", "Whatever\nx\n"),
    (4, "d.xlsx", None),
]


def _tables(spark):
    files = spark.createDataFrame(EXPORTS, "file_id long, file_name string, content string").selectExpr(
        "file_id", "file_name", "timestamp_ntz'2024-04-01' AS uploaded_at", "content")
    return files, spark.createDataFrame(VOCABULARY, "field string, position int, aliases array<string>")


def test_conflicting_headers(spark):
    found = uploads.export_mapping_conflicts(*_tables(spark)).orderBy("file_id", "position").collect()
    assert list(map(tuple, found)) == [
        (1, 2, "Sales", ["quantity", "total_price"], "exact"), (1, 3, "Unit_Cost", ["unit_cost"], "word"),
    ]


def test_cards_of_each_export(spark):
    found = uploads.upload_kpi_cards(*_tables(spark)).orderBy("file_id").collect()
    assert [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in found] == [
        (1, 3, 250.0, 80.0, 3, 3, 83.333333, 32.0, 0.0, None),
        (2, 3, 25.0, 10.0, 1, 1, 25.0, 40.0, 50.0, 0.15),
        (3, 1, 0.0, 0.0, 1, 1, 0.0, 0.0, 0.0, None),
    ]


def test_daily_sales_of_all_exports(spark):
    found = {tuple(r) for r in uploads.merged_daily_sales(*_tables(spark)).collect()}
    assert found == {
        (dt.date(2024, 3, 1), 2, 3, 125.0, 50.0), (dt.date(2024, 3, 2), 1, 1, 50.0, None), (None, 1, 1, None, None),
    }
