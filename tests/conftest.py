"""Shared fixtures: a local Spark session, the test-table folders, and a
comparison of Spark results with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from bazaar.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLE_NAMES = ("order_lines", "campaign_traffic", "ad_spend", "product_catalog", "export_files")

# Header names of made-up shop systems.
HEADER_NAMES = [
    ("order_date", ["order_date", "date", "order date", "invoicedate", "تاریخ"]),
    ("product_name", ["product_name", "product", "item", "description", "نام کالا"]),
    ("quantity", ["quantity", "qty", "count", "تعداد"]),
    ("unit_price", ["unit_price", "unitprice", "price", "فی"]),
    ("total_price", ["total_price", "total", "sales", "price"]),
    ("unit_cost", ["unit_cost", "cost"]),
    ("customer_phone", ["customer_phone", "customerid", "موبایل"]),
    ("order_id", ["order_id", "order", "invoiceno", "شماره فاکتور"]),
    ("utm_source", ["utm_source", "platform"]),
    ("campaign", ["campaign", "utm_campaign"]),
    ("order_status", ["order_status", "status"]),
    ("category", ["category"]),
    ("profit", ["profit"]),
    ("discount_pct", ["discount_pct", "discount"]),
]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="bazaar-tests", shuffle_partitions=8)
    yield session
    session.stop()


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"
