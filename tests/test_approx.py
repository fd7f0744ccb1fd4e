"""Approximate answers within their promised error of the exact ones."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from bazaar.functions.expressions import is_completed
from bazaar.operators import approx
from bazaar.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(spark, request):
    return tables.order_lines(spark, data_dir(request.param))


def test_daily_customers_within_ten_percent(lines):
    done = lines.where(is_completed() & F.col("order_date").isNotNull())
    exact = {r[0]: r[1] for r in done.groupBy("order_date").agg(F.count_distinct("customer_phone")).collect()}
    est = {r["date"]: r["customers"] for r in approx.approx_daily_customers(lines).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.10 * n, day


def test_kpis_within_three_percent(lines):
    done = lines.where(is_completed())
    exact = done.agg(F.sum("total_price"), F.count_distinct("order_id"), F.count_distinct("customer_phone")).collect()[0]
    est = approx.approx_kpi_summary(lines).collect()[0]
    assert est["total_revenue"] == exact[0]
    assert abs(est["total_orders"] - exact[1]) <= 0.03 * exact[1]
    assert abs(est["unique_customers"] - exact[2]) <= 0.03 * exact[2]


def test_monetary_quantiles_rank_error(lines):
    monetary = [
        r[0]
        for r in lines.where(is_completed()).groupBy("customer_phone").agg(F.sum("total_price").alias("m"))
        .where("m IS NOT NULL").select("m").collect()
    ]
    n = len(monetary)
    for row in approx.approx_monetary_quantiles(lines).collect():
        p, value = row["level"], row["value"]
        below = sum(1 for m in monetary if m < value)
        at_or_below = sum(1 for m in monetary if m <= value)
        assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n
        assert value in monetary


def test_top_products_support(lines):
    done = lines.where(is_completed())
    n = done.count()
    exact = {r[0]: r[1] for r in done.where("product_name IS NOT NULL").groupBy("product_name").count().collect()}
    got = {r["product_name"]: r["line_count"] for r in approx.approx_top_products(lines).collect()}
    for name, count in exact.items():
        if count >= 0.01 * n:
            assert name in got
        if count < 0.005 * n:
            assert name not in got
    for name, count in got.items():
        assert abs(count - exact[name]) <= 0.001 * n
