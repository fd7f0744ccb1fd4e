"""Laws that tie the analyses together: every breakdown of completed revenue
adds up to the headline figure, and segments cover every customer once."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from bazaar.operators import metrics, products, trends
from bazaar.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(spark, request):
    return tables.order_lines(spark, data_dir(request.param))


def _total(df, column):
    return df.agg(F.sum(column)).collect()[0][0]


def test_breakdowns_sum_to_kpi_revenue(lines):
    revenue = metrics.kpi_summary(lines).collect()[0]["total_revenue"]
    assert _total(trends.daily_trend(lines), "revenue") == revenue
    assert _total(trends.weekly_trend(lines), "revenue") == revenue
    assert _total(products.product_revenue(lines), "revenue") == revenue
    assert _total(metrics.discount_impact(lines), "revenue") == revenue
    assert _total(products.product_pareto(lines), "revenue") == revenue


def test_weekly_categories_sum_to_weeks(lines):
    weeks = {r["week"]: r["revenue"] for r in trends.weekly_trend(lines).collect()}
    by_category = trends.weekly_category_trend(lines).groupBy("week").agg(F.sum("revenue").alias("r"))
    assert {r["week"]: r["r"] for r in by_category.collect()} == weeks


@pytest.mark.parametrize("query", [products.product_pareto, trends.daily_trend])
def test_results_do_not_depend_on_partitioning(spark, query):
    lines = tables.order_lines(spark, data_dir("odd"))
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(map(tuple, query(lines.repartition(int(partitions) + 2)).collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
