"""Physical plans: the order-line analyses stay in the JVM, read only the
columns they use and push the completed-sale filter into the scan."""

from __future__ import annotations

import pytest
from conftest import data_dir

from bazaar.plans import jobs

ORDER_LINE_JOBS = [
    "kpi_summary", "kpi_cards", "daily_trend", "weekly_trend", "weekly_category_trend", "jalali_monthly_trend",
    "product_revenue_profit", "product_revenue", "top_products_by_revenue", "repeat_rate", "discount_impact",
    "campaign_roas", "daily_campaign_roas", "unprofitable_campaigns", "loss_products", "loss_alerts",
    "funnel_counts", "funnel_conversion", "late_arrivals_report", "unsold_products", "filtered_kpi_summary",
]
COMPLETED_SCOPE = [
    "kpi_summary", "daily_trend", "weekly_trend", "product_revenue", "repeat_rate", "discount_impact",
    "campaign_roas", "filtered_kpi_summary",
]


def _plan(spark, name: str) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = getattr(jobs, name)(spark, data_dir("sf0.01"))
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", ORDER_LINE_JOBS)
def test_no_python_and_pruned_scan(spark, name):
    plan = _plan(spark, name)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.split("\n"):
        if "order_lines.parquet" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema: struct<")[1]
            assert schema.count(":") < 12, schema


@pytest.mark.parametrize("name", COMPLETED_SCOPE)
def test_completed_filter_reaches_scan(spark, name):
    plan = _plan(spark, name)
    scans = [line for line in plan.split("\n") if "order_lines.parquet" in line and "PushedFilters" in line]
    assert scans and all("EqualTo(order_status,completed)" in line for line in scans)
