"""Analyses on order lines that lack optional columns. The lines are made up."""

from __future__ import annotations

import logging

import pytest

from bazaar.operators import metrics, products
from bazaar.operators.filters import Bundle
from bazaar.plans import jobs
from bazaar.plans.report import run_analyses
from bazaar.sources import exports
from conftest import data_dir


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(1, "a", "p", "x", 2, 30, 100, "completed"), (2, "b", "p", "x", 1, 30, 50, "cancelled"), (2, "b", "q", "y", 1, 5, 10, "completed")]
    return spark.createDataFrame(
        rows, "order_id long, customer_phone string, product_name string, category string, quantity long, unit_cost long, "
        "total_price long, order_status string"
    )


@pytest.mark.parametrize(
    "missing, changed",
    [
        ("order_status", {"total_revenue": 160, "total_profit": 65}),
        ("unit_cost", {"total_profit": 110}),
        ("quantity", {"total_profit": 110}),
        ("customer_phone", {"unique_customers": 0}),
        ("category", {}),
    ],
)
def test_fallbacks(lines, missing, changed):
    whole = {"total_orders": 2, "total_revenue": 110, "total_profit": 45, "unique_customers": 2} | changed
    rest = lines.drop(missing)
    found = metrics.kpi_summary(rest).first().asDict()
    assert {k: found[k] for k in whole} == whole
    cards = metrics.kpi_cards(rest).first().asDict()
    assert {k: cards[k] for k in whole} == whole
    assert sum(r.profit for r in products.product_pareto(rest).collect()) == whole["total_profit"]


def test_report_runs_what_the_columns_allow(lines):
    _, log = run_analyses(Bundle(lines.drop("order_status", "unit_cost", "category"), None, None))
    status = {name: state for _, name, state, _ in log}
    assert status["kpi"] == status["rfm"] == status["profitability"] == "calculated"
    assert status["trend"] == status["discount_impact"] == "skipped"


def test_skipped_uploads_and_failed_rows_are_logged(spark, caplog):
    caplog.set_level(logging.INFO)
    folder = data_dir("sf0.001")
    uploads = [(1, "sales.csv", "date,sales\n2023-09-23,5\n"), (2, "scan.pdf", None), (3, "blank.csv", " \n")]
    exports.log_unusable(exports.scan_export_files(spark.createDataFrame(uploads, "file_id long, file_name string, content string")))
    jobs.validate_order_lines(spark, folder)
    jobs.dedupe_report(spark, folder)
    for said in ("1 export files skipped: empty", "1 export files skipped: unsupported", "rows failed", "duplicate rows removed"):
        assert said in caplog.text
