"""The report job: files written and read back, and analyses skipped for
missing inputs with a reason."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from conftest import data_dir, spark_rows

from bazaar.operators import metrics, products
from bazaar.operators.filters import Bundle
from bazaar.plans import report
from bazaar.sources import tables


def test_report_files_round_trip(spark):
    bundle = tables.load_bundle(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="report-test-")
    folder, log = report.run_report(bundle, root, stamp=dt.datetime(2024, 1, 2, 3, 4, 5))
    assert folder.endswith("report_20240102_030405")
    statuses = {r["analysis"]: r["status"] for r in log.collect()}
    assert list(statuses) == [a.name for a in report.ANALYSES]
    assert set(statuses.values()) == {"calculated"}
    kpi = spark.read.option("header", True).option("inferSchema", True).csv(f"{folder}/kpi.csv")
    expected = metrics.kpi_summary(bundle.order_lines).collect()[0]
    assert kpi.collect()[0]["total_revenue"] == expected["total_revenue"]
    pareto = spark.read.json(f"{folder}/profitability.json")
    assert pareto.count() == products.product_pareto(bundle.order_lines).count()
    summary = {r["result"]: r for r in spark.read.json(f"{folder}/summary.json").collect()}
    assert summary["kpi"]["row_count"] == 1 and len(summary["trend"]["first_rows"]) == 5
    assert json.loads(summary["funnel"]["first_rows"][0])["stage"] == "Sessions"
    assert not any(name.startswith("_log") for name in os.listdir(folder))
    tables.release_bundle(bundle)


def test_skips_without_traffic_or_columns(spark):
    lines = tables.order_lines(spark, data_dir("sf0.001")).drop("discount_pct")
    results, log = report.run_analyses(Bundle(lines, None, None))
    reasons = {name: (status, reason) for _, name, status, reason in log}
    assert reasons["funnel"] == ("skipped", "no traffic data")
    assert reasons["roas"] == ("skipped", "no traffic data")
    assert reasons["discount_impact"] == ("skipped", "missing columns: discount_pct")
    assert reasons["kpi"] == ("calculated", None)
    assert set(results) == {n for n, (s, _) in reasons.items() if s == "calculated"}


def test_summary_matches_results(spark):
    bundle = tables.load_bundle(spark, data_dir("sf0.001"), cache=False)
    summary = {r["result"]: r for r in report.result_summary(bundle).collect()}
    assert summary["profitability"]["column_names"] == [
        "category", "product_name", "total_qty", "revenue", "profit", "order_count", "profit_pct",
        "cumulative_profit_pct",
    ]
    first = [json.loads(t) for t in summary["profitability"]["first_rows"]]
    top = spark_rows(products.product_pareto(bundle.order_lines).limit(5))
    assert [f["product_name"] for f in first] == [t[1] for t in top]


def test_pipeline_from_uploads(spark):
    from bazaar.plans import pipeline

    files = tables.read_table(spark, data_dir("sf0.01"), "export_files")
    traffic = tables.read_table(spark, data_dir("sf0.01"), "campaign_traffic")
    result = pipeline.run_pipeline(files, tempfile.mkdtemp(prefix="pipeline-test-"), traffic, None)
    cards = result.cards.collect()[0]
    assert cards["total_orders"] > 0 and cards["total_revenue"] > 0
    assert [r["stage"] for r in result.funnel.collect()][-1] == "Purchases"
    log = {r["analysis"]: r["status"] for r in result.log.collect()}
    assert log["roas"] == "skipped" and log["kpi"] == "calculated"
    assert os.path.isdir(os.path.join(result.report_folder, "kpi.csv"))
