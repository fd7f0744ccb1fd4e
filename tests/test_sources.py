"""Reading tables under declared schemas, and the dashboard filters."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from bazaar.operators.filters import Bundle, filter_bundle
from bazaar.sources import tables


def _copy_with(spark, change) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("campaign_traffic", "ad_spend"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder)
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_lines.parquet"))
    change(lines).write.parquet(os.path.join(folder, "order_lines.parquet"))
    return folder


def test_rejects_missing_and_retyped_columns(spark):
    missing = _copy_with(spark, lambda df: df.drop("unit_cost"))
    with pytest.raises(tables.SchemaMismatch, match="unit_cost"):
        tables.load_bundle(spark, missing)
    retyped = _copy_with(spark, lambda df: df.withColumn("quantity", F.col("quantity").cast("string")))
    with pytest.raises(tables.SchemaMismatch, match="quantity"):
        tables.order_lines(spark, retyped)


def test_optional_tables_may_be_absent(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    shutil.copy(os.path.join(data_dir("sf0.001"), "order_lines.parquet"), folder)
    bundle = tables.load_bundle(spark, folder, cache=False)
    assert bundle.traffic is None and bundle.ad_spend is None
    profile = tables.bundle_profile(bundle).collect()
    assert [r["table_name"] for r in profile] == ["order_lines"]


def test_filters_apply_per_table(spark):
    lines = tables.order_lines(spark, data_dir("sf0.01"))
    traffic = tables.read_table(spark, data_dir("sf0.01"), "campaign_traffic")
    bundle = Bundle(lines, traffic, None)
    out = filter_bundle(bundle, date_from=dt.date(2023, 10, 1), statuses=["completed"], utm_sources=[])
    assert out.ad_spend is None
    assert out.order_lines.where("order_date < DATE '2023-10-01' OR order_date IS NULL").count() == 0
    assert out.order_lines.where("order_status <> 'completed'").count() == 0
    assert out.traffic.count() == traffic.where("date >= DATE '2023-10-01'").count()
    same = filter_bundle(bundle, campaigns=None, utm_sources=[], statuses=None)
    assert same.order_lines.count() == lines.count()


def test_date_filter_reaches_the_scan(spark):
    lines = tables.order_lines(spark, data_dir("sf0.01"))
    out = filter_bundle(Bundle(lines), date_from=dt.date(2023, 10, 1))
    plan = out.order_lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_date" in plan.split("PushedFilters")[1].split("]")[0]


def test_validation_and_dedupe_write_their_tables(spark):
    from bazaar.operators import quality

    lines = tables.order_lines(spark, data_dir("odd"))
    folder = tempfile.mkdtemp(prefix="quality-")
    result = quality.split_valid_lines(lines, f"{folder}/clean", f"{folder}/quarantine")
    clean = spark.read.parquet(result.clean_path)
    quarantined = spark.read.parquet(result.quarantine_path)
    assert clean.count() + quarantined.count() == lines.count()
    assert clean.columns == lines.columns
    counts = {r["reason"]: r["rows"] for r in result.counts.collect()}
    assert sum(counts.values()) == quality.validate_order_lines(lines).count()
    written = quality.write_deduplicated(lines, f"{folder}/dedup")
    removed = quality.dedupe_report(written).agg(F.sum("removed")).collect()[0][0]
    assert removed > 0 and written.count() == lines.distinct().count() == lines.count() - removed


def test_repeats_are_counted_only_where_equal_rows_meet(spark):
    from bazaar.operators import quality

    lines = tables.order_lines(spark, data_dir("sf0.001"))
    plan = quality.dedupe_within_files(lines)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)
    assert "HashAggregate" in above
    assert "Aggregate" not in below
