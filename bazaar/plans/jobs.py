"""Batch jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the shop's Parquet
tables (``order_lines.parquet``, ``campaign_traffic.parquet``, ...), reads what
it needs under the declared schemas, and returns the result as a lazy
DataFrame. These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import (
    alerts,
    approx,
    campaigns,
    conform,
    customers,
    funnel,
    merge,
    metrics,
    models,
    order_sets,
    products,
    quality,
    trends,
    uploads,
)
from bazaar.operators.filters import DEFAULT_SLICE, SOURCE_SLICE, Bundle, bundle_summary, filter_bundle
from bazaar.operators.filters import filtered_kpi_summary as _filtered_kpi_summary
from bazaar.session import work_folder
from bazaar.sources import exports, tables, workbooks

LOG = logging.getLogger(__name__)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_lines(spark, folder)


def _traffic(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "campaign_traffic")


def _spend(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "ad_spend")


# --- KPIs ---------------------------------------------------------------------


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_summary(_orders(spark, folder))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_cards(_orders(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.dataset_profile(_orders(spark, folder))


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.discount_impact(_orders(spark, folder))


def line_profit(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.line_profits(_orders(spark, folder))


# --- trends -------------------------------------------------------------------


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_trend(_orders(spark, folder))


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekly_trend(_orders(spark, folder))


def sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Days, weeks, months and the total from one scan: the daily order sets are
    stored, as a nightly run would keep them, and all periods come from there."""
    output = f"{work_folder(spark, 'sales-calendar')}/days"
    order_sets.order_sets(_orders(spark, folder)).write.parquet(output)
    return order_sets.sales_calendar(spark.read.parquet(output))


def weekly_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekly_category_trend(_orders(spark, folder))


def jalali_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.jalali_monthly_trend(_orders(spark, folder))


def hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.hourly_sales(_orders(spark, folder))


# --- products -----------------------------------------------------------------


def product_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_pareto(_orders(spark, folder))


def top_products_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_profit(_orders(spark, folder))


def product_revenue_profit(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_revenue_profit(_orders(spark, folder))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_revenue(_orders(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_revenue(_orders(spark, folder))


def top_revenue_profit(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_revenue_profit(_orders(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    catalog = tables.read_table(spark, folder, "product_catalog")
    return products.unsold_products(catalog, _orders(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products.bought_together(_orders(spark, folder))


# --- customers ----------------------------------------------------------------


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_scores(_orders(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segments(_orders(spark, folder))


def fm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.fm_segments(_orders(spark, folder))


def repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_rate(_orders(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohorts(_orders(spark, folder))


def unify_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.unify_customers(_orders(spark, folder))


# --- funnels and campaigns ------------------------------------------------------


def funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_counts(_traffic(spark, folder), _orders(spark, folder))


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_conversion(_traffic(spark, folder), _orders(spark, folder))


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.status_funnel(_orders(spark, folder))


def funnel_overall(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_overall(_traffic(spark, folder), _orders(spark, folder))


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.campaign_funnel(_traffic(spark, folder), _orders(spark, folder))


def campaign_roas(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_roas(_orders(spark, folder), _spend(spark, folder))


def daily_campaign_roas(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.daily_campaign_roas(_orders(spark, folder), _spend(spark, folder))


def unprofitable_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.unprofitable_campaigns(_orders(spark, folder), _spend(spark, folder))


def source_roas(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.source_roas(_orders(spark, folder), _spend(spark, folder))


# --- alerts -------------------------------------------------------------------


def loss_products(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.loss_products(_orders(spark, folder))


def below_cost_alert(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.below_cost_alert(_orders(spark, folder))


def heavy_discount_alert(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.heavy_discount_alert(_orders(spark, folder))


def cancellation_alert(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.cancellation_alert(_orders(spark, folder))


def loss_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.loss_alerts(_orders(spark, folder))


# --- filters ------------------------------------------------------------------


def filter_bundle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts kept per table by the standard dashboard slice."""
    bundle = Bundle(_orders(spark, folder), _traffic(spark, folder), _spend(spark, folder))
    return bundle_summary(filter_bundle(bundle, **DEFAULT_SLICE))


def filtered_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered_kpi_summary(_orders(spark, folder), **SOURCE_SLICE)


def load_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Load the bundle under fixed schemas, keep its order lines cached for the
    analyses that follow, and report what was loaded."""
    return tables.bundle_profile(tables.load_bundle(spark, folder))


# --- quality ------------------------------------------------------------------


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined lines under the shared work folder and
    return the quarantined rows with the rule each failed."""
    target = work_folder(spark, "validated-order-lines")
    result = quality.split_valid_lines(_orders(spark, folder), f"{target}/clean", f"{target}/quarantine")
    for row in result.counts.orderBy("reason").collect():
        LOG.info("order_lines: %d rows failed %s", row["rows"], row["reason"])
    quarantined = spark.read.parquet(result.quarantine_path)
    return quarantined.select("order_id", "line_no", "ingested_at", "reason")


def current_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the whole order-line table into a fresh current-lines table
    (Parquet, partitioned by order_date) and read it back."""
    target = work_folder(spark, "current-order-lines")
    quality.upsert_current_lines(_orders(spark, folder), target)
    return quality.read_current_lines(spark, target)


def dedupe_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated lines under the shared work folder and report,
    per source file, the rows in, rows kept and rows removed."""
    written = quality.write_deduplicated(_orders(spark, folder), f"{work_folder(spark, 'deduplicated-order-lines')}/lines")
    report = quality.dedupe_report(written)
    LOG.info("order_lines: %d duplicate rows removed", report.agg(F.coalesce(F.sum("removed"), F.lit(0))).first()[0])
    return report


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals_report(_orders(spark, folder))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_status_history(_orders(spark, folder))


# --- approximate ----------------------------------------------------------------


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_customers(_orders(spark, folder))


def approx_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_kpi_summary(_orders(spark, folder))


def approx_monetary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monetary_quantiles(_orders(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_orders(spark, folder))


# --- uploaded exports -------------------------------------------------------------


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "export_files")


def scan_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every upload and log those that can't be used."""
    scanned = exports.scan_export_files(_files(spark, folder))
    exports.log_unusable(scanned)
    return scanned


def trim_headers(spark: SparkSession, folder: str) -> DataFrame:
    return exports.trim_headers(_files(spark, folder))


def read_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_export_rows(_files(spark, folder))


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet rows of every uploaded workbook whose bytes the export table holds."""
    return workbooks.exported_workbooks(_files(spark, folder))


def conform_orders(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_orders(_files(spark, folder), tables.header_names(spark, folder))


def mapping_report(spark: SparkSession, folder: str) -> DataFrame:
    return conform.mapping_report(_files(spark, folder), tables.header_names(spark, folder))


def conform_for_merge(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_for_merge(_files(spark, folder), tables.header_names(spark, folder))


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return conform.ingest_export_files(_files(spark, folder), tables.header_names(spark, folder))


def merge_exports(spark: SparkSession, folder: str) -> DataFrame:
    return merge.merge_exports(_files(spark, folder), tables.header_names(spark, folder))


def merge_common_columns(spark: SparkSession, folder: str) -> DataFrame:
    return merge.merge_common_columns(_files(spark, folder), tables.header_names(spark, folder))


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return merge.column_coverage(_files(spark, folder), tables.header_names(spark, folder))


def append_uploaded_orders(spark: SparkSession, folder: str) -> DataFrame:
    return merge.append_uploaded_orders(_files(spark, folder), tables.header_names(spark, folder))


def _vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "header_vocabulary")


def export_mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.export_mapping_conflicts(_files(spark, folder), _vocabulary(spark, folder))


def upload_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_kpi_cards(_files(spark, folder), _vocabulary(spark, folder))


def merged_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.merged_daily_sales(_files(spark, folder), _vocabulary(spark, folder))


# --- learned models ---------------------------------------------------------------


def rfm_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.rfm_kmeans_segments(_orders(spark, folder))


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.cancellation_risk_scores(_orders(spark, folder))

