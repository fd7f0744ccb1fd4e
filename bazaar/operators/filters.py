"""Dashboard filters applied to the order lines, traffic and spend together.

Filters are plain ``where`` clauses, so date bounds and value lists reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.metrics import kpi_summary


@dataclass(frozen=True)
class Bundle:
    """The three tables one analysis run reads; traffic and spend are optional."""

    order_lines: DataFrame
    traffic: DataFrame | None = None
    ad_spend: DataFrame | None = None


def _date_range(day: Column, date_from: dt.date | None, date_to: dt.date | None) -> Column | None:
    cond = None
    if date_from is not None:
        cond = day >= F.lit(date_from)
    if date_to is not None:
        upper = day <= F.lit(date_to)
        cond = upper if cond is None else cond & upper
    return cond


def _in(column: str, values: Sequence[str] | None) -> Column | None:
    return F.col(column).isin(*values) if values else None


def _apply(df: DataFrame, conditions: list[Column | None]) -> DataFrame:
    for cond in conditions:
        if cond is not None:
            df = df.where(cond)
    return df


def filter_bundle(
    bundle: Bundle,
    *,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    campaigns: Sequence[str] | None = None,
    utm_sources: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
) -> Bundle:
    """Return a new bundle with the filters applied; None or empty means no filter.

    Dates are inclusive and apply to every table. Campaigns apply to
    ``utm_campaign`` of orders and traffic and to ``campaign`` of spend. Sources
    and statuses apply to orders only, and a filter on a column a table lacks is
    skipped for that table.
    """

    def has(df: DataFrame, column: str) -> bool:
        return column in df.columns

    orders = bundle.order_lines
    orders = _apply(
        orders,
        [
            _date_range(F.col("order_date"), date_from, date_to) if has(orders, "order_date") else None,
            _in("utm_campaign", campaigns) if has(orders, "utm_campaign") else None,
            _in("utm_source", utm_sources) if has(orders, "utm_source") else None,
            _in("order_status", statuses) if has(orders, "order_status") else None,
        ],
    )
    traffic = bundle.traffic
    if traffic is not None:
        traffic = _apply(
            traffic,
            [
                _date_range(F.col("date"), date_from, date_to),
                _in("utm_campaign", campaigns) if has(traffic, "utm_campaign") else None,
            ],
        )
    spend = bundle.ad_spend
    if spend is not None:
        spend = _apply(
            spend,
            [
                _date_range(F.col("date"), date_from, date_to),
                _in("campaign", campaigns) if has(spend, "campaign") else None,
            ],
        )
    return Bundle(orders, traffic, spend)


def bundle_summary(bundle: Bundle) -> DataFrame:
    """Rows kept and the summed amount (revenue, sessions, spend) per table."""
    parts = [
        bundle.order_lines.agg(
            F.lit("order_lines").alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("total_price").cast("long").alias("amount"),
        )
    ]
    if bundle.traffic is not None:
        parts.append(
            bundle.traffic.agg(
                F.lit("campaign_traffic").alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.sum("sessions").cast("long").alias("amount"),
            )
        )
    if bundle.ad_spend is not None:
        parts.append(
            bundle.ad_spend.agg(
                F.lit("ad_spend").alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.sum("spend").cast("long").alias("amount"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# The dashboard slice reported by filter_bundle's job.
DEFAULT_SLICE = {
    "date_from": dt.date(2023, 9, 23),
    "date_to": dt.date(2023, 12, 21),
    "campaigns": ["gs_brand_core", "insta_creator_push"],
    "utm_sources": ["google", "instagram"],
    "statuses": ["completed"],
}

FILTER_BUNDLE_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS rows, CAST(sum(total_price) AS BIGINT) AS amount
FROM order_lines WHERE order_date BETWEEN DATE '2023-09-23' AND DATE '2023-12-21'
  AND utm_campaign IN ('gs_brand_core', 'insta_creator_push') AND utm_source IN ('google', 'instagram')
  AND order_status IN ('completed')
UNION ALL
SELECT 'campaign_traffic', count(*), CAST(sum(sessions) AS BIGINT) FROM campaign_traffic
WHERE date BETWEEN DATE '2023-09-23' AND DATE '2023-12-21' AND utm_campaign IN ('gs_brand_core', 'insta_creator_push')
UNION ALL
SELECT 'ad_spend', count(*), CAST(sum(spend) AS BIGINT) FROM ad_spend
WHERE date BETWEEN DATE '2023-09-23' AND DATE '2023-12-21' AND campaign IN ('gs_brand_core', 'insta_creator_push')
"""


# The slice reported by filtered_kpi_summary's job: one quarter, one source.
SOURCE_SLICE = {
    "date_from": dt.date(2023, 10, 1),
    "date_to": dt.date(2023, 12, 31),
    "utm_sources": ["instagram"],
}


def filtered_kpi_summary(order_lines: DataFrame, **slice_args) -> DataFrame:
    """Headline KPIs (as ``kpi_summary``) for one dashboard slice."""
    sliced = filter_bundle(Bundle(order_lines), **slice_args).order_lines
    return kpi_summary(sliced)


FILTERED_KPI_SUMMARY_SQL = """
WITH done AS (SELECT * FROM order_lines WHERE order_status = 'completed'
              AND order_date BETWEEN DATE '2023-10-01' AND DATE '2023-12-31' AND utm_source = 'instagram'),
t AS (
  SELECT count(DISTINCT order_id) AS total_orders,
         CAST(sum(total_price) AS BIGINT) AS total_revenue,
         CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS total_profit,
         CAST(sum(total_price) AS HUGEINT) AS rev,
         count(total_price) AS priced,
         count(DISTINCT customer_phone) AS unique_customers
  FROM done)
SELECT total_orders, total_revenue, total_profit,
       CASE WHEN priced > 0 THEN CAST(sign(rev) * ((2 * abs(rev) + priced) // (2 * priced)) AS DOUBLE) END
         AS avg_order_value,
       CASE WHEN total_orders > 0
            THEN CAST(sign(rev) * ((2 * abs(rev) + total_orders) // (2 * total_orders)) AS DOUBLE) END
         AS revenue_per_order,
       unique_customers
FROM t
"""
