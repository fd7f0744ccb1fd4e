"""Conversion funnels from web-analytics traffic and orders.

Traffic is reduced to one row of stage totals before it meets the orders, and
the purchase count is a one-row aggregate, so the stages come from joining
two single rows and unpivoting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.expressions import CANCELLED, COMPLETED, REFUNDED, fill_missing_columns, is_completed, round_ratio

# Funnel stages in order, with the traffic column each one sums.
TRAFFIC_STAGES = [
    ("Sessions", "sessions"),
    ("Product Views", "product_page_views"),
    ("Add to Cart", "add_to_cart"),
    ("Begin Checkout", "begin_checkout"),
]
PURCHASES = "Purchases"


def traffic_totals(traffic: DataFrame) -> DataFrame:
    """One row with the sum of each traffic stage over all rows (NULLs skipped)."""
    return traffic.agg(*[F.sum(c).cast("long").alias(c) for _, c in TRAFFIC_STAGES])


def _purchases(order_lines: DataFrame, completed_only: bool) -> DataFrame:
    order_lines = fill_missing_columns(order_lines)
    lines = order_lines.where(is_completed()) if completed_only else order_lines
    return lines.agg(F.count_distinct("order_id").alias("purchases"))


def _stages(traffic: DataFrame, order_lines: DataFrame, completed_only: bool) -> DataFrame:
    wide = traffic_totals(traffic).crossJoin(_purchases(order_lines, completed_only))
    pairs = [F.struct(F.lit(i + 1).alias("stage_no"), F.lit(label).alias("stage"), F.col(c).alias("count"))
             for i, (label, c) in enumerate(TRAFFIC_STAGES)]
    pairs.append(
        F.struct(F.lit(len(TRAFFIC_STAGES) + 1).alias("stage_no"), F.lit(PURCHASES).alias("stage"),
                 F.col("purchases").alias("count"))
    )
    return wide.select(F.inline(F.array(*pairs)))


def funnel_counts(traffic: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Four traffic stage totals and completed purchases, largest count first."""
    return _stages(traffic, order_lines, completed_only=True).select("stage", "count").orderBy(
        F.col("count").desc_nulls_last(), "stage"
    )


FUNNEL_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'Sessions' AS stage, CAST(sum(sessions) AS BIGINT) AS count FROM campaign_traffic
  UNION ALL SELECT 'Product Views', CAST(sum(product_page_views) AS BIGINT) FROM campaign_traffic
  UNION ALL SELECT 'Add to Cart', CAST(sum(add_to_cart) AS BIGINT) FROM campaign_traffic
  UNION ALL SELECT 'Begin Checkout', CAST(sum(begin_checkout) AS BIGINT) FROM campaign_traffic
  UNION ALL SELECT 'Purchases', count(DISTINCT order_id) FROM order_lines WHERE order_status = 'completed')
ORDER BY count DESC NULLS LAST, stage
"""


def funnel_conversion(traffic: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Five stages in fixed order with step-to-step conversion in percent.

    Purchases count orders of any status. The first stage is 100.0; later ones
    are 100 x count / previous count, or 0.0 unless the previous count is
    positive, and may exceed 100.
    """
    stages = _stages(traffic, order_lines, completed_only=False)
    # Five rows: the window is bounded.
    previous = F.lag("count").over(Window.orderBy("stage_no"))
    conversion = (
        F.when(F.col("stage_no") == 1, F.lit(100.0))
        .when(previous > 0, round_ratio(F.col("count"), previous, 1, 100))
        .otherwise(F.lit(0.0))
    )
    return stages.select(
        F.col("stage_no").cast("int").alias("stage_no"), "stage", "count", conversion.alias("conversion_pct")
    ).orderBy("stage_no")


FUNNEL_CONVERSION_SQL = """
WITH s AS (
  SELECT 1 AS stage_no, 'Sessions' AS stage, CAST(sum(sessions) AS BIGINT) AS count FROM campaign_traffic
  UNION ALL SELECT 2, 'Product Views', CAST(sum(product_page_views) AS BIGINT) FROM campaign_traffic
  UNION ALL SELECT 3, 'Add to Cart', CAST(sum(add_to_cart) AS BIGINT) FROM campaign_traffic
  UNION ALL SELECT 4, 'Begin Checkout', CAST(sum(begin_checkout) AS BIGINT) FROM campaign_traffic
  UNION ALL SELECT 5, 'Purchases', count(DISTINCT order_id) FROM order_lines),
p AS (SELECT *, lag(count) OVER (ORDER BY stage_no) AS prev FROM s)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, count,
       CASE WHEN stage_no = 1 THEN 100.0
            WHEN prev > 0 THEN ((2000 * CAST(count AS HUGEINT) + prev) // (2 * prev)) / 10.0
            ELSE 0.0 END AS conversion_pct
FROM p ORDER BY stage_no
"""


def status_funnel(order_lines: DataFrame) -> DataFrame:
    """Distinct orders having a completed, cancelled or refunded line, in that order.

    Only the exact lower-case texts count; an order loaded twice with
    different statuses counts under both. Lines are reduced to one row of
    status flags per order, so the three distinct counts cost one shuffle.
    """
    status = F.col("order_status")
    outcomes = [("Completed", COMPLETED), ("Cancelled", CANCELLED), ("Refunded", REFUNDED)]
    per_order = (
        order_lines.where(status.isin(*[s for _, s in outcomes]) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*[F.max((status == s).cast("int")).alias(f"_{s}") for _, s in outcomes])
    )
    totals = per_order.agg(*[F.coalesce(F.sum(f"_{s}"), F.lit(0)).cast("long").alias(f"_{s}") for _, s in outcomes])
    rows = F.array(*[F.struct(F.lit(label).alias("stage"), F.col(f"_{s}").alias("count")) for label, s in outcomes])
    return totals.select(F.inline(rows))


STATUS_FUNNEL_SQL = """
SELECT 'Completed' AS stage, count(DISTINCT CASE WHEN order_status = 'completed' THEN order_id END) AS count
FROM order_lines
UNION ALL SELECT 'Cancelled', count(DISTINCT CASE WHEN order_status = 'cancelled' THEN order_id END) FROM order_lines
UNION ALL SELECT 'Refunded', count(DISTINCT CASE WHEN order_status = 'refunded' THEN order_id END) FROM order_lines
"""


def funnel_overall(traffic: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Purchases of any status as a percentage of sessions."""
    sessions = traffic.agg(F.sum("sessions").cast("long").alias("sessions"))
    purchases = _purchases(order_lines, completed_only=False)
    return sessions.crossJoin(purchases).select(
        "sessions",
        "purchases",
        F.when(F.col("sessions") > 0, round_ratio("purchases", "sessions", 1, 100))
        .otherwise(F.lit(0.0))
        .alias("overall_pct"),
    )


FUNNEL_OVERALL_SQL = """
WITH s AS (SELECT CAST(sum(sessions) AS BIGINT) AS sessions FROM campaign_traffic),
p AS (SELECT count(DISTINCT order_id) AS purchases FROM order_lines)
SELECT sessions, purchases,
       CASE WHEN sessions > 0 THEN ((2000 * CAST(purchases AS HUGEINT) + sessions) // (2 * sessions)) / 10.0
            ELSE 0.0 END AS overall_pct
FROM s, p
"""


def campaign_funnel(traffic: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Traffic stages and completed purchases per campaign, with purchases per session.

    Campaigns come from either side; both sides are aggregated per campaign
    before the full outer join, so the join sees one row per name on each side.
    """
    stage_cols = [c for _, c in TRAFFIC_STAGES]
    t = traffic.groupBy(F.col("utm_campaign").alias("campaign")).agg(
        *[F.sum(c).alias(c) for c in stage_cols]
    )
    p = (
        order_lines.where(is_completed() & F.col("utm_campaign").isNotNull())
        .groupBy(F.col("utm_campaign").alias("campaign"))
        .agg(F.count_distinct("order_id").alias("purchases"))
    )
    joined = t.join(p, "campaign", "full_outer")
    filled = joined.select(
        "campaign",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in stage_cols],
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
    )
    return filled.withColumn(
        "purchase_per_session_pct",
        F.when(F.col("sessions") > 0, round_ratio("purchases", "sessions", 1, 100)),
    ).orderBy(F.col("purchases").desc(), "campaign")


CAMPAIGN_FUNNEL_SQL = """
WITH t AS (
  SELECT utm_campaign AS campaign, sum(sessions) AS sessions, sum(product_page_views) AS product_page_views,
         sum(add_to_cart) AS add_to_cart, sum(begin_checkout) AS begin_checkout
  FROM campaign_traffic GROUP BY 1),
p AS (SELECT utm_campaign AS campaign, count(DISTINCT order_id) AS purchases FROM order_lines
      WHERE order_status = 'completed' AND utm_campaign IS NOT NULL GROUP BY 1),
j AS (
  SELECT coalesce(t.campaign, p.campaign) AS campaign,
         CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
         CAST(coalesce(product_page_views, 0) AS BIGINT) AS product_page_views,
         CAST(coalesce(add_to_cart, 0) AS BIGINT) AS add_to_cart,
         CAST(coalesce(begin_checkout, 0) AS BIGINT) AS begin_checkout,
         CAST(coalesce(purchases, 0) AS BIGINT) AS purchases
  FROM t FULL OUTER JOIN p ON t.campaign = p.campaign)
SELECT *, CASE WHEN sessions > 0 THEN ((2000 * CAST(purchases AS HUGEINT) + sessions) // (2 * sessions)) / 10.0 END
            AS purchase_per_session_pct
FROM j ORDER BY purchases DESC, campaign
"""
