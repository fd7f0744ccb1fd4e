"""Headline KPIs over order lines.

Two definitions are kept on purpose. ``kpi_summary`` is the analysis table:
the mean value is per line and empty sums stay NULL. ``kpi_cards`` feeds the
dashboard cards: average order value is revenue per order, empty sums are 0,
and it adds profit margin and the cancelled-order rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import (
    CANCELLED,
    discount_band,
    fill_missing_columns,
    is_completed,
    line_profit,
    round_ratio,
)


def kpi_summary(order_lines: DataFrame) -> DataFrame:
    """One row of KPIs over completed lines.

    total_orders and unique_customers are exact distinct counts of non-NULL
    values; avg_order_value is the mean line value; revenue_per_order is NULL
    without orders. Both means are rounded half away from zero.
    """
    order_lines = fill_missing_columns(order_lines)
    done = order_lines.where(is_completed()).select(
        "order_id", "customer_phone", "total_price", line_profit().alias("profit")
    )
    totals = done.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_price").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
        F.count("total_price").alias("_priced_lines"),
        F.count_distinct("customer_phone").alias("unique_customers"),
    )
    return totals.select(
        "total_orders",
        "total_revenue",
        "total_profit",
        round_ratio("total_revenue", "_priced_lines").alias("avg_order_value"),
        round_ratio("total_revenue", "total_orders").alias("revenue_per_order"),
        "unique_customers",
    )


KPI_SUMMARY_SQL = """
WITH done AS (SELECT * FROM order_lines WHERE order_status = 'completed'),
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


def kpi_cards(order_lines: DataFrame) -> DataFrame:
    """Dashboard headline cards in one row.

    Orders are first reduced to one row per order_id (which statuses it has,
    its completed revenue and profit), so every distinct count becomes a plain
    count and the line table is shuffled once.
    """
    order_lines = fill_missing_columns(order_lines)
    lines = order_lines.select(
        "order_id",
        F.coalesce(is_completed(), F.lit(False)).alias("_done"),
        (F.col("order_status") == F.lit(CANCELLED)).alias("_cancelled"),
        F.when(is_completed(), F.col("total_price")).alias("_rev"),
        F.when(is_completed(), line_profit()).alias("_profit"),
    )
    per_order = lines.groupBy("order_id").agg(
        F.max("_done").alias("_done"),
        F.max(F.coalesce("_cancelled", F.lit(False))).alias("_cancelled"),
        F.sum("_rev").alias("_rev"),
        F.sum("_profit").alias("_profit"),
    )
    has_id = F.col("order_id").isNotNull()
    order_totals = per_order.agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("long").alias("total_revenue"),
        F.coalesce(F.sum("_profit"), F.lit(0)).cast("long").alias("total_profit"),
        F.count(F.when(has_id & F.col("_done"), True)).alias("total_orders"),
        F.count(F.when(has_id, True)).alias("_all_orders"),
        F.count(F.when(has_id & F.col("_cancelled"), True)).alias("_cancelled_orders"),
    )
    customers = order_lines.where(is_completed()).agg(
        F.count_distinct("customer_phone").alias("unique_customers")
    )
    cards = order_totals.crossJoin(customers)
    return cards.select(
        "total_revenue",
        "total_profit",
        "total_orders",
        "unique_customers",
        F.coalesce(
            F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")),
            F.lit(0.0),
        ).alias("avg_order_value"),
        F.when(F.col("total_revenue") > 0, round_ratio("total_profit", "total_revenue", 1, 100))
        .otherwise(0.0)
        .alias("profit_margin_pct"),
        F.coalesce(round_ratio("_cancelled_orders", "_all_orders", 1, 100), F.lit(0.0)).alias(
            "cancellation_rate"
        ),
    )


KPI_CARDS_SQL = """
WITH done AS (SELECT * FROM order_lines WHERE order_status = 'completed'),
t AS (
  SELECT CAST(coalesce(sum(total_price), 0) AS HUGEINT) AS rev,
         CAST(coalesce(sum(total_price - unit_cost * quantity), 0) AS HUGEINT) AS prof,
         count(DISTINCT order_id) AS total_orders,
         count(DISTINCT customer_phone) AS unique_customers
  FROM done),
c AS (
  SELECT count(DISTINCT order_id) AS all_orders,
         count(DISTINCT CASE WHEN order_status = 'cancelled' THEN order_id END) AS cancelled_orders
  FROM order_lines)
SELECT CAST(rev AS BIGINT) AS total_revenue, CAST(prof AS BIGINT) AS total_profit,
       total_orders, unique_customers,
       CASE WHEN total_orders > 0 THEN CAST(rev AS DOUBLE) / total_orders ELSE 0.0 END AS avg_order_value,
       CASE WHEN rev > 0 THEN sign(prof) * ((2000 * abs(prof) + rev) // (2 * rev)) / 10.0 ELSE 0.0 END
         AS profit_margin_pct,
       CASE WHEN all_orders > 0
            THEN ((2000 * CAST(cancelled_orders AS HUGEINT) + all_orders) // (2 * all_orders)) / 10.0
            ELSE 0.0 END AS cancellation_rate
FROM t, c
"""


def dataset_profile(order_lines: DataFrame) -> DataFrame:
    """Row and column counts of a loaded order-line table with its headline KPIs."""
    rows = order_lines.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(order_lines.columns)).cast("int")
    )
    return rows.crossJoin(kpi_summary(order_lines))


DATASET_PROFILE_SQL = (
    """
SELECT (SELECT count(*) FROM order_lines) AS rows, CAST(19 AS INTEGER) AS columns, k.*
FROM ("""
    + KPI_SUMMARY_SQL
    + """) AS k
"""
)


def discount_impact(order_lines: DataFrame) -> DataFrame:
    """Orders, revenue and profit of completed lines per discount band.

    An order with lines in two bands counts in both. Largest profit first.
    """
    order_lines = fill_missing_columns(order_lines)
    done = order_lines.where(is_completed())
    out = done.groupBy(discount_band().alias("discount_range")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_price").alias("revenue"),
        F.sum(line_profit()).alias("profit"),
    )
    return out.orderBy(F.col("profit").desc_nulls_last(), "discount_range")


DISCOUNT_IMPACT_SQL = """
SELECT CASE WHEN discount_pct = 0 THEN 'No Discount' WHEN discount_pct <= 0.10 THEN '1-10%'
            WHEN discount_pct <= 0.20 THEN '11-20%' WHEN discount_pct <= 0.30 THEN '21-30%'
            ELSE '30%+' END AS discount_range,
       count(DISTINCT order_id) AS orders, CAST(sum(total_price) AS BIGINT) AS revenue,
       CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS profit
FROM order_lines WHERE order_status = 'completed'
GROUP BY 1 ORDER BY profit DESC NULLS LAST, discount_range
"""


def line_profits(order_lines: DataFrame) -> DataFrame:
    """Each line's profit (revenue minus cost of goods), keyed by line and load time."""
    order_lines = fill_missing_columns(order_lines)
    return order_lines.select("order_id", "line_no", "ingested_at", line_profit().alias("profit"))


LINE_PROFIT_SQL = """
SELECT order_id, line_no, ingested_at, total_price - unit_cost * quantity AS profit FROM order_lines
"""
