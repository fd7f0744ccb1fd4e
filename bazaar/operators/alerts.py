"""Loss detection: products sold below cost and the alerts built on them.

These read every line of any status. Thresholds are keyword arguments; the
defaults are the shop's standing rules (discounts above 30%, cancellations
and refunds above 15% of lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import CANCELLED, REFUNDED, line_profit, round_ratio


def loss_products(order_lines: DataFrame) -> DataFrame:
    """Products whose below-cost lines lose money in total.

    Loss lines have unit_price < unit_cost. Per named product, the profit of
    those lines is summed; products with a negative sum are reported with its
    absolute value and the number of distinct orders involved.
    """
    losing = order_lines.where(
        (F.col("unit_price") < F.col("unit_cost")) & F.col("product_name").isNotNull()
    )
    per_product = losing.groupBy("product_name").agg(
        F.sum(line_profit()).alias("_loss"),
        F.count_distinct("order_id").alias("loss_orders"),
    )
    return (
        per_product.where(F.col("_loss") < 0)
        .select("product_name", F.abs("_loss").alias("total_loss"), "loss_orders")
        .orderBy("product_name")
    )


LOSS_PRODUCTS_SQL = """
SELECT product_name, CAST(abs(s) AS BIGINT) AS total_loss, loss_orders FROM (
  SELECT product_name, sum(total_price - unit_cost * quantity) AS s, count(DISTINCT order_id) AS loss_orders
  FROM order_lines WHERE unit_price < unit_cost AND product_name IS NOT NULL GROUP BY 1)
WHERE s < 0 ORDER BY product_name
"""


def below_cost_alert(order_lines: DataFrame) -> DataFrame:
    """One row (count of loss products, their combined loss) when any exist."""
    summary = loss_products(order_lines).agg(
        F.count(F.lit(1)).alias("product_count"), F.sum("total_loss").cast("long").alias("total_loss")
    )
    return summary.where(F.col("product_count") > 0)


BELOW_COST_ALERT_SQL = (
    "SELECT count(*) AS product_count, CAST(sum(total_loss) AS BIGINT) AS total_loss FROM ("
    + LOSS_PRODUCTS_SQL
    + ") HAVING count(*) > 0"
)


def heavy_discount_alert(order_lines: DataFrame, threshold: float = 0.30) -> DataFrame:
    """One row with the number of distinct products discounted above the threshold,
    when at least one such line exists."""
    heavy = order_lines.where(F.col("discount_pct") > threshold)
    summary = heavy.agg(
        F.count(F.lit(1)).alias("_lines"), F.count_distinct("product_name").alias("product_count")
    )
    return summary.where(F.col("_lines") > 0).select("product_count")


HEAVY_DISCOUNT_ALERT_SQL = """
SELECT count(DISTINCT product_name) AS product_count FROM order_lines WHERE discount_pct > 0.30
HAVING count(*) > 0
"""


def cancellation_alert(order_lines: DataFrame, threshold: float = 0.15) -> DataFrame:
    """One row with the cancelled-or-refunded share of lines, in percent, when it
    exceeds the threshold. Every line counts in the denominator."""
    status = F.col("order_status")
    shares = order_lines.agg(
        F.count(F.when(status.isin(CANCELLED, REFUNDED), True)).alias("_bad"),
        F.count(F.lit(1)).alias("_all"),
    )
    exceeds = F.col("_bad").cast("decimal(20,0)") > F.col("_all").cast("decimal(20,0)") * F.lit(
        str(threshold)
    ).cast("decimal(12,6)")
    return shares.where((F.col("_all") > 0) & exceeds).select(
        round_ratio("_bad", "_all", 1, 100).alias("rate_pct")
    )


CANCELLATION_ALERT_SQL = """
SELECT ((2000 * CAST(bad AS HUGEINT) + n) // (2 * n)) / 10.0 AS rate_pct FROM (
  SELECT count(*) FILTER (WHERE order_status IN ('cancelled', 'refunded')) AS bad, count(*) AS n FROM order_lines)
WHERE n > 0 AND bad > 0.15 * n
"""


def loss_alerts(order_lines: DataFrame) -> DataFrame:
    """All loss alerts that fire, in fixed order: below cost, heavy discount,
    high cancellation. Fields an alert lacks are NULL."""
    below = below_cost_alert(order_lines).select(
        F.lit(1).alias("seq"),
        F.lit("below_cost").alias("alert"),
        "product_count",
        F.col("total_loss").alias("amount"),
        F.lit(None).cast("double").alias("rate"),
    )
    heavy = heavy_discount_alert(order_lines).select(
        F.lit(2).alias("seq"),
        F.lit("heavy_discount").alias("alert"),
        "product_count",
        F.lit(None).cast("long").alias("amount"),
        F.lit(None).cast("double").alias("rate"),
    )
    cancel = cancellation_alert(order_lines).select(
        F.lit(3).alias("seq"),
        F.lit("high_cancellation").alias("alert"),
        F.lit(None).cast("long").alias("product_count"),
        F.lit(None).cast("long").alias("amount"),
        F.col("rate_pct").alias("rate"),
    )
    return below.unionByName(heavy).unionByName(cancel).orderBy("seq")


LOSS_ALERTS_SQL = (
    "SELECT * FROM (SELECT 1 AS seq, 'below_cost' AS alert, product_count, total_loss AS amount, "
    "CAST(NULL AS DOUBLE) AS rate FROM ("
    + BELOW_COST_ALERT_SQL
    + ") UNION ALL SELECT 2, 'heavy_discount', product_count, NULL, NULL FROM ("
    + HEAVY_DISCOUNT_ALERT_SQL
    + ") UNION ALL SELECT 3, 'high_cancellation', NULL, NULL, rate_pct FROM ("
    + CANCELLATION_ALERT_SQL
    + ")) ORDER BY seq"
)
