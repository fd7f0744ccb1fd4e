"""Approximate versions of the heavy counts, for very large tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries. Both merge partial states, so each task sends a fixed-size sketch
through the shuffle instead of its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import is_completed


def approx_daily_customers(order_lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct customers per order day of completed lines.

    ``rsd`` is the relative standard deviation of the sketch; 0.02 keeps every
    day well inside a 10% error.
    """
    done = order_lines.where(is_completed() & F.col("order_date").isNotNull())
    return (
        done.groupBy(F.col("order_date").alias("date"))
        .agg(F.approx_count_distinct("customer_phone", rsd).alias("customers"))
        .orderBy("date")
    )


def approx_kpi_summary(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact completed revenue with estimated distinct orders and customers.

    With ``rsd`` 0.01 a 3% error is three standard deviations of the sketch.
    """
    done = order_lines.where(is_completed())
    return done.agg(
        F.sum("total_price").alias("total_revenue"),
        F.approx_count_distinct("order_id", rsd).alias("total_orders"),
        F.approx_count_distinct("customer_phone", rsd).alias("unique_customers"),
    )


# Quintile cut points of customer spend.
MONETARY_LEVELS = (0.2, 0.4, 0.6, 0.8)


def approx_monetary_quantiles(
    order_lines: DataFrame, levels: tuple[float, ...] = MONETARY_LEVELS, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of per-customer completed revenue.

    ``accuracy`` bounds the rank error to about 1/accuracy of the customers.
    """
    monetary = (
        order_lines.where(is_completed())
        .groupBy("customer_phone")
        .agg(F.sum("total_price").alias("monetary"))
        .where(F.col("monetary").isNotNull())
    )
    cuts = monetary.agg(
        F.percentile_approx("monetary", list(levels), accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in levels]).alias("level"), F.col("_values").alias("value"))
    return cuts.select(F.inline(pairs)).select(F.col("level").cast("double"), F.col("value").cast("long"))


def approx_top_products(order_lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of the completed lines, with line counts.

    Per-product counts are combined map-side before the shuffle, so even a
    product holding a third of all lines reaches the final aggregate as one
    row per task, and the reported counts are exact. The number of reported
    products is at most 1/support.
    """
    done = order_lines.where(is_completed())
    total = done.agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        done.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("line_count") >= F.col("_n") * F.lit(support))
        .select("product_name", "line_count")
        .orderBy(F.col("line_count").desc(), "product_name")
    )
