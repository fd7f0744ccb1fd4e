"""Exact order counts that add up: sales per day kept with the set of their orders.

Distinct counts of days can't be summed to weeks, as an order may have lines on
both sides of a boundary. Here every group keeps its order numbers as bitmaps,
one for each 32,768 consecutive numbers, beside the sums of its measures. Groups
are joined by combining their bitmaps, so weeks, months and totals come from the
daily sets, and a new load is added without reading the old lines again.

Order numbers are handed out in sequence, so the orders of a day fill few
bitmaps. Sparse numbers would take 4 KB each; count those with a plain
distinct aggregate instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import fill_missing_columns, is_completed, line_profit, week_start

MEASURES = ("lines", "revenue", "profit")


def _combine(sets: DataFrame, keys: list[Column]) -> DataFrame:
    return sets.groupBy(*keys, "bucket").agg(
        F.bitmap_or_agg("orders").alias("orders"), *[F.sum(m).alias(m) for m in MEASURES]
    )


def order_sets(order_lines: DataFrame, **keys: Column) -> DataFrame:
    """Sets of completed orders by ``keys`` (``date=F.col("order_date")`` if none is given).

    Returns the keys, bucket, orders (a bitmap of the order numbers in that
    bucket), lines, revenue and profit. Lines without an order number have a
    NULL bucket and an empty bitmap.
    """
    keys = keys or {"date": F.col("order_date")}
    done = fill_missing_columns(order_lines).where(is_completed())
    return done.groupBy(*[c.alias(name) for name, c in keys.items()], F.bitmap_bucket_number("order_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").alias("revenue"),
        F.sum(line_profit()).alias("profit"),
    )


def merge_sets(*sets: DataFrame) -> DataFrame:
    """Sets of different loads as one, for loads that share no line."""
    keys = [F.col(c) for c in sets[0].columns if c not in ("bucket", "orders", *MEASURES)]
    return _combine(reduce(DataFrame.unionByName, sets), keys)


def roll_up(sets: DataFrame, **keys: Column) -> DataFrame:
    """Orders, lines, revenue and profit of ``sets`` by coarser ``keys``; one row in all without any."""
    named = [c.alias(name) for name, c in keys.items()]
    return _combine(sets, named).groupBy(*keys).agg(
        F.coalesce(F.sum(F.bitmap_count("orders")), F.lit(0)).alias("orders"), *[F.sum(m).alias(m) for m in MEASURES]
    )


def sales_calendar(sets: DataFrame) -> DataFrame:
    """Completed sales per day, Monday-start week and month, and in all, from daily sets.

    ``period`` is 'day', 'week', 'month' or 'all', ``begins`` its first day (NULL
    for 'all' and for sales without a date).
    """
    periods = {"day": F.col("date"), "week": week_start("date"), "month": F.trunc("date", "month"), "all": F.lit(None).cast("date")}
    parts = [roll_up(sets, begins=begins).select(F.lit(period).alias("period"), "begins", "orders", *MEASURES) for period, begins in periods.items()]
    return reduce(DataFrame.union, parts)


SALES_CALENDAR_SQL = """
WITH done AS (SELECT * FROM order_lines WHERE order_status = 'completed'),
periods AS (
  SELECT 'day' AS period, order_date AS begins, * FROM done
  UNION ALL SELECT 'week', CAST(date_trunc('week', order_date) AS DATE), * FROM done
  UNION ALL SELECT 'month', CAST(date_trunc('month', order_date) AS DATE), * FROM done
  UNION ALL SELECT 'all', NULL, * FROM done)
SELECT period, begins, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(total_price) AS BIGINT) AS revenue, CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS profit
FROM periods GROUP BY 1, 2
"""
