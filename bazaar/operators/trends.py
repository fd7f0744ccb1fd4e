"""Sales over time: per day, Monday-start week, week and category, Persian month.

Each trend is one grouped aggregate of completed lines. The distinct order
count plans as a two-level aggregate (first by period and order, then by
period), with partial aggregation before every shuffle, so a busy day does not
end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import fill_missing_columns, is_completed, line_profit, week_start, with_persian_month


def _period_totals(order_lines: DataFrame, keys: list[Column]) -> DataFrame:
    order_lines = fill_missing_columns(order_lines)
    done = order_lines.where(is_completed())
    return done.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_price").alias("revenue"),
        F.sum(line_profit()).alias("profit"),
    )


def daily_trend(order_lines: DataFrame) -> DataFrame:
    """Completed orders, revenue and profit per order_date, ascending (NULL last)."""
    out = _period_totals(order_lines, [F.col("order_date").alias("date")])
    return out.orderBy(F.col("date").asc_nulls_last())


DAILY_TREND_SQL = """
SELECT order_date AS date, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS BIGINT) AS revenue,
       CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS profit
FROM order_lines WHERE order_status = 'completed'
GROUP BY order_date ORDER BY order_date NULLS LAST
"""


def weekly_trend(order_lines: DataFrame) -> DataFrame:
    """Completed orders, revenue and profit per Monday-start week."""
    out = _period_totals(order_lines, [week_start().alias("week")])
    return out.orderBy(F.col("week").asc_nulls_last())


WEEKLY_TREND_SQL = """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS BIGINT) AS revenue,
       CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS profit
FROM order_lines WHERE order_status = 'completed'
GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def weekly_category_trend(order_lines: DataFrame) -> DataFrame:
    """Completed orders, revenue and profit per Monday-start week and category."""
    out = _period_totals(order_lines, [week_start().alias("week"), F.col("category")])
    return out.orderBy(F.col("week").asc_nulls_last(), F.col("category").asc_nulls_last())


WEEKLY_CATEGORY_TREND_SQL = """
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week, category,
       count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS BIGINT) AS revenue,
       CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS profit
FROM order_lines WHERE order_status = 'completed'
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def jalali_monthly_trend(order_lines: DataFrame) -> DataFrame:
    """Completed orders, revenue and profit per Persian calendar month ('YYYY-MM')."""
    dated = with_persian_month(order_lines.where(is_completed()), "order_date", "month")
    out = _period_totals(dated, [F.col("month")])
    return out.orderBy(F.col("month").asc_nulls_last())


# The Persian month is found from the day number with the same arithmetic
# calendar: year start 365(y-1) + floor((8y+21)/33) - 492268 days after 1970-01-01.
JALALI_MONTHLY_TREND_SQL = """
WITH d AS (
  SELECT *, CAST(order_date - DATE '1970-01-01' AS BIGINT) AS e FROM order_lines
  WHERE order_status = 'completed'),
g AS (SELECT *, CAST(floor((e + 492268) / 365.24219) AS BIGINT) + 1 AS y0 FROM d),
y AS (
  SELECT *, CASE
      WHEN e < 365 * (y0 - 1) + floor((8 * y0 + 21) / 33) + 1 - 492269 THEN y0 - 1
      WHEN e >= 365 * y0 + floor((8 * (y0 + 1) + 21) / 33) + 1 - 492269 THEN y0 + 1
      ELSE y0 END AS py
  FROM g),
m AS (
  SELECT *, e - CAST(365 * (py - 1) + floor((8 * py + 21) / 33) + 1 - 492269 AS BIGINT) AS doy FROM y)
SELECT CASE WHEN order_date IS NOT NULL THEN
         printf('%04d-%02d', py, CASE WHEN doy < 186 THEN doy // 31 + 1 ELSE (doy - 186) // 30 + 7 END)
       END AS month,
       count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS BIGINT) AS revenue,
       CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS profit
FROM m GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def hourly_sales(order_lines: DataFrame) -> DataFrame:
    """Completed orders, lines and revenue per ISO weekday (1 = Monday) and order hour.

    Lines without a date or hour form their own group (NULL weekday or hour).
    """
    done = order_lines.where(is_completed())
    weekday = (F.weekday("order_date") + 1).cast("int").alias("weekday")
    out = done.groupBy(weekday, F.col("order_hour").alias("hour")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").alias("revenue"),
    )
    return out.orderBy(F.col("weekday").asc_nulls_last(), F.col("hour").asc_nulls_last())


HOURLY_SALES_SQL = """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, order_hour AS hour, count(DISTINCT order_id) AS orders,
       count(*) AS lines, CAST(sum(total_price) AS BIGINT) AS revenue
FROM order_lines WHERE order_status = 'completed'
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""
