"""Order sets: counts stay exact when groups and loads are joined."""

from __future__ import annotations

from conftest import assert_same_rows, data_dir, spark_rows
from pyspark.sql import functions as F

from bazaar.functions.expressions import discount_band, week_start
from bazaar.operators import metrics, trends
from bazaar.operators.order_sets import merge_sets, order_sets, roll_up
from bazaar.sources import tables


def test_loads_add_up_to_the_whole(spark):
    lines = tables.order_lines(spark, data_dir("sf0.01"))
    # Lines of one order fall into both loads.
    first = F.coalesce(F.pmod("line_no", F.lit(2)) == 0, F.lit(False))
    sets = merge_sets(order_sets(lines.where(first)), order_sets(lines.where(~first)))
    weeks = roll_up(sets, week=week_start("date")).drop("lines")
    assert_same_rows(spark_rows(weeks), spark_rows(trends.weekly_trend(lines)))
    days = roll_up(sets, date=F.col("date")).drop("lines")
    assert_same_rows(spark_rows(days), spark_rows(trends.daily_trend(lines)))
    total = roll_up(sets).first()
    kpis = metrics.kpi_summary(lines).first()
    assert (total.orders, total.revenue, total.profit) == (kpis.total_orders, kpis.total_revenue, kpis.total_profit)


def test_other_groups_and_odd_order_numbers(spark):
    lines = tables.order_lines(spark, data_dir("odd"))
    bands = order_sets(lines, date=F.col("order_date"), discount_range=discount_band())
    found = roll_up(bands, discount_range=F.col("discount_range")).drop("lines")
    assert_same_rows(spark_rows(found), spark_rows(metrics.discount_impact(lines)))
    numbers = [None, 0, 1, -1, 32768, 32769, -32768, 2**62, 1]
    made_up = spark.createDataFrame([(n, "completed", 5) for n in numbers], "order_id long, order_status string, total_price long")
    total = roll_up(order_sets(made_up, shop=F.lit("a"))).first()
    assert (total.orders, total.lines, total.revenue) == (7, 9, 45)
    assert roll_up(order_sets(made_up.where("false"), shop=F.lit("a")), shop=F.col("shop")).count() == 0
