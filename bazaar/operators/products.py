"""Product profitability: Pareto shares, scatter and treemap data, top-k lists,
and catalog products that never sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.expressions import fill_missing_columns, is_completed, line_profit, round_ratio
from bazaar.functions.ranking import cumulative_at_or_above


def product_profit(order_lines: DataFrame) -> DataFrame:
    """Per (category, product_name) over completed lines: quantity, revenue,
    profit and distinct orders. NULL names and categories form their own groups."""
    order_lines = fill_missing_columns(order_lines)
    done = order_lines.where(is_completed())
    return done.groupBy("category", "product_name").agg(
        F.sum("quantity").alias("total_qty"),
        F.sum("total_price").alias("revenue"),
        F.sum(line_profit()).alias("profit"),
        F.count_distinct("order_id").alias("order_count"),
    )


def product_pareto(order_lines: DataFrame) -> DataFrame:
    """Profit per product with its share of total profit and cumulative share.

    The cumulative share of a product is the profit of all products earning at
    least as much, so tied products share one value. Loss-making products can
    push it above 100 before it comes back to 100. Largest profit first.
    """
    groups = product_profit(order_lines)
    with_cum = cumulative_at_or_above(groups, "profit", "_cum")
    total = groups.agg(F.sum("profit").alias("_total"))
    shares = with_cum.crossJoin(F.broadcast(total)).select(
        "category",
        "product_name",
        "total_qty",
        "revenue",
        "profit",
        "order_count",
        F.when(F.col("_total") != 0, round_ratio("profit", "_total", 1, 100)).alias("profit_pct"),
        F.when(F.col("_total") != 0, round_ratio("_cum", "_total", 1, 100)).alias("cumulative_profit_pct"),
    )
    return shares.orderBy(
        F.col("profit").desc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    )


PRODUCT_PARETO_SQL = """
WITH g AS (
  SELECT category, product_name, CAST(sum(quantity) AS BIGINT) AS total_qty,
         CAST(sum(total_price) AS BIGINT) AS revenue,
         CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS profit,
         count(DISTINCT order_id) AS order_count
  FROM order_lines WHERE order_status = 'completed' GROUP BY 1, 2),
w AS (
  SELECT *, CAST(sum(profit) OVER () AS HUGEINT) AS t,
         CAST(sum(profit) OVER (ORDER BY profit DESC NULLS LAST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HUGEINT) AS c
  FROM g)
SELECT category, product_name, total_qty, revenue, profit, order_count,
       CASE WHEN t <> 0 AND profit IS NOT NULL
            THEN sign(profit) * sign(t) * ((2000 * abs(CAST(profit AS HUGEINT)) + abs(t)) // (2 * abs(t))) / 10.0 END
         AS profit_pct,
       CASE WHEN t <> 0 THEN sign(c) * sign(t) * ((2000 * abs(c) + abs(t)) // (2 * abs(t))) / 10.0 END
         AS cumulative_profit_pct
FROM w ORDER BY profit DESC NULLS LAST, category NULLS LAST, product_name NULLS LAST
"""


def top_products_by_profit(order_lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most profitable products of the Pareto view, shares computed over all."""
    pareto = product_pareto(order_lines)
    top = pareto.limit(k)
    order = Window.orderBy(
        F.col("profit").desc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    )
    # The window runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


TOP_PRODUCTS_BY_PROFIT_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY profit DESC NULLS LAST, category NULLS LAST, "
    "product_name NULLS LAST) AS INTEGER) AS rank FROM ("
    + PRODUCT_PARETO_SQL
    + ") p ORDER BY rank LIMIT 20"
)


def product_revenue_profit(order_lines: DataFrame) -> DataFrame:
    """Revenue, profit and completed line count per product (scatter data)."""
    order_lines = fill_missing_columns(order_lines)
    done = order_lines.where(is_completed())
    out = done.groupBy("product_name").agg(
        F.sum("total_price").alias("total_revenue"),
        F.sum(line_profit()).alias("total_profit"),
        F.count(F.lit(1)).alias("units_sold"),
    )
    return out.orderBy(F.col("total_profit").desc_nulls_last(), F.col("product_name").asc_nulls_last())


PRODUCT_REVENUE_PROFIT_SQL = """
SELECT product_name, CAST(sum(total_price) AS BIGINT) AS total_revenue,
       CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS total_profit,
       count(*) AS units_sold
FROM order_lines WHERE order_status = 'completed'
GROUP BY 1 ORDER BY total_profit DESC NULLS LAST, product_name NULLS LAST
"""


def product_revenue(order_lines: DataFrame) -> DataFrame:
    """Revenue and completed line count per product (treemap data)."""
    order_lines = fill_missing_columns(order_lines)
    done = order_lines.where(is_completed())
    out = done.groupBy("product_name").agg(
        F.sum("total_price").alias("revenue"),
        F.count(F.lit(1)).alias("items_sold"),
    )
    return out.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last())


PRODUCT_REVENUE_SQL = """
SELECT product_name, CAST(sum(total_price) AS BIGINT) AS revenue, count(*) AS items_sold
FROM order_lines WHERE order_status = 'completed'
GROUP BY 1 ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST
"""


def _ranked_top(df: DataFrame, k: int, measure: str) -> DataFrame:
    order = [F.col(measure).desc_nulls_last(), F.col("product_name").asc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products_by_revenue(order_lines: DataFrame, k: int = 50) -> DataFrame:
    """The k products with the highest completed revenue, ranked from 1."""
    top = _ranked_top(product_revenue(order_lines), k, "revenue")
    return top.select("rank", "product_name", "revenue", "items_sold")


TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST) AS INTEGER) AS rank,
       product_name, revenue, items_sold
FROM (SELECT product_name, CAST(sum(total_price) AS BIGINT) AS revenue, count(*) AS items_sold
      FROM order_lines WHERE order_status = 'completed' GROUP BY 1)
ORDER BY rank LIMIT 50
"""


def top_revenue_profit(order_lines: DataFrame, k: int = 100) -> DataFrame:
    """The k most profitable products with revenue and completed line count."""
    top = _ranked_top(product_revenue_profit(order_lines), k, "total_profit")
    return top.select("rank", "product_name", "total_revenue", "total_profit", "units_sold")


TOP_REVENUE_PROFIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC NULLS LAST, product_name NULLS LAST) AS INTEGER)
         AS rank, product_name, total_revenue, total_profit, units_sold
FROM (SELECT product_name, CAST(sum(total_price) AS BIGINT) AS total_revenue,
             CAST(sum(total_price - unit_cost * quantity) AS BIGINT) AS total_profit, count(*) AS units_sold
      FROM order_lines WHERE order_status = 'completed' GROUP BY 1)
ORDER BY rank LIMIT 100
"""


def unsold_products(product_catalog: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Catalog products with no completed line of exactly the same name.

    An anti join: the completed line names are reduced to distinct values
    first, and the planner may broadcast the smaller side.
    """
    sold = order_lines.where(is_completed()).select("product_name").where(
        F.col("product_name").isNotNull()
    ).distinct()
    return product_catalog.join(sold, "product_name", "left_anti").select(
        "product_name", "category", "launched_on"
    )


UNSOLD_PRODUCTS_SQL = """
SELECT product_name, category, launched_on FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM order_lines o
                  WHERE o.order_status = 'completed' AND o.product_name = c.product_name)
"""


def bought_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of products in the same completed order, with how much more often
    they meet than by chance (lift).

    Every pair counts, however rare. An order holds a product or doesn't, so
    quantities and repeated lines make no difference.
    """
    items = order_lines.where(is_completed() & F.col("product_name").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "product_name").distinct()
    others = items.withColumnRenamed("product_name", "product_b")
    pairs = (
        items.withColumnRenamed("product_name", "product_a")
        .join(others, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    per_product = items.groupBy("product_name").agg(F.count(F.lit(1)).alias("_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    total = items.agg(F.count_distinct("order_id").alias("_all"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("_all") / by_chance).alias("lift"),
    )


BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_name AS p FROM order_lines
           WHERE order_status = 'completed' AND product_name IS NOT NULL AND order_id IS NOT NULL),
n AS (SELECT p, count(*) AS orders FROM i GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(na.orders) AS orders_a,
       any_value(nb.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM i) / (any_value(na.orders) * any_value(nb.orders)) AS lift
FROM i a JOIN i b ON a.order_id = b.order_id AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY 1, 2
"""
