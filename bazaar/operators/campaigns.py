"""Return on ad spend and campaign profitability.

Sales and spend are each aggregated per campaign (and day) before they are
joined, which keeps the join one-to-one and prevents fan-out. Campaign names
compare as exact text, so a name in another case is another campaign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.expressions import fill_missing_columns, is_completed, line_profit, round_ratio


def _roas(revenue: str, spend: str):
    return F.when((F.col(spend) > 0) & F.col(revenue).isNotNull(), round_ratio(revenue, spend, 2))


def campaign_roas(order_lines: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Completed revenue against advertising spend per campaign.

    Campaigns found on only one side are kept; revenue, spend and purchases
    default to 0, while roas uses the values before defaulting, so it is NULL
    when spend is missing, not positive, or the campaign has no revenue.
    """
    order_lines = fill_missing_columns(order_lines)
    sales = (
        order_lines.where(is_completed())
        .groupBy(F.col("utm_campaign").alias("campaign"))
        .agg(F.sum("total_price").alias("_revenue"), F.count_distinct("order_id").alias("_purchases"))
    )
    spend = ad_spend.groupBy("campaign").agg(F.sum("spend").alias("_spend"))
    joined = sales.join(spend, "campaign", "full_outer")
    return joined.select(
        "campaign",
        F.coalesce("_revenue", F.lit(0)).cast("long").alias("revenue"),
        F.coalesce("_spend", F.lit(0)).cast("long").alias("spend"),
        F.coalesce("_purchases", F.lit(0)).cast("long").alias("purchases"),
        _roas("_revenue", "_spend").alias("roas"),
    ).orderBy(F.col("roas").desc_nulls_last(), F.col("campaign").asc_nulls_last())


CAMPAIGN_ROAS_SQL = """
WITH s AS (SELECT utm_campaign AS campaign, sum(total_price) AS revenue, count(DISTINCT order_id) AS purchases
           FROM order_lines WHERE order_status = 'completed' GROUP BY 1),
a AS (SELECT campaign, sum(spend) AS spend FROM ad_spend GROUP BY 1)
SELECT coalesce(s.campaign, a.campaign) AS campaign,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue, CAST(coalesce(spend, 0) AS BIGINT) AS spend,
       CAST(coalesce(purchases, 0) AS BIGINT) AS purchases,
       CASE WHEN spend > 0 AND revenue IS NOT NULL
            THEN sign(revenue) * ((200 * abs(CAST(revenue AS HUGEINT)) + spend) // (2 * spend)) / 100.0 END AS roas
FROM s FULL OUTER JOIN a ON s.campaign = a.campaign
ORDER BY roas DESC NULLS LAST, campaign NULLS LAST
"""


def daily_campaign_roas(order_lines: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Return on ad spend per day and campaign, keeping days with only sales or only spend."""
    sales = (
        order_lines.where(
            is_completed() & F.col("order_date").isNotNull() & F.col("utm_campaign").isNotNull()
        )
        .groupBy(F.col("order_date").alias("date"), F.col("utm_campaign").alias("campaign"))
        .agg(F.sum("total_price").alias("_revenue"), F.count_distinct("order_id").alias("_purchases"))
    )
    spend = ad_spend.groupBy("date", "campaign").agg(F.sum("spend").alias("_spend"))
    joined = sales.join(spend, ["date", "campaign"], "full_outer")
    return joined.select(
        "date",
        "campaign",
        F.coalesce("_revenue", F.lit(0)).cast("long").alias("revenue"),
        F.coalesce("_spend", F.lit(0)).cast("long").alias("spend"),
        F.coalesce("_purchases", F.lit(0)).cast("long").alias("purchases"),
        _roas("_revenue", "_spend").alias("roas"),
    ).orderBy("date", "campaign")


DAILY_CAMPAIGN_ROAS_SQL = """
WITH s AS (SELECT order_date AS date, utm_campaign AS campaign, sum(total_price) AS revenue,
                  count(DISTINCT order_id) AS purchases
           FROM order_lines WHERE order_status = 'completed' AND order_date IS NOT NULL
             AND utm_campaign IS NOT NULL GROUP BY 1, 2),
a AS (SELECT date, campaign, sum(spend) AS spend FROM ad_spend GROUP BY 1, 2)
SELECT coalesce(s.date, a.date) AS date, coalesce(s.campaign, a.campaign) AS campaign,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue, CAST(coalesce(spend, 0) AS BIGINT) AS spend,
       CAST(coalesce(purchases, 0) AS BIGINT) AS purchases,
       CASE WHEN spend > 0 AND revenue IS NOT NULL
            THEN sign(revenue) * ((200 * abs(CAST(revenue AS HUGEINT)) + spend) // (2 * spend)) / 100.0 END AS roas
FROM s FULL OUTER JOIN a ON s.date = a.date AND s.campaign = a.campaign
ORDER BY 1, 2
"""


def unprofitable_campaigns(order_lines: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Campaigns whose completed-sale profit does not cover their ad spend (net < 0)."""
    profit = (
        order_lines.where(is_completed() & F.col("utm_campaign").isNotNull())
        .groupBy(F.col("utm_campaign").alias("campaign"))
        .agg(F.sum(line_profit()).alias("_profit"))
    )
    spend = ad_spend.groupBy("campaign").agg(F.sum("spend").alias("_spend"))
    joined = profit.join(spend, "campaign", "full_outer").select(
        "campaign",
        F.coalesce("_profit", F.lit(0)).cast("long").alias("profit"),
        F.coalesce("_spend", F.lit(0)).cast("long").alias("spend"),
    )
    return (
        joined.withColumn("net", F.col("profit") - F.col("spend"))
        .where(F.col("net") < 0)
        .orderBy("net", "campaign")
    )


UNPROFITABLE_CAMPAIGNS_SQL = """
WITH p AS (SELECT utm_campaign AS campaign, sum(total_price - unit_cost * quantity) AS profit
           FROM order_lines WHERE order_status = 'completed' AND utm_campaign IS NOT NULL GROUP BY 1),
a AS (SELECT campaign, sum(spend) AS spend FROM ad_spend GROUP BY 1),
j AS (SELECT coalesce(p.campaign, a.campaign) AS campaign, CAST(coalesce(profit, 0) AS BIGINT) AS profit,
             CAST(coalesce(spend, 0) AS BIGINT) AS spend
      FROM p FULL OUTER JOIN a ON p.campaign = a.campaign)
SELECT campaign, profit, spend, profit - spend AS net FROM j WHERE profit - spend < 0 ORDER BY net, campaign
"""


def _name(column: str) -> Column:
    """A campaign or source name without surrounding spaces and case; blank is NULL."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def source_roas(order_lines: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Completed revenue against advertising spend per traffic source.

    Spend is recorded per campaign. It goes to the source that most order lines
    of the campaign name, or to the NULL row if none does, so no spend is lost.
    """
    named = order_lines.select(_name("utm_campaign").alias("campaign"), _name("utm_source").alias("utm_source"))
    counted = named.where("campaign IS NOT NULL AND utm_source IS NOT NULL").groupBy("campaign", "utm_source").count()
    source = counted.groupBy("campaign").agg(F.min(F.struct(-F.col("count"), "utm_source"))["utm_source"].alias("utm_source"))
    spend = ad_spend.groupBy(_name("campaign").alias("campaign")).agg(F.sum("spend").alias("spend")).join(source, "campaign", "left")
    sales = (
        order_lines.where(is_completed())
        .groupBy(_name("utm_source").alias("utm_source"))
        .agg(F.sum("total_price").alias("revenue"), F.count_distinct("order_id").alias("purchases"))
    )
    totals = sales.unionByName(spend.select("utm_source", "spend"), allowMissingColumns=True).groupBy("utm_source").agg(
        *[F.sum(c).alias(c) for c in ("revenue", "spend", "purchases")]
    )
    return totals.select(
        "utm_source",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("revenue", "spend", "purchases")],
        F.when(F.col("utm_source").isNotNull(), _roas("revenue", "spend")).alias("roas"),
    )


SOURCE_ROAS_SQL = """
WITH l AS (SELECT *, nullif(lower(trim(utm_campaign)), '') AS c, nullif(lower(trim(utm_source)), '') AS s FROM order_lines),
n AS (SELECT c, s, row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, s) AS place
      FROM l WHERE c IS NOT NULL AND s IS NOT NULL GROUP BY c, s),
sp AS (SELECT n.s, sum(a.spend) AS spend
       FROM ad_spend a LEFT JOIN n ON n.c = lower(trim(a.campaign)) AND n.place = 1 GROUP BY 1),
sa AS (SELECT s, sum(total_price) AS revenue, count(DISTINCT order_id) AS purchases
       FROM l WHERE order_status = 'completed' GROUP BY 1)
SELECT coalesce(sa.s, sp.s) AS utm_source, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(spend, 0) AS BIGINT) AS spend, coalesce(purchases, 0) AS purchases,
       CASE WHEN spend > 0 AND coalesce(sa.s, sp.s) IS NOT NULL
            THEN ((200 * CAST(revenue AS HUGEINT) + CAST(spend AS HUGEINT)) // (2 * CAST(spend AS HUGEINT))) / 100.0 END AS roas
FROM sa FULL JOIN sp ON sa.s IS NOT DISTINCT FROM sp.s
"""
