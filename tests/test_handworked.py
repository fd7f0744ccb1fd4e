"""A six-line shop worked out by hand, through every analysis."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaar.operators import alerts, campaigns, funnel, metrics, products

# A made-up shop: five orders, six lines, three customers, one cancelled and one refunded order.
LINES = [
    (1, "2023-09-23", "c1", "A", "x", 2, 100, 60, 200, 0.0, "g_brand", "completed"),
    (1, "2023-09-23", "c1", "B", "y", 1, 180, 100, 180, 0.1, "g_brand", "completed"),
    (2, "2023-09-24", "c2", "A", "x", 1, 50, 60, 50, 0.5, "direct", "completed"),
    (3, "2023-09-25", "c1", "C", "y", 1, 140, 70, 140, 0.3, "g_brand", "completed"),
    (4, "2023-09-25", "c3", "B", "y", 1, 80, 100, 80, 0.6, "g_generic", "cancelled"),
    (5, "2023-09-30", "c2", "C", "y", 1, 200, 70, 200, 0.0, "g_brand", "refunded"),
]
SCHEMA = (
    "order_id long, order_date date, customer_phone string, product_name string, category string, "
    "quantity long, unit_price long, unit_cost long, total_price long, discount_pct double, "
    "utm_campaign string, order_status string"
)


@pytest.fixture(scope="module")
def shop(spark):
    rows = [(r[0], dt.date.fromisoformat(r[1]), *r[2:]) for r in LINES]
    lines = spark.createDataFrame(rows, SCHEMA)
    traffic = spark.createDataFrame(
        [(dt.date(2023, 9, 23), "g_brand", 100, 60, 20, 2)],
        "date date, utm_campaign string, sessions long, product_page_views long, add_to_cart long, begin_checkout long",
    )
    spend = spark.createDataFrame(
        [(dt.date(2023, 9, 23), "g_brand", 200), (dt.date(2023, 9, 23), "g_generic", 100)],
        "date date, campaign string, spend long",
    )
    return lines, traffic, spend


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpis(shop):
    lines, _, _ = shop
    assert rows(metrics.kpi_summary(lines)) == [(3, 570, 220, 143.0, 190.0, 2)]
    assert rows(metrics.kpi_cards(lines)) == [(570, 220, 3, 2, 190.0, 38.6, 20.0)]


def test_funnels(shop):
    lines, traffic, _ = shop
    assert rows(funnel.funnel_counts(traffic, lines)) == [
        ("Sessions", 100), ("Product Views", 60), ("Add to Cart", 20), ("Purchases", 3), ("Begin Checkout", 2)
    ]
    conv = rows(funnel.funnel_conversion(traffic, lines))
    assert [r[2] for r in conv] == [100, 60, 20, 2, 5]
    assert [r[3] for r in conv] == [100.0, 60.0, 33.3, 10.0, 250.0]
    assert rows(funnel.funnel_overall(traffic, lines)) == [(100, 5, 5.0)]
    assert rows(funnel.status_funnel(lines)) == [("Completed", 3), ("Cancelled", 1), ("Refunded", 1)]


def test_roas(shop):
    lines, _, spend = shop
    got = {r[0]: r[1:] for r in rows(campaigns.campaign_roas(lines, spend))}
    assert got == {"g_brand": (520, 200, 2, 2.6), "direct": (50, 0, 1, None), "g_generic": (0, 100, 0, None)}


def test_pareto_and_products(shop):
    lines, _, _ = shop
    pareto = rows(products.product_pareto(lines))
    assert [(r[1], r[4], r[6], r[7]) for r in pareto] == [
        ("B", 80, 36.4, 36.4), ("A", 70, 31.8, 100.0), ("C", 70, 31.8, 100.0)
    ]
    scatter = {r[0]: r[1:] for r in rows(products.product_revenue_profit(lines))}
    assert scatter == {"B": (180, 80, 1), "A": (250, 70, 2), "C": (140, 70, 1)}


def test_losses_and_alerts(shop):
    lines, _, _ = shop
    assert rows(alerts.loss_products(lines)) == [("A", 10, 1), ("B", 20, 1)]
    assert rows(alerts.loss_alerts(lines)) == [
        (1, "below_cost", 2, 30, None), (2, "heavy_discount", 2, None, None), (3, "high_cancellation", None, None, 33.3)
    ]
    assert rows(alerts.cancellation_alert(lines, threshold=0.5)) == []
    empty = lines.limit(0)
    assert rows(alerts.loss_alerts(empty)) == []
