"""Declared schemas of the tables the package reads.

Money is in integer Rials; timestamps are local wall-clock time without a
zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_LINES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("order_datetime", TimestampNTZType()),
        StructField("order_date", DateType()),
        StructField("order_hour", IntegerType()),
        StructField("customer_phone", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("quantity", LongType()),
        StructField("unit_price", LongType()),
        StructField("unit_cost", LongType()),
        StructField("total_price", LongType()),
        StructField("discount_pct", DoubleType()),
        StructField("device", StringType()),
        StructField("utm_campaign", StringType()),
        StructField("utm_source", StringType()),
        StructField("order_status", StringType()),
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

CAMPAIGN_TRAFFIC = StructType(
    [
        StructField("date", DateType()),
        StructField("utm_campaign", StringType()),
        StructField("sessions", LongType()),
        StructField("product_page_views", LongType()),
        StructField("add_to_cart", LongType()),
        StructField("begin_checkout", LongType()),
    ]
)

AD_SPEND = StructType(
    [
        StructField("date", DateType()),
        StructField("campaign", StringType()),
        StructField("spend", LongType()),
    ]
)

PRODUCT_CATALOG = StructType(
    [
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("list_price", LongType()),
        StructField("unit_cost", LongType()),
        StructField("launched_on", DateType()),
    ]
)

EXPORT_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("uploaded_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

HEADER_VOCABULARY = StructType(
    [
        StructField("field", StringType()),
        StructField("position", IntegerType()),
        StructField("aliases", ArrayType(StringType())),
    ]
)

TABLES = {
    "order_lines": ORDER_LINES,
    "campaign_traffic": CAMPAIGN_TRAFFIC,
    "ad_spend": AD_SPEND,
    "product_catalog": PRODUCT_CATALOG,
    "export_files": EXPORT_FILES,
    "header_vocabulary": HEADER_VOCABULARY,
}

# Key of one order line; the newest load of a key is the current version.
LINE_KEY = ("order_id", "line_no")
