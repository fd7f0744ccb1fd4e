"""Sales figures straight from uploaded exports, by the shop's own list of header names.

The list (``header_vocabulary``) names the headers that each field goes by, first
choice first. An export takes what it has: figures that need an absent column
are derived from others or left out. Header names are matched in one pass over the
uploads; records are then read by cell position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.dates import ascii_digits, parse_order_date
from bazaar.functions.expressions import CANCELLED, COMPLETED
from bazaar.operators.conform import COST_SHARE_OF_PRICE
from bazaar.sources.exports import read_export_rows, trim_headers

STATUS_WORDS = {"تکمیل شده": COMPLETED, "لغو شده": CANCELLED}
NO_VALUE = ("", "na", "n/a", "null", "-")


def _folded(name: str) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def match_fields(files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The header cell that each field of the list claims in each export.

    A field takes the first of its names that equals a header, at its leftmost
    place. Fields left over do the same with names that stand in a header as
    whole words, among headers that no field claimed by equality. Returns
    file_id, position, name, field, rank and match ('exact' or 'word').
    """
    # The list is kept by hand, a few names for each field of an order.
    names = vocabulary.select("field", F.col("position").alias("rank"), F.posexplode("aliases").alias("_choice", "_alias"))
    names = names.withColumn("_alias", _folded("_alias")).where("_alias <> ''")
    headers = trim_headers(files).select("file_id", "position", "name", _folded("name").alias("_header")).repartition("file_id")
    word = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.col("_alias"), F.lit(r"\E(?![\p{L}\p{N}])"))
    equal = F.col("_header") == F.col("_alias")
    found = headers.join(F.broadcast(names), equal | F.rlike("_header", word)).withColumn("_equal", equal)

    field, header = Window.partitionBy("file_id", "field"), Window.partitionBy("file_id", "position")
    place = F.struct("_choice", "position")
    found = found.withColumn("_exact", F.min(F.when(F.col("_equal"), place)).over(field))
    found = found.withColumn("_claimed", F.max(F.coalesce(F.col("_exact") == place, F.lit(False))).over(header))
    free = F.col("_exact").isNull() & ~F.col("_claimed")
    found = found.withColumn("_word", F.min(F.when(free, place)).over(field))
    return found.where(F.coalesce("_exact", "_word") == place).select(
        "file_id", "position", "name", "field", "rank", F.when(F.col("_equal"), "exact").otherwise("word").alias("match")
    )


def export_mapping_conflicts(files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Header cells that several fields claim or that only match by a whole word,
    for reviewing the layouts of new shop systems."""
    claims = match_fields(files, vocabulary).groupBy("file_id", "position", "name").agg(
        F.sort_array(F.collect_list(F.struct("rank", "field")))["field"].alias("fields"), F.min("match").alias("match")
    )
    return claims.where((F.size("fields") > 1) | (F.col("match") == "word"))


def upload_records(files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every record of every export: file_id, ``names`` of its fields and their ``values``.

    A header that several fields claim goes to the last of them in the list.
    Missing cells and words for "no value" are NULL.
    """
    owners = match_fields(files, vocabulary).groupBy("file_id", "position").agg(F.max(F.struct("rank", "field"))["field"].alias("field"))
    layout = owners.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("position", "field"))).alias("_layout"))

    def value(column: Column) -> Column:
        cell = F.get("cells", column["position"] - 1)
        return F.when(~F.lower(F.regexp_replace(cell, r"(?U)^\s+|\s+$", "")).isin(*NO_VALUE), cell)

    return read_export_rows(files).join(layout, "file_id", "left").select(
        "file_id",
        F.coalesce(F.col("_layout.field"), F.array().cast("array<string>")).alias("names"),
        F.coalesce(F.transform("_layout", value), F.array().cast("array<string>")).alias("values"),
    )


def upload_sales(records: DataFrame) -> DataFrame:
    """Typed sales of upload records, with quantity, price and cost derived where an export lacks them."""
    fields = F.map_from_arrays("names", "values")

    def has(name: str) -> Column:
        return F.array_contains("names", name)

    def text(name: str) -> Column:
        return F.try_element_at(fields, F.lit(name))

    def number(name: str) -> Column:
        digits = F.trim(ascii_digits(text(name)))
        return F.when(digits.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), digits.try_cast("double"))

    status = text("order_status")
    for word, meaning in STATUS_WORDS.items():
        status = F.when(text("order_status") == word, meaning).otherwise(status)
    typed = records.select(
        "file_id",
        *[text(c).alias(c) for c in ("order_id", "customer_phone")],
        *[has(c).alias(f"has_{c}") for c in ("order_id", "customer_phone", "order_status")],
        parse_order_date(text("order_date")).alias("date"),
        F.when(has("order_status"), status).otherwise(COMPLETED).alias("order_status"),
        F.when(has("quantity"), number("quantity")).otherwise(1.0).alias("quantity"),
        *[number(c).alias(c) for c in ("unit_price", "profit", "discount_pct")],
        number("total_price").alias("_total"), number("unit_cost").alias("_cost"),
        *[has(c).alias(f"_has_{c}") for c in ("total_price", "unit_cost", "unit_price")],
    )
    total = (
        F.when(F.col("_has_total_price"), F.col("_total"))
        .when(F.col("_has_unit_price"), F.col("unit_price") * F.col("quantity"))
        .otherwise(F.col("profit") + F.col("_cost") * F.col("quantity"))
    )
    cost = (
        F.when(F.col("_has_unit_cost"), F.col("_cost"))
        .when(F.col("_has_unit_price"), COST_SHARE_OF_PRICE * F.col("unit_price"))
        .otherwise(F.try_divide(F.col("total_price") - F.col("profit"), F.col("quantity")))
    )
    priced = typed.withColumn("total_price", total).withColumn("unit_cost", cost)
    return priced.withColumn("line_profit", F.col("total_price") - F.col("unit_cost") * F.col("quantity"))


def upload_kpi_cards(files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Headline figures of every export that has records.

    Without order numbers each completed record is an order, without customers
    each order is one, and without a status every record is completed.
    """
    done = F.coalesce(F.col("order_status") == COMPLETED, F.lit(False))
    discount = F.col("discount_pct")
    totals = upload_sales(upload_records(files, vocabulary)).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.when(done, F.col("total_price"))), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(done, F.col("line_profit"))), F.lit(0.0)).alias("total_profit"),
        F.when(F.first("has_order_id"), F.count_distinct(F.when(done, F.col("order_id")))).otherwise(F.count_if(done)).alias("total_orders"),
        F.when(F.first("has_customer_phone"), F.count_distinct(F.when(done, F.col("customer_phone")))).alias("_customers"),
        F.count_distinct("order_id").alias("_orders"),
        F.count_distinct(F.when(F.col("order_status") == CANCELLED, F.col("order_id"))).alias("_cancelled"),
        F.avg(F.when(done, F.when(discount > 1, discount / 100).otherwise(discount))).alias("mean_discount"),
    )
    return totals.select(
        "file_id", "records", "total_revenue", "total_profit", "total_orders",
        F.coalesce("_customers", "total_orders").alias("unique_customers"),
        F.coalesce(F.try_divide("total_revenue", "total_orders"), F.lit(0.0)).alias("avg_order_value"),
        F.when(F.col("total_revenue") > 0, F.round(100 * F.col("total_profit") / F.col("total_revenue"), 1)).otherwise(0.0).alias("profit_margin_pct"),
        F.coalesce(F.round(F.try_divide(100.0 * F.col("_cancelled"), F.col("_orders")), 1), F.lit(0.0)).alias("cancellation_rate"),
        "mean_discount",
    )


def merged_daily_sales(files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Completed sales per day over all exports together.

    Records repeated within an export count once. Days are read value by value,
    Persian or Gregorian; records without a readable day form one row.
    """
    records = upload_records(files, vocabulary).dropDuplicates(["file_id", "values"])
    per_export = upload_sales(records).where(F.col("order_status") == COMPLETED).groupBy("date", "file_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("total_price").alias("revenue"), F.sum("line_profit").alias("profit")
    )
    return per_export.groupBy("date").agg(
        F.count(F.lit(1)).alias("exports"), *[F.sum(c).alias(c) for c in ("records", "revenue", "profit")]
    )
