"""Data quality of the order-line table: validation with quarantine, current
versions of reloaded lines, duplicate removal within a file, and late loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.functions.expressions import CANCELLED, COMPLETED, PENDING, REFUNDED
from bazaar.schema import LINE_KEY, ORDER_LINES
from bazaar.sources.versions import VersionedTable, parts_of

# Statuses a valid line may carry, compared as exact text.
VALID_STATUSES = (COMPLETED, CANCELLED, REFUNDED, PENDING)


def _validation_reason() -> Column:
    product = F.col("product_name")
    quantity = F.col("quantity")
    discount = F.col("discount_pct")
    return (
        F.when(F.col("order_date").isNull(), "missing_date")
        .when(product.isNull() | (F.trim(product) == ""), "missing_product")
        .when(quantity.isNull() | (quantity <= 0), "bad_quantity")
        .when(F.col("total_price").isNull(), "missing_price")
        .when(discount.isNull() | (discount < 0) | (discount > 1), "bad_discount")
        .when(~F.coalesce(F.col("order_status").isin(*VALID_STATUSES), F.lit(False)), "bad_status")
    )


def with_validation(order_lines: DataFrame) -> DataFrame:
    """Order lines with ``reason``: the first rule a row fails, NULL when it passes."""
    return order_lines.withColumn("reason", _validation_reason())


def validate_order_lines(order_lines: DataFrame) -> DataFrame:
    """One row per failing input row with the first rule it fails.

    Rules in order: missing_date, missing_product (NULL or blank), bad_quantity
    (NULL or not above 0), missing_price, bad_discount (NULL or outside 0..1),
    bad_status (not exactly completed, cancelled, refunded or pending).
    """
    checked = with_validation(order_lines)
    return checked.where(F.col("reason").isNotNull()).select("order_id", "line_no", "ingested_at", "reason")


VALIDATE_ORDER_LINES_SQL = """
SELECT order_id, line_no, ingested_at, reason FROM (
  SELECT *, CASE
    WHEN order_date IS NULL THEN 'missing_date'
    WHEN product_name IS NULL OR trim(product_name, ' ') = '' THEN 'missing_product'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN total_price IS NULL THEN 'missing_price'
    WHEN discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 1 THEN 'bad_discount'
    WHEN order_status IS NULL OR order_status NOT IN ('completed', 'cancelled', 'refunded', 'pending')
      THEN 'bad_status'
  END AS reason FROM order_lines)
WHERE reason IS NOT NULL
"""


@dataclass(frozen=True)
class ValidationResult:
    clean_path: str
    quarantine_path: str
    counts: DataFrame


def split_valid_lines(order_lines: DataFrame, clean_path: str, quarantine_path: str) -> ValidationResult:
    """Write passing rows unchanged to ``clean_path`` and failing rows with their
    reason to ``quarantine_path`` (both Parquet, both new paths: existing data
    is never replaced); return failures per reason.

    Rows are checked once for each output, which costs less than storing all of
    them in between.
    """
    checked = with_validation(order_lines)
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    spark = order_lines.sparkSession
    counts = spark.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return ValidationResult(clean_path, quarantine_path, counts)


# --- current version of each line ---------------------------------------------

_VERSION = ("ingested_at", "source_file")


def latest_versions(order_lines: DataFrame) -> DataFrame:
    """Keep the newest load of each (order_id, line_no).

    Newest means greatest ingested_at, then greatest source_file; among rows
    still tied one is kept, chosen by a hash of its other columns so that the
    choice never depends on partitioning and re-applying a load changes
    nothing. ``max_by`` compares only that short ordering key and combines
    partial results before the shuffle.
    """
    others = [c for c in order_lines.columns if c not in LINE_KEY]
    rest = [c for c in others if c not in _VERSION]
    version = F.struct(*[F.col(c) for c in _VERSION], F.xxhash64(*[F.col(c) for c in rest]).alias("_h"))
    newest = order_lines.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*[F.col(c) for c in others]), version).alias("_row"))
    flat = newest.select(*LINE_KEY, "_row.*")
    return flat.select(*order_lines.columns)


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """The current order-line table: one row per line, every column unchanged."""
    return latest_versions(order_lines)


CURRENT_ORDER_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_no
                               ORDER BY ingested_at DESC, source_file DESC) AS rn
  FROM order_lines)
WHERE rn = 1
"""


# Order numbers kept together in one part of the current-lines table.
ORDERS_PER_PART = 5_000_000


def upsert_current_lines(updates: DataFrame, table_path: str, orders_per_part: int = ORDERS_PER_PART) -> None:
    """Merge a load of order lines into the current-lines table at ``table_path``.

    The table is partitioned by order_date within parts by order number. A line always belongs to the
    same part, whatever a later load changes about it, so only the parts of the
    load's orders are read and replaced. A row never replaces a newer version of
    its line, so applying the same load again leaves the table unchanged.
    """
    table = VersionedTable(updates.sparkSession, table_path, ORDER_LINES, ["order_date"])
    part = F.floor(F.col("order_id") / orders_per_part)
    updates = updates.select(*ORDER_LINES.fieldNames())
    if not table.exists():
        table.replace(latest_versions(updates), part)
        return
    touched = parts_of(updates, part)
    table.replace(latest_versions(table.read(touched).unionByName(updates)), part, touched)


def read_current_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of the current-lines table."""
    return VersionedTable(spark, table_path, ORDER_LINES, ["order_date"]).read()


# --- duplicates within a file ---------------------------------------------------


def dedupe_within_files(order_lines: DataFrame) -> DataFrame:
    """Order lines with rows identical in every column kept once, and ``copies``,
    how often each stood there.

    source_file is a column, so only repeats within one file go; the same line
    loaded from two files stays twice. Rows are placed by their content before
    they are counted: few repeat, so counting them where they are read would
    only hold almost all rows of a task in memory.
    """
    placed = order_lines.repartition(*order_lines.columns)
    return placed.groupBy(*order_lines.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_report(deduplicated: DataFrame) -> DataFrame:
    """Per source_file: rows in, distinct rows out, and rows removed.

    Takes the deduplicated lines with their ``copies``, so the loads themselves
    aren't read again.
    """
    counts = deduplicated.groupBy("source_file").agg(F.sum("copies").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"))
    return counts.withColumn("removed", F.col("rows_in") - F.col("rows_out")).orderBy("source_file")


DEDUPE_REPORT_SQL = """
WITH i AS (SELECT source_file, count(*) AS rows_in FROM order_lines GROUP BY 1),
o AS (SELECT source_file, count(*) AS rows_out FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT i.source_file, rows_in, rows_out, rows_in - rows_out AS removed
FROM i JOIN o ON i.source_file IS NOT DISTINCT FROM o.source_file ORDER BY 1
"""


def write_deduplicated(order_lines: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated lines to ``path`` (a new path) and return them as written."""
    dedupe_within_files(order_lines).write.parquet(path)
    return order_lines.sparkSession.read.parquet(path)


# --- late arrivals ----------------------------------------------------------------


def late_arrivals_report(order_lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per load day: lines loaded, lines at least ``late_after_days`` days after
    their order date, undated lines and the longest delay in days."""
    load_day = F.to_date(F.col("ingested_at"))
    delay = F.datediff(load_day, F.col("order_date"))
    lines = order_lines.select(load_day.alias("load_day"), delay.alias("_delay"), F.col("order_date"))
    return (
        lines.groupBy("load_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") >= late_after_days, True)).alias("late_rows"),
            F.count(F.when(F.col("order_date").isNull(), True)).alias("undated_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
        .orderBy("load_day")
    )


LATE_ARRIVALS_REPORT_SQL = """
SELECT CAST(ingested_at AS DATE) AS load_day, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', order_date, CAST(ingested_at AS DATE)) >= 2) AS late_rows,
       count(*) FILTER (WHERE order_date IS NULL) AS undated_rows,
       CAST(max(date_diff('day', order_date, CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM order_lines GROUP BY 1 ORDER BY 1
"""


def order_status_history(order_lines: DataFrame) -> DataFrame:
    """The periods in which each order line had one status, across repeated loads.

    A period lasts from the load that brought the status to the load that
    changed it. Of rows of one load time, the greatest source file counts, then
    the greatest status. NULL is a status of its own.
    """
    line = list(LINE_KEY)
    # Placed by line once: grouping and both windows keep that partitioning.
    versions = order_lines.repartition(*line).groupBy(*line, "ingested_at").agg(
        F.max(F.struct("source_file", "order_status"))["order_status"].alias("order_status")
    )
    loads = Window.partitionBy(*line).orderBy("ingested_at")
    changes = versions.select(
        "*", F.lag("order_status").over(loads).alias("previous_status"), F.row_number().over(loads).alias("_number")
    ).where((F.col("_number") == 1) | ~F.col("order_status").eqNullSafe(F.col("previous_status")))
    return changes.select(
        *line, F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(loads).alias("valid_to"),
        "order_status", "previous_status",
    )


ORDER_STATUS_HISTORY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY order_id, line_no, ingested_at
                                        ORDER BY source_file DESC NULLS LAST, order_status DESC NULLS LAST) AS place
           FROM order_lines),
v AS (SELECT *, lag(order_status) OVER w AS previous_status, row_number() OVER w AS number
      FROM r WHERE place = 1 WINDOW w AS (PARTITION BY order_id, line_no ORDER BY ingested_at))
SELECT order_id, line_no, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY order_id, line_no ORDER BY ingested_at) AS valid_to,
       order_status, previous_status
FROM v WHERE number = 1 OR order_status IS DISTINCT FROM previous_status
"""
