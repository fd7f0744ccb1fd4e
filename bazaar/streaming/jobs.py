"""Incremental jobs: tables kept current as order lines and export files arrive.

Every job reads its input as a file stream with a checkpoint folder, so after
a stop it resumes with the files it has not processed. Results are written
after each micro-batch in a way that makes replaying a batch harmless:

- The current-lines table is upserted with "newest version wins", so a
  replayed batch changes nothing.
- Aggregates keep their running state in Spark's state store and emit, per
  micro-batch, the complete new values of the keys that changed ("update"
  mode). Those rows replace the rows of the same key in the result table, so
  writing the same values twice is the same as writing them once.
- Tables are versioned: a write that fails part way leaves the last complete
  version in place, and the restarted job continues from it.

Exact distinct order counts cannot be kept by a streaming aggregate directly.
They are kept as one state row per (group, order) holding that order's sums,
merged into a pairs table; a group's result is then recomputed from the pairs
of the groups the batch touched only. No watermark is used: a line loaded
weeks late still updates its day, so the state grows with the number of
distinct orders (a RocksDB state store is the setting for large tables).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from bazaar.functions.expressions import CANCELLED, REFUNDED, is_completed, line_profit, round_ratio
from bazaar.operators.conform import ingest_export_files
from bazaar.operators.vocabulary import CANONICAL_NAMES, Vocabulary
from bazaar.operators.quality import read_current_lines, upsert_current_lines
from bazaar.schema import AD_SPEND, EXPORT_FILES, ORDER_LINES
from bazaar.session import table_path, work_folder
from bazaar.sources.exports import log_unusable, scan_export_files
from bazaar.sources.tables import header_names, read_table
from bazaar.sources.versions import VersionedTable, parts_of
from bazaar.streaming.sources import read_stream, run_until_caught_up


# Parts of the per-order state, by a hash of the group.
GROUP_PARTS = 64


def _replace_rows(updates: DataFrame, path: str, schema: StructType, key: str) -> None:
    """Replace the rows of a result table (one row per ``key``) by the batch's
    complete new values; other rows stay. Doing it twice changes nothing."""
    table = VersionedTable(updates.sparkSession, path, schema)
    old = table.read()
    kept = old.join(updates.select(F.col(key).alias("_key")), old[key].eqNullSafe(F.col("_key")), "left_anti")
    table.replace(kept.unionByName(updates.select(*schema.fieldNames())), F.lit(0))


def _merge_pairs(batch: DataFrame, path: str, schema: StructType, group: str) -> DataFrame:
    """Upsert per-(group, order) state rows, the row from the latest batch wins;
    return all pairs of the groups that the batch touched."""
    table = VersionedTable(batch.sparkSession, path, schema)
    part = F.pmod(F.xxhash64(group), F.lit(GROUP_PARTS))
    touched = parts_of(batch, part)
    candidates = table.read(touched).unionByName(batch.select(*schema.fieldNames()))
    values = [c for c in schema.fieldNames() if c not in (group, "order_id", "batch_id")]
    newest = candidates.groupBy(group, "order_id").agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    table.replace(newest.select(group, "order_id", "_r.*"), part, touched)
    groups = batch.select(F.col(group).alias("_group")).distinct()
    return table.read(touched).join(groups, F.col(group).eqNullSafe(F.col("_group")), "left_semi")


def _applied_once(apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Keep the batch while ``apply`` uses it, so that its aggregate runs once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# --- current order lines ------------------------------------------------------------


def run_incremental_load(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream order lines from ``source`` and upsert every micro-batch into the
    current-lines table at ``table``; return the table."""
    stream = read_stream(spark, source, ORDER_LINES, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, _id: upsert_current_lines(batch, table)).option(
        "checkpointLocation", checkpoint
    )
    run_until_caught_up(writer)
    return read_current_lines(spark, table)


# --- daily completed-sales trend ---------------------------------------------------

_DAY_PAIRS = StructType(
    [
        StructField("date", DateType()),
        StructField("order_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("revenue", LongType()),
        StructField("profit", LongType()),
    ]
)
DAILY_TREND = StructType(
    [
        StructField("date", DateType()),
        StructField("orders", LongType()),
        StructField("revenue", LongType()),
        StructField("profit", LongType()),
    ]
)


def run_stream_daily_trend(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep completed orders, revenue and profit per order day current; return the trend."""
    pairs_path, result_path = f"{output}/pairs", f"{output}/daily_trend"
    stream = read_stream(spark, source, ORDER_LINES, max_files_per_trigger).where(is_completed())
    per_order = stream.groupBy(F.col("order_date").alias("date"), "order_id").agg(
        F.sum("total_price").alias("revenue"), F.sum(line_profit()).alias("profit")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        update = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        days = _merge_pairs(update, pairs_path, _DAY_PAIRS, "date")
        totals = days.groupBy("date").agg(
            F.count("order_id").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
        )
        _replace_rows(totals, result_path, DAILY_TREND, "date")

    writer = per_order.writeStream.outputMode("update").foreachBatch(_applied_once(apply)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    return VersionedTable(spark, result_path, DAILY_TREND).read().orderBy(F.col("date").asc_nulls_last())


# --- cancellation rate per order day ------------------------------------------------

CANCELLATION_RATE = StructType(
    [
        StructField("date", DateType()),
        StructField("lines", LongType()),
        StructField("cancelled_lines", LongType()),
        StructField("rate_pct", DoubleType()),
    ]
)


def run_stream_cancellation_rate(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep, per order day, the share of lines cancelled or refunded; return it."""
    result_path = f"{output}/cancellation_rate"
    stream = read_stream(spark, source, ORDER_LINES, max_files_per_trigger).where(F.col("order_date").isNotNull())
    per_day = stream.groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("order_status").isin(CANCELLED, REFUNDED), True)).alias("cancelled_lines"),
    )

    def apply(batch: DataFrame, _batch_id: int) -> None:
        rated = batch.withColumn("rate_pct", round_ratio("cancelled_lines", "lines", 1, 100))
        _replace_rows(rated, result_path, CANCELLATION_RATE, "date")

    writer = per_day.writeStream.outputMode("update").foreachBatch(_applied_once(apply)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    return VersionedTable(spark, result_path, CANCELLATION_RATE).read().orderBy("date")


STREAM_CANCELLATION_RATE_SQL = """
SELECT order_date AS date, count(*) AS lines,
       count(*) FILTER (WHERE order_status IN ('cancelled', 'refunded')) AS cancelled_lines,
       ((2000 * CAST(count(*) FILTER (WHERE order_status IN ('cancelled', 'refunded')) AS HUGEINT) + count(*))
         // (2 * count(*))) / 10.0 AS rate_pct
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


# --- return on ad spend per campaign -------------------------------------------------

_CAMPAIGN_PAIRS = StructType(
    [
        StructField("campaign", StringType()),
        StructField("order_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("revenue", LongType()),
    ]
)
CAMPAIGN_ROAS = StructType(
    [
        StructField("campaign", StringType()),
        StructField("revenue", LongType()),
        StructField("spend", LongType()),
        StructField("purchases", LongType()),
        StructField("roas", DoubleType()),
    ]
)


def run_stream_campaign_roas(
    spark: SparkSession,
    source: str,
    ad_spend: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep return on ad spend per campaign current as order lines arrive.

    Spend is a table, aggregated per campaign once per micro-batch for the
    campaigns the batch touched; campaigns with spend but no sales are written
    with the first batch.
    """
    pairs_path, result_path = f"{output}/pairs", f"{output}/campaign_roas"
    stream = read_stream(spark, source, ORDER_LINES, max_files_per_trigger).where(is_completed())
    per_order = stream.groupBy(F.col("utm_campaign").alias("campaign"), "order_id").agg(
        F.sum("total_price").alias("revenue")
    )
    spend = ad_spend.groupBy("campaign").agg(F.sum("spend").alias("_spend"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first = not VersionedTable(session, result_path, CAMPAIGN_ROAS).exists()
        update = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        pairs = _merge_pairs(update, pairs_path, _CAMPAIGN_PAIRS, "campaign")
        touched = update.select("campaign").distinct()
        sales = pairs.groupBy("campaign").agg(
            F.sum("revenue").alias("_revenue"), F.count("order_id").alias("_purchases")
        )
        side = spend if first else spend.join(touched, "campaign", "left_semi")
        joined = sales.join(side, "campaign", "full_outer")
        rows = joined.select(
            "campaign",
            F.coalesce("_revenue", F.lit(0)).cast("long").alias("revenue"),
            F.coalesce("_spend", F.lit(0)).cast("long").alias("spend"),
            F.coalesce("_purchases", F.lit(0)).cast("long").alias("purchases"),
            F.when((F.col("_spend") > 0) & F.col("_revenue").isNotNull(), round_ratio("_revenue", "_spend", 2)).alias(
                "roas"
            ),
        )
        _replace_rows(rows, result_path, CAMPAIGN_ROAS, "campaign")

    writer = per_order.writeStream.outputMode("update").foreachBatch(_applied_once(apply)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    return VersionedTable(spark, result_path, CAMPAIGN_ROAS).read().orderBy(
        F.col("roas").desc_nulls_last(), F.col("campaign").asc_nulls_last()
    )


# --- export files -------------------------------------------------------------------


def run_stream_scan_export_files(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Classify export files as they arrive; the file sink and the checkpoint
    together record each classified file exactly once."""
    stream = read_stream(spark, source, EXPORT_FILES, max_files_per_trigger)
    writer = (
        scan_export_files(stream)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)
    scanned = spark.read.parquet(output)
    log_unusable(scanned)
    return scanned


def run_stream_ingest_export_files(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None,
    vocabulary: Vocabulary = CANONICAL_NAMES,
) -> DataFrame:
    """Ingest export files into canonical order lines as they arrive (exactly once)."""
    stream = read_stream(spark, source, EXPORT_FILES, max_files_per_trigger)
    writer = (
        ingest_export_files(stream, vocabulary)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    run_until_caught_up(writer)
    return spark.read.parquet(output)


# --- jobs over a folder of tables ---------------------------------------------------


def _work(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = work_folder(spark, purpose)
    return f"{base}/output", f"{base}/checkpoint"


def incremental_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _work(spark, "incremental-load")
    return run_incremental_load(spark, table_path(folder, "order_lines"), output, checkpoint)


def stream_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _work(spark, "stream-daily-trend")
    return run_stream_daily_trend(spark, table_path(folder, "order_lines"), output, checkpoint)


def stream_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _work(spark, "stream-cancellation-rate")
    return run_stream_cancellation_rate(spark, table_path(folder, "order_lines"), output, checkpoint)


def stream_campaign_roas(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _work(spark, "stream-campaign-roas")
    spend = read_table(spark, folder, "ad_spend", AD_SPEND)
    return run_stream_campaign_roas(spark, table_path(folder, "order_lines"), spend, output, checkpoint)


def stream_scan_export_files(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _work(spark, "stream-scan-exports")
    return run_stream_scan_export_files(spark, table_path(folder, "export_files"), output, checkpoint)


def stream_ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    output, checkpoint = _work(spark, "stream-ingest-exports")
    source = table_path(folder, "export_files")
    return run_stream_ingest_export_files(spark, source, output, checkpoint, vocabulary=header_names(spark, folder))
