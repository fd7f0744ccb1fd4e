"""The report job: every analysis the inputs allow, written to one folder.

``run_analyses`` decides, from the schemas and from whether traffic and spend
are non-empty, which analyses can run, and returns them as lazy DataFrames
together with a calculated-or-skipped log. ``run_report`` persists the narrow
order-line projection those analyses share, writes every non-empty result as
CSV (with a header) and as JSON records into ``report_<YYYYmmdd_HHMMSS>``, adds
a summary of each result's shape, columns and first rows, and returns the log.
The log is kept out of the result files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from bazaar.functions.expressions import fill_missing_columns
from bazaar.operators import campaigns, customers, funnel, metrics, products, trends
from bazaar.operators.filters import Bundle
from bazaar.session import checkpoint_root, work_folder
from bazaar.sources.tables import load_bundle, release_bundle


@dataclass(frozen=True)
class Analysis:
    name: str
    columns: tuple[str, ...]
    build: Callable[[Bundle], DataFrame]
    needs_traffic: bool = False
    needs_spend: bool = False


_STATUS = ("order_status",)

# Analyses of a report, in report order, with the order-line columns each reads.
ANALYSES = [
    Analysis("kpi", ("order_id", "total_price", "unit_cost", "quantity", "customer_phone") + _STATUS,
             lambda b: metrics.kpi_summary(b.order_lines)),
    Analysis("funnel", ("order_id",) + _STATUS,
             lambda b: funnel.funnel_counts(b.traffic, b.order_lines), needs_traffic=True),
    Analysis("roas", ("utm_campaign", "total_price", "order_id") + _STATUS,
             lambda b: campaigns.campaign_roas(b.order_lines, b.ad_spend), needs_traffic=True, needs_spend=True),
    Analysis("rfm", ("customer_phone", "order_id", "total_price") + _STATUS, lambda b: _segments(b.order_lines)),
    Analysis("profitability",
             ("product_name", "category", "total_price", "quantity", "unit_cost", "order_id") + _STATUS,
             lambda b: products.product_pareto(b.order_lines)),
    Analysis("trend", ("order_date", "order_id", "total_price", "unit_cost", "quantity") + _STATUS,
             lambda b: trends.daily_trend(b.order_lines)),
    Analysis("trend_weekly", ("order_date", "order_id", "total_price", "unit_cost", "quantity") + _STATUS,
             lambda b: trends.weekly_trend(b.order_lines)),
    Analysis("repeat_rate", ("customer_phone", "order_id") + _STATUS,
             lambda b: customers.repeat_rate(b.order_lines)),
    Analysis("scatter_data", ("product_name", "total_price", "unit_cost", "quantity") + _STATUS,
             lambda b: products.product_revenue_profit(b.order_lines)),
    Analysis("treemap_data", ("product_name", "total_price") + _STATUS,
             lambda b: products.product_revenue(b.order_lines)),
    Analysis("discount_impact", ("discount_pct", "total_price", "order_id", "unit_cost", "quantity") + _STATUS,
             lambda b: metrics.discount_impact(b.order_lines)),
]

def _segments(order_lines: DataFrame) -> DataFrame:
    """RFM segments, or the frequency-monetary variant when lines carry no dates."""
    if "order_date" in order_lines.columns:
        return customers.rfm_segments(order_lines)
    return customers.fm_segments(order_lines)


LOG_SCHEMA = StructType(
    [
        StructField("seq", IntegerType()),
        StructField("analysis", StringType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
    ]
)

SUMMARY_SCHEMA = StructType(
    [
        StructField("result", StringType()),
        StructField("row_count", LongType()),
        StructField("column_count", IntegerType()),
        StructField("column_names", ArrayType(StringType())),
        StructField("first_rows", ArrayType(StringType())),
    ]
)


def _skip_reason(analysis: Analysis, bundle: Bundle, has_traffic: bool, has_spend: bool) -> str | None:
    missing = [c for c in analysis.columns if c not in fill_missing_columns(bundle.order_lines).columns]
    if missing:
        return "missing columns: " + ", ".join(missing)
    if analysis.needs_traffic and not has_traffic:
        return "no traffic data"
    if analysis.needs_spend and not has_spend:
        return "no ad spend data"
    return None


def _in_parallel(fn: Callable, items: list, workers: int) -> list:
    """Run ``fn`` over ``items`` from a few driver threads; Spark runs the jobs
    they submit concurrently, which keeps the cluster busy while small jobs
    wait on scheduling."""
    if workers <= 1 or len(items) <= 1:
        return [fn(item) for item in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def run_analyses(
    bundle: Bundle, workers: int = 4
) -> tuple[dict[str, DataFrame], list[tuple[int, str, str, str | None]]]:
    """Every analysis the bundle allows, as DataFrames, and the log.

    Analyses that rank customers or products materialise their ranked input
    while being built; they are built concurrently.
    """
    has_traffic = bundle.traffic is not None and not bundle.traffic.isEmpty()
    has_spend = bundle.ad_spend is not None and not bundle.ad_spend.isEmpty()
    checkpoint_root(bundle.order_lines.sparkSession)
    plan = [(seq, a, _skip_reason(a, bundle, has_traffic, has_spend)) for seq, a in enumerate(ANALYSES, start=1)]
    runnable = [(seq, a) for seq, a, reason in plan if reason is None]
    built = _in_parallel(lambda item: item[1].build(bundle), runnable, workers)
    results = {a.name: df for (_, a), df in zip(runnable, built)}
    log = [(seq, a.name, "calculated" if reason is None else "skipped", reason) for seq, a, reason in plan]
    return results, log


def _narrow(bundle: Bundle) -> Bundle:
    """Keep only the order-line columns some analysis reads, persisted once."""
    wanted = sorted({c for a in ANALYSES for c in a.columns} & set(bundle.order_lines.columns))
    lines = bundle.order_lines.select(*wanted).persist(StorageLevel.MEMORY_AND_DISK)
    return Bundle(lines, bundle.traffic, bundle.ad_spend)


def _summary_row(name: str, result: DataFrame) -> DataFrame:
    """One row: the result's name, shape, columns and first five rows as JSON.

    ``limit`` keeps the result's own order in a single partition, so ids
    assigned after it follow that order.
    """
    as_json = F.to_json(F.struct(*result.columns), {"ignoreNullFields": "false"})
    first = (
        result.limit(5)
        .select(F.monotonically_increasing_id().alias("_i"), as_json.alias("_j"))
        .agg(F.sort_array(F.collect_list(F.struct("_i", "_j"))).alias("_rows"))
    )
    counted = result.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.crossJoin(first).select(
        F.lit(name).alias("result"),
        "row_count",
        F.lit(len(result.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in result.columns]).alias("column_names"),
        F.transform("_rows", lambda r: r["_j"]).alias("first_rows"),
    )


def summary_frame(results: dict[str, DataFrame]) -> DataFrame:
    """Summary rows of all non-empty results, computed as one Spark job whose
    branches run side by side."""
    rows = [_summary_row(name, df) for name, df in results.items()]
    combined = rows[0]
    for row in rows[1:]:
        combined = combined.unionByName(row)
    return combined.where(F.col("row_count") > 0)


def result_summary(bundle: Bundle) -> DataFrame:
    """One row per non-empty report result: row and column counts, column
    names and the first five rows in the result's own order."""
    spark = bundle.order_lines.sparkSession
    narrow = _narrow(bundle)
    try:
        results, _ = run_analyses(narrow)
        rows = summary_frame(results).collect() if results else []
    finally:
        narrow.order_lines.unpersist()
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def run_report(
    bundle: Bundle, output_root: str, stamp: dt.datetime | None = None, workers: int = 4
) -> tuple[str, DataFrame]:
    """Write every calculated, non-empty result into a new report folder.

    Each result goes to ``<folder>/<name>.csv/`` (CSV part files with a header)
    and ``<folder>/<name>.json/`` (JSON records); ``<folder>/summary.json/``
    holds the summary rows. Returns the folder and the log.
    """
    spark = bundle.order_lines.sparkSession
    folder = f"{output_root.rstrip('/')}/report_{(stamp or dt.datetime.now()).strftime('%Y%m%d_%H%M%S')}"
    narrow = _narrow(bundle)
    kept: dict[str, DataFrame] = {}
    try:
        results, log = run_analyses(narrow, workers)
        # Results are small aggregates: cache them so the summary job computes
        # each once and the CSV and JSON writes read the cached rows.
        kept = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in results.items()}
        summaries = summary_frame(kept).collect() if kept else []
        non_empty = [(r["result"], kept[r["result"]]) for r in summaries]

        def write(item: tuple[str, DataFrame]) -> None:
            name, result = item
            result.write.option("header", True).csv(f"{folder}/{name}.csv")
            result.write.json(f"{folder}/{name}.json")

        _in_parallel(write, non_empty, workers)
    finally:
        for df in kept.values():
            df.unpersist()
        narrow.order_lines.unpersist()
    spark.createDataFrame(summaries, SUMMARY_SCHEMA).coalesce(1).write.json(f"{folder}/summary.json")
    return folder, spark.createDataFrame(log, LOG_SCHEMA)


# --- jobs over a folder of tables ---------------------------------------------------


def run_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report over the tables in ``folder`` into a new folder under the
    shared work folder; return the calculated-or-skipped log."""
    bundle = load_bundle(spark, folder, cache=False)
    try:
        _, log = run_report(bundle, work_folder(spark, "reports"))
    finally:
        release_bundle(bundle)
    return log


def result_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    bundle = load_bundle(spark, folder, cache=False)
    return result_summary(bundle)
