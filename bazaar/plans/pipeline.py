"""The end-to-end batch job for uploaded exports.

Uploaded sales exports are ingested into canonical order lines, the dashboard
headline cards and funnel are computed (the traffic funnel when traffic is
available, the order-status funnel otherwise), and every analysis the data
allows is written as a report. Order lines come from the uploads only;
traffic and spend are optional tables beside them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import funnel, metrics
from bazaar.operators.conform import ingest_export_files
from bazaar.operators.filters import Bundle
from bazaar.operators.vocabulary import CANONICAL_NAMES, Vocabulary
from bazaar.plans.report import run_report
from bazaar.session import path_exists, table_path, work_folder
from bazaar.sources.tables import header_names, read_table


@dataclass(frozen=True)
class PipelineResult:
    report_folder: str
    cards: DataFrame
    funnel: DataFrame
    log: DataFrame


def run_pipeline(
    files: DataFrame,
    output_root: str,
    traffic: DataFrame | None = None,
    ad_spend: DataFrame | None = None,
    status_fill: str | None = None,
    vocabulary: Vocabulary = CANONICAL_NAMES,
) -> PipelineResult:
    """Ingest ``files`` (export rows), then compute cards, funnel and the report.

    The ingested lines are persisted for the run and released at its end; the
    returned cards and funnel are computed before that.
    """
    lines = ingest_export_files(files, vocabulary, status_fill=status_fill).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cards = _materialise(metrics.kpi_cards(lines))
        has_traffic = traffic is not None and not traffic.isEmpty()
        stages = funnel.funnel_conversion(traffic, lines) if has_traffic else funnel.status_funnel(lines)
        stages = _materialise(stages)
        folder, log = run_report(Bundle(lines, traffic, ad_spend), output_root)
    finally:
        lines.unpersist()
    return PipelineResult(folder, cards, stages, log)


def _materialise(df: DataFrame) -> DataFrame:
    """A small result computed now and held as local rows of a new DataFrame."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def run_pipeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline over the export table in ``folder`` (with its traffic and
    spend tables when present); return the report's calculated-or-skipped log."""
    files = read_table(spark, folder, "export_files")
    traffic = read_table(spark, folder, "campaign_traffic") if path_exists(spark, table_path(folder, "campaign_traffic")) else None
    spend = read_table(spark, folder, "ad_spend") if path_exists(spark, table_path(folder, "ad_spend")) else None
    return run_pipeline(files, work_folder(spark, "pipeline"), traffic, spend, vocabulary=header_names(spark, folder)).log
