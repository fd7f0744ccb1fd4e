"""Combining differently shaped exports into one table.

Every export is conformed to the merge vocabulary, so all of them share one
set of canonical columns (a field an export lacks is NULL), and the union is
simply the conformed records of all files. Repeats are dropped within each
source file, and rows are sorted by their parsed date with unreadable dates
last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.conform import INGEST_COLUMNS, conform_for_merge, field_names, ingest_export_files, mapping_report, type_order_fields
from bazaar.operators.vocabulary import CANONICAL_NAMES, MERGED_ONLY, Vocabulary, complete

_ABOUT_THE_FILE = ("file_id", "source_file", "uploaded_at", "record_no", "date_text")
EXTRA_FIELDS = tuple(field_names(MERGED_ONLY))
MERGED_COLUMNS = [c for c in INGEST_COLUMNS if c not in _ABOUT_THE_FILE] + list(EXTRA_FIELDS)
# Fields that order lines hold under another name.
COLUMN_OF_FIELD = {"campaign": "utm_campaign"}


def _merged_rows(files: DataFrame, vocabulary: Vocabulary, mode: str, across_sources: bool = False) -> DataFrame:
    """Conformed records, each once per source (or once in all)."""
    fields = field_names(complete(vocabulary, MERGED_ONLY))
    return conform_for_merge(files, vocabulary, mode).dropDuplicates(fields if across_sources else ["source_file", *fields])


def merge_exports(
    files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict", dedupe_across_sources: bool = False
) -> DataFrame:
    """All exports in one table, typed and named like order lines, plus source_file.

    Records with the same text in every field are dropped within one source file
    (or across all files with ``dedupe_across_sources``). Rows are ordered by
    order date, those without a readable date last.
    """
    typed = type_order_fields(_merged_rows(files, vocabulary, mode, dedupe_across_sources), keep=EXTRA_FIELDS)
    return typed.select("source_file", *MERGED_COLUMNS).orderBy(F.col("order_date").asc_nulls_last(), "source_file")


def merge_report(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """Rows in, rows kept and repeats removed per source file of a merge."""
    fields = field_names(complete(vocabulary, MERGED_ONLY))
    distinct = conform_for_merge(files, vocabulary, mode).groupBy("source_file", *fields).agg(F.count(F.lit(1)).alias("n"))
    counts = distinct.groupBy("source_file").agg(F.sum("n").alias("rows_in"), F.count(F.lit(1)).alias("rows_out"))
    return counts.withColumn("removed", F.col("rows_in") - F.col("rows_out"))


def _presence(files: DataFrame, vocabulary: Vocabulary, mode: str) -> DataFrame:
    report = mapping_report(files, complete(vocabulary, MERGED_ONLY), mode)
    usable = report.groupBy("file_id").agg(F.max(F.col("position").isNotNull()).alias("_usable"))
    return report.join(usable.where("_usable"), "file_id", "left_semi")


def common_fields(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> list[str]:
    """Merge fields present in every usable export.

    Aggregates to one row per field (a fixed, small number of rows) before
    bringing the answer to the driver.
    """
    presence = _presence(files, vocabulary, mode)
    per_field = presence.groupBy("field_no", "field").agg(
        F.min(F.col("position").isNotNull()).alias("everywhere")
    )
    rows = per_field.where("everywhere").orderBy("field_no").select("field").collect()
    return [r["field"] for r in rows]


def merge_common_columns(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """As ``merge_exports``, keeping only the fields present in every export."""
    keep = common_fields(files, vocabulary, mode)
    merged = merge_exports(files, vocabulary, mode)
    return merged.select("source_file", *[COLUMN_OF_FIELD.get(field, field) for field in keep])


def column_coverage(files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict") -> DataFrame:
    """Merge fields missing from all or some exports, one row per field and export lacking it.

    coverage is 'none' when no export has the field and 'partial' when some
    do; files_missing and files_total give the counts. Fields every export has
    are not listed.
    """
    presence = _presence(files, vocabulary, mode)
    totals = presence.groupBy("field").agg(
        F.count(F.when(F.col("position").isNull(), True)).alias("files_missing"),
        F.count(F.lit(1)).alias("files_total"),
    )
    missing = presence.where(F.col("position").isNull()).select("field_no", "field", "file_id", "source_file")
    return (
        missing.join(totals, "field")
        .withColumn("coverage", F.when(F.col("files_missing") == F.col("files_total"), "none").otherwise("partial"))
        .select("field", "coverage", "files_missing", "files_total", "file_id", "source_file", "field_no")
        .orderBy("field_no", "source_file")
        .drop("field_no")
    )


def append_uploaded_orders(
    files: DataFrame, vocabulary: Vocabulary = CANONICAL_NAMES, mode: str = "strict", status_fill: str | None = None
) -> DataFrame:
    """Conform each uploaded order file to the canonical order lines, tag it with
    its source name and append all of them: no deduplication, no sorting.

    ``status_fill`` is the status given to files without a status column
    (NULL by default, which keeps their lines out of completed-sale analyses).
    """
    return ingest_export_files(files, vocabulary, mode, status_fill)
