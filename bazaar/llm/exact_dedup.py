"""Exact duplicates by progressive refinement.

Texts that differ in length, or in a hash of their first characters, cannot be
equal. Documents are therefore grouped by length, the groups that survive by
prefix hash as well, and only what still has company is compared by full hash.
Texts are hashed where they are read, so only lengths and hashes move. Each step
counts groups with partial aggregates before it shuffles, so a text repeated in
a third of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import table_path

PREFIX_CHARS = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

DOCUMENT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(norm) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY norm)
"""


def normalised(text: Column) -> Column:
    """The compared form of a text: A-Z in lower case, NULL as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def exact_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Groups of equal texts with more than one row: one row per text with its
    ``text_sha256``, ``keep_id`` (largest doc_id) and ``group_size``.

    NULL and empty texts are equal. NULL ids never win over an id; a group of
    NULL ids alone has a NULL ``keep_id``. Repeated rows count as copies.
    """
    text = normalised(F.col("text"))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).alias("n"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
        # Read by the last step alone.
        F.sha2(text, 256).alias("text_sha256"),
    )
    same_length = keyed.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("n")
    same_prefix = (
        keyed.groupBy("n", "prefix")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .join(same_length, "n", "left_semi")
        .select("n", "prefix")
    )
    return (
        keyed.join(same_prefix, ["n", "prefix"], "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every document with the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row. Among repeated rows of one doc_id all have the same ``kept``.
    """
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
    )
    return digests.join(exact_copies(docs), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the copies in the ``documents`` table of ``folder``."""
    return mark_copies(spark.read.parquet(table_path(folder, "documents")))
