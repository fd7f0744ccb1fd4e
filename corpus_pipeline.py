"""Prepare a text corpus for training: from raw documents to token files.

Texts in no recognisable language go, one document of each group of near copies
stays, documents that hold benchmark passages go, sources are mixed to their
target weights, and the result is written as token ids. Every stage's result is
stored as Parquet, so a stage never recomputes the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm import decontaminate, language_id, mixing, near_duplicates, token_files
from bazaar.session import table_path, work_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts whose language can't be told."""
    return language_id.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents contaminated by the folder's ``benchmark`` table."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until every source has its share."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files; returns where each document stands in them."""
    return token_files.tokenise(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    results = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{results}/{name}")
        docs = spark.read.parquet(f"{results}/{name}")
    return docs
