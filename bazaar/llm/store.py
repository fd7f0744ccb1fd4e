"""Intermediate tables in the shared work folder, and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bazaar.session import work_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Text sent to a Python task at once; a longer document is a batch of its own.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Later steps don't recompute it if an executor is lost, and the shuffle files
    that it took are freed at once instead of whenever the session next collects
    its garbage.
    """
    spark = df.sparkSession
    folder = work_folder(spark, purpose)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def map_batches(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with batches limited by their bytes.

    Spark limits batches by their rows, which bounds no memory when texts are
    long. The limit is a setting of the session and stays in place, as the
    result is computed later.

    Python processes run one task after the other, so each task gives back the
    memory that Arrow has freed but kept.
    """
    df.sparkSession.conf.set(_BATCH_BYTES, str(BATCH_BYTES))

    def run(batches):
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
