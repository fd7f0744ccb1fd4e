"""Reading the shop's Parquet tables under their declared schemas.

A table is read with its declared schema after its file schema has been
checked, so a missing or retyped column fails fast with its name instead of
surfacing later as a NULL column or a cast error deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.operators.filters import Bundle
from bazaar.operators.vocabulary import CANONICAL_NAMES, Vocabulary, read_vocabulary
from bazaar.schema import TABLES
from bazaar.session import path_exists, table_path


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it under another type."""


def check_schema(found: StructType, declared: StructType, table: str) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{table}: missing column {field.name!r}")
        if by_name[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name!r} has type {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` under its declared schema.

    The schema found in the files is checked first, as reading under another one
    would turn a missing column into NULLs.
    """
    declared = schema or TABLES[name]
    path = table_path(folder, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def _optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    if not path_exists(spark, table_path(folder, name)):
        return None
    return read_table(spark, folder, name)


def header_names(spark: SparkSession, folder: str) -> Vocabulary:
    """The shop's list of header names, or the canonical names if it keeps none."""
    table = _optional(spark, folder, "header_vocabulary")
    return CANONICAL_NAMES if table is None else read_vocabulary(table)


def load_bundle(spark: SparkSession, folder: str, cache: bool = True) -> Bundle:
    """Read order lines plus the optional traffic and spend tables.

    Order lines are required; traffic and spend may be absent. With ``cache``
    the order lines are persisted so that every analysis of one run reads
    them once; call ``release_bundle`` when the run is over.
    """
    orders = order_lines(spark, folder)
    if cache:
        orders = orders.persist()
    return Bundle(orders, _optional(spark, folder, "campaign_traffic"), _optional(spark, folder, "ad_spend"))


def release_bundle(bundle: Bundle) -> None:
    bundle.order_lines.unpersist()


def bundle_profile(bundle: Bundle) -> DataFrame:
    """One row per loaded table: rows, columns and rows without a date."""
    parts = [("order_lines", bundle.order_lines, "order_date")]
    if bundle.traffic is not None:
        parts.append(("campaign_traffic", bundle.traffic, "date"))
    if bundle.ad_spend is not None:
        parts.append(("ad_spend", bundle.ad_spend, "date"))
    frames = [
        df.agg(
            F.lit(i).alias("_pos"),
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.count(F.when(F.col(date_col).isNull(), True)).alias("null_date_rows"),
        )
        for i, (name, df, date_col) in enumerate(parts)
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.orderBy("_pos").drop("_pos")


LOAD_BUNDLE_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS row_count, 19 AS column_count,
       count(*) FILTER (WHERE order_date IS NULL) AS null_date_rows FROM order_lines
UNION ALL SELECT 'campaign_traffic', count(*), 6, count(*) FILTER (WHERE date IS NULL) FROM campaign_traffic
UNION ALL SELECT 'ad_spend', count(*), 3, count(*) FILTER (WHERE date IS NULL) FROM ad_spend
"""
