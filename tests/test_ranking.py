"""The range-partitioned rank, tiles and running totals equal Spark's
built-in single-partition windows, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.functions.ranking import add_tiles, cumulative_at_or_above, global_rank, ntile


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    # Made-up customers: few distinct values (heavy ties), some NULL measures and one NULL key.
    rows = [(f"c{i:05d}", rng.choice([None, 1, 1, 1, 2, 3, 5, 8])) for i in range(n)]
    rows.append((None, 1))
    return rows


@pytest.mark.parametrize("n, partitions", [(1, 3), (4, 2), (7, 5), (503, 1), (503, 7), (2000, 16)])
def test_rank_and_ntile_match_window(spark, n, partitions):
    df = spark.createDataFrame(_rows(n, n), "key string, value int").repartition(3)
    order = [F.col("value").desc_nulls_last(), F.col("key").asc_nulls_last()]
    mine = global_rank(df, order, rank_col="r", count_col="n", partitions=partitions).withColumn(
        "tile", ntile("r", "n", 5)
    )
    builtin = df.withColumn("r0", F.row_number().over(Window.orderBy(*order))).withColumn(
        "tile0", F.ntile(5).over(Window.orderBy(*order))
    )
    joined = mine.join(builtin, mine["key"].eqNullSafe(builtin["key"]))
    assert joined.count() == n + 1
    assert joined.where((F.col("r") != F.col("r0")) | (F.col("tile") != F.col("tile0"))).count() == 0
    assert mine.select("n").distinct().collect()[0][0] == n + 1


@pytest.mark.parametrize("partitions", [1, 4, 11])
def test_cumulative_matches_range_window(spark, partitions):
    rng = random.Random(partitions)
    rows = [(f"p{i}", rng.choice([None, -30, 0, 10, 10, 25, 70, 70, 80])) for i in range(300)]
    df = spark.createDataFrame(rows, "product string, profit long")
    mine = cumulative_at_or_above(df, "profit", "cum", partitions=partitions)
    frame = Window.orderBy(F.col("profit").desc_nulls_last()).rangeBetween(Window.unboundedPreceding, 0)
    builtin = df.withColumn("cum0", F.sum("profit").over(frame))
    joined = mine.join(builtin, "product")
    assert joined.count() == 300
    assert joined.where(~F.col("cum").eqNullSafe(F.col("cum0"))).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 3, 7, 5000])
def test_tiles_of_several_orders_match_ntile(spark, rows):
    table = spark.range(rows).select(
        F.when(F.col("id") % 11 > 0, F.xxhash64("id") % 1000).alias("spread"),
        # Most rows tie.
        F.greatest(F.lit(1), F.col("id") % 50 - 45).alias("tied"),
        F.when(F.col("id") > 0, F.sha2(F.col("id").cast("string"), 256)).alias("name"),
    )
    found = add_tiles(table, "name", {"up": ("spread", True), "down": ("spread", False), "same": ("tied", False)})
    name = F.col("name").asc_nulls_last()
    for out, order in (("up", F.col("spread").asc_nulls_last()), ("down", F.col("spread").desc_nulls_last()), ("same", F.col("tied").desc())):
        assert found.where(F.col(out).isNull()).count() == 0
        assert found.withColumn("sql", F.ntile(5).over(Window.orderBy(order, name))).where(F.col(out) != F.col("sql")).count() == 0
