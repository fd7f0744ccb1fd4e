"""Global ranks, tiles and running totals without a single-partition window.

An unpartitioned window (``Window.orderBy(...)``) moves every row into one
task. Here rows are range-partitioned on the sort key instead, so each task
holds one contiguous slice of the global order. A task numbers its own rows,
a tiny table of per-slice counts gives every slice its offset, and the offset
is added back with a broadcast join whose size is bounded by the number of
slices. The range-partitioned rows are checkpointed to shared storage first,
so the counts and the local numbers always describe the same slices even if
tasks are retried or executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import reliable_checkpoint, slices_for

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _slices(df: DataFrame, partitions: int | None) -> int:
    return partitions or slices_for(df)


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    count_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order``.

    ``order`` must make every row distinct (break ties with a key), so the
    result equals ``row_number()`` over an unpartitioned window. When
    ``count_col`` is given, the total number of rows is added as well.
    """
    ranged = (
        df.repartitionByRange(_slices(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    ranged = ranged.withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_cnt"))
    # At most one row per slice: a small, bounded table.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_slice",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_total"),
    )
    ranked = ranged.join(F.broadcast(offsets), "_slice").withColumn(
        rank_col, (F.col("_offset") + F.col("_local") + 1).cast("long")
    )
    if count_col:
        ranked = ranked.withColumn(count_col, F.col("_total").cast("long"))
    return ranked.drop("_mid", "_slice", "_local", "_offset", "_total")


def ntile(rank: str | Column, count: str | Column, tiles: int = 5) -> Column:
    """Tile number of ``rank`` among ``count`` rows, as SQL ``NTILE(tiles)``.

    Groups are consecutive, their sizes differ by at most one, and the larger
    groups come first.
    """
    i = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(count) if isinstance(count, str) else count
    q = F.floor(n / tiles).cast("long")
    r = n - q * tiles
    big = r * (q + 1)
    first = F.floor((i - 1) / (q + 1)) + 1
    rest = r + F.floor((i - 1 - big) / F.when(q > 0, q)) + 1
    return F.when(i <= big, first).otherwise(rest).cast("int")


_LAST = (1 << 63) - 1
# Ranks of a quantile sketch are off by at most one row in so many.
_SKETCH_ACCURACY = 10_000


def add_tiles(df: DataFrame, tie: str, orders: dict[str, tuple[str, bool]], tiles: int = 5) -> DataFrame:
    """Add the tile numbers of several orders at once, each as SQL ``NTILE(tiles)``.

    ``orders`` maps a new column to (whole-number column, ascending); NULLs come
    last and ties go by ``tie``. A sketch of each order brackets the rows at which
    its tiles end, and one more aggregate counts the rows before each bracket.
    Only rows inside the brackets are ranked; all others take their tile from a
    comparison with the last rows of the tiles.
    """
    df = reliable_checkpoint(df)
    rows = df.count()
    ends = [t * (rows // tiles) + min(t, rows % tiles) for t in range(1, tiles)]
    if not rows:
        return df.select("*", *[F.lit(None).cast("int").alias(out) for out in orders])

    def place(column: str, ascending: bool) -> Column:
        value = F.col(column).cast("long")
        return F.struct(
            F.coalesce(value if ascending else -value, F.lit(_LAST)).alias("value"),
            F.col(tie).isNull().alias("untied"), F.coalesce(tie, F.lit("")).alias("tie"),
        )

    places = {out: place(*order) for out, order in orders.items()}
    room = 2 / _SKETCH_ACCURACY + 2 / rows
    levels = [min(1.0, max(0.0, end / rows + side * room)) for end in ends for side in (-1, 1)]
    sketched = df.agg(*[F.percentile_approx(p["value"], levels, _SKETCH_ACCURACY).alias(out) for out, p in places.items()]).first()
    brackets = [(out, t, sketched[out][2 * t], sketched[out][2 * t + 1]) for out in orders for t in range(tiles - 1)]
    inside = [places[out]["value"].between(low, high) for out, _, low, high in brackets]
    counts = df.agg(
        *[F.count_if(places[out]["value"] < low) for out, _, low, _ in brackets], *[F.count_if(c) for c in inside]
    ).first()
    # The brackets stand one after the other in a single ranking.
    bracketed = df.select(F.explode(F.filter(F.array(*[
        F.when(c, F.struct(F.lit(i).alias("bracket"), places[out].alias("place"))) for i, (c, (out, *_)) in enumerate(zip(inside, brackets))
    ]), lambda b: b.isNotNull())).alias("b")).select("b.*")
    wanted, before = {}, 0
    for i, (_, t, _, _) in enumerate(brackets):
        if ends[t]:
            wanted[before + ends[t] - counts[i]] = i
        before += counts[len(brackets) + i]
    ranked = global_rank(bracketed, [F.col("bracket"), F.col("place")])
    # The last row of each tile but the last, for each order.
    found = ranked.where(F.col("rank").isin(list(wanted))).collect()
    last = {
        r.bracket: F.struct(F.lit(r.place.value).cast("long").alias("value"), F.lit(r.place.untied).alias("untied"), F.lit(r.place.tie).alias("tie"))
        for r in found
    }
    first = dict.fromkeys(orders, F.lit(1))
    for i, (out, *_) in enumerate(brackets):
        first[out] = first[out] + (places[out] > last[i]).cast("int")
    return df.select("*", *[tile.cast("int").alias(out) for out, tile in first.items()])


def cumulative_at_or_above(
    df: DataFrame,
    value_col: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows whose value is at
    least this row's.

    This is a running total in descending order with tied rows sharing one
    value (SQL's default RANGE frame). Rows with a NULL value get the total
    over all non-NULL values, as they sort last. Ties are collapsed first, so a
    value shared by many rows costs one row in the ranged step.
    """
    spark_value = F.col(value_col)
    per_value = (
        df.where(spark_value.isNotNull())
        .groupBy(spark_value.alias("_v"))
        .agg(F.sum(spark_value).alias("_w"))
    )
    ranged = per_value.repartitionByRange(_slices(df, partitions), F.col("_v").desc()).withColumn(
        "_slice", F.spark_partition_id()
    )
    ranged = reliable_checkpoint(ranged)
    totals = ranged.groupBy("_slice").agg(F.sum("_w").alias("_slice_total"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy("_slice").orderBy(F.col("_v").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = (
        ranged.join(F.broadcast(offsets), "_slice")
        .select("_v", (F.col("_offset") + F.sum("_w").over(within)).alias(out_col))
    )
    grand = per_value.agg(F.sum("_w").alias("_grand"))
    with_values = df.join(running, spark_value.eqNullSafe(F.col("_v")), "left").drop("_v")
    return (
        with_values.crossJoin(F.broadcast(grand))
        .withColumn(out_col, F.when(spark_value.isNull(), F.col("_grand")).otherwise(F.col(out_col)))
        .drop("_grand")
    )
