"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual
time is the number of words its source has sent when half of it is done, divided
by the source's target; a queue that runs out starts again. Sorting all
documents by virtual time interleaves the sources in the proportions wanted at
every point, and cutting that order at the total budget gives the mix. As halves
count, the document at which a source passes its target is taken or left by
what comes nearer to the target.

Only ids and sizes are sorted. Running totals use range partitions with one
offset a slice, so a source that holds most documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.store import stored
from bazaar.session import table_path

# Most times that a document may be taken.
MAX_PASSES = 3
# Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
SEED = 17

_KEY = ("source", "doc_id", "version")


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """Share the total size among sources by weight: adds ``target`` to one row
    per (source, source_size).

    Sources take ``weights`` in the order of their names, NULL last. No target
    exceeds ``passes`` times its source's size; what is left over is shared
    among the others by weight again.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", passes * F.col("source_size"))
    # Filling up the sources with the least room for their weight first, the
    # level per unit of weight rises until all that are left have room.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    level = (F.sum("source_size").over(Window.partitionBy()) - F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1))) / F.sum(
        "weight"
    ).over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    first = F.sum("source_size").over(Window.partitionBy()) / F.sum("weight").over(Window.partitionBy())
    filled = ranked.withColumn("level", F.coalesce(level, first))
    highest = F.max("level").over(Window.partitionBy())
    return filled.select(
        "source", "source_size", F.least(F.col("cap").cast("double"), highest * F.col("weight")).alias("target")
    )


def _running_total(df: DataFrame, group: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` up to and including each row of its group."""
    slices = stored(df.repartitionByRange(*group, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.groupBy("_slice", *group).agg(F.sum(value).alias("_sum")).select(
        F.col("_slice").alias("_s"), *[F.col(g).alias(f"_{g}") for g in group],
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("_slice") == F.col("_s")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    within = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = slices.withColumn("_local", F.sum(value).over(within))
    return running.join(offsets, same).withColumn(out, F.col("_local") + F.col("_offset")).select(*df.columns, out)


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns source, doc_id, version (a hash of the text), size, source_size,
    target and times, one row per distinct (source, doc_id, text). The budget is
    the size of all documents. Repeated rows queue as one entry and are taken
    together. A document without words is never taken.
    """
    entries = stored(
        docs.select("source", "doc_id", F.xxhash64("text").alias("version"), word_count(F.col("text")).alias("size"))
        .groupBy(*_KEY)
        .agg(F.first("size").alias("size"), F.sum("size").alias("length"))
        .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "version")),
        "queues",
    )
    sizes = entries.groupBy("source").agg(F.sum("length").alias("source_size"))
    targets = stored(source_targets(sizes, weights, passes), "targets").withColumnRenamed("source", "_name")
    queued = _running_total(entries, ["source"], ["turn", "doc_id", "version"], "length", "sent")
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")

    def place(number: Column) -> Column:
        half_sent = number * F.col("source_size") + F.col("sent") - F.col("length") / 2
        return F.struct((half_sent / F.col("target")).alias("time"), "turn", "doc_id", "version", "source")

    turns = (
        queued.where("length > 0")
        .select("length", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("number"), *_KEY, "turn", "source_size", "sent", "target")
        .select("length", place(F.col("number")).alias("place"))
    )
    budget = sizes.agg(F.sum("source_size").alias("budget"))
    last = (
        _running_total(turns, [], ["place"], "length", "total")
        .crossJoin(F.broadcast(budget))
        .where("total - length / 2 <= budget")
        .agg(F.max("place").alias("last"))
    )
    taken = sum((F.when(place(F.lit(n)) <= F.col("last"), 1).otherwise(0) for n in range(passes)), F.lit(0))
    return queued.crossJoin(F.broadcast(last)).select(
        *_KEY, "size", "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).alias("times")
    )


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join documents, whose columns are c0, c1, ..., with their entry of the plan."""
    same = F.col("_version") == F.col("version")
    for name in ("source", "doc_id"):
        same &= F.col(f"_{name}").eqNullSafe(F.col(name))
    return docs.join(plan, same)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each row of ``documents``, in words."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    keys = docs.select(F.col("source").alias("_source"), F.col("doc_id").alias("_doc_id"), F.xxhash64("text").alias("_version"))
    return _with_plan(keys, plan_mix(docs)).select(
        F.col("_doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    own = [f"c{i}" for i in range(len(docs.columns))]
    at = {c: F.col(own[docs.columns.index(c)]) for c in ("source", "doc_id", "text")}
    keyed = docs.toDF(*own).select(
        *own, at["source"].alias("_source"), at["doc_id"].alias("_doc_id"), F.xxhash64(at["text"]).alias("_version")
    )
    repeated = _with_plan(keyed, plan_mix(docs)).select(*own, F.explode(F.array_repeat(F.lit(0), F.col("times"))))
    return repeated.select(*own).toDF(*docs.columns)
