"""Streaming jobs fed the order lines as several files in scrambled order,
stopped part way, restarted and made to replay a batch, against the batch
jobs over the whole table."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, data_dir, spark_rows

from bazaar.operators import campaigns, conform, quality, trends
from bazaar.plans import jobs
from bazaar.sources import exports, tables
from bazaar.streaming import jobs as streams

CHUNKS = 5


@pytest.fixture(scope="module")
def chunks():
    """The order lines split into files, newest loads first, so later files
    carry older versions of reloaded lines."""
    table = pq.read_table(os.path.join(data_dir("odd"), "order_lines.parquet"))
    table = table.sort_by([("ingested_at", "descending")])
    size = -(-table.num_rows // CHUNKS)
    return [table.slice(i * size, size) for i in range(CHUNKS)]


def _feed(folder: str, chunks, upto: int) -> None:
    for i, chunk in enumerate(chunks[:upto]):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _key_versions(df):
    return spark_rows(df.select("order_id", "line_no", "ingested_at", "source_file"))


def test_incremental_load_survives_restart_and_replay(spark, chunks):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, table, checkpoint = (os.path.join(work, p) for p in ("source", "table", "checkpoint"))
    os.makedirs(source)
    _feed(source, chunks, 2)
    streams.run_incremental_load(spark, source, table, checkpoint, max_files_per_trigger=1)
    _feed(source, chunks, CHUNKS)
    streams.run_incremental_load(spark, source, table, checkpoint, max_files_per_trigger=2)
    _drop_last_commit(checkpoint)
    result = streams.run_incremental_load(spark, source, table, checkpoint, max_files_per_trigger=2)
    expected = quality.current_order_lines(tables.order_lines(spark, data_dir("odd")))
    assert_same_rows(_key_versions(result), _key_versions(expected))


def test_upsert_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="upsert-test-")
    table = os.path.join(work, "current")
    lines = tables.order_lines(spark, data_dir("sf0.001"))
    quality.upsert_current_lines(lines, table)
    first = spark_rows(quality.read_current_lines(spark, table))
    quality.upsert_current_lines(lines, table)
    assert sorted(spark_rows(quality.read_current_lines(spark, table)), key=str) == sorted(first, key=str)


def test_stream_daily_trend_equals_batch(spark, chunks):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, output, checkpoint = (os.path.join(work, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source)
    _feed(source, chunks, 3)
    streams.run_stream_daily_trend(spark, source, output, checkpoint, max_files_per_trigger=1)
    _feed(source, chunks, CHUNKS)
    _drop_last_commit(checkpoint)
    result = streams.run_stream_daily_trend(spark, source, output, checkpoint, max_files_per_trigger=1)
    expected = trends.daily_trend(tables.order_lines(spark, data_dir("odd")))
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_stream_campaign_roas_equals_batch(spark, chunks):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, output, checkpoint = (os.path.join(work, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source)
    spend = tables.read_table(spark, data_dir("odd"), "ad_spend")
    _feed(source, chunks, 2)
    streams.run_stream_campaign_roas(spark, source, spend, output, checkpoint, max_files_per_trigger=1)
    _feed(source, chunks, CHUNKS)
    result = streams.run_stream_campaign_roas(spark, source, spend, output, checkpoint, max_files_per_trigger=2)
    expected = campaigns.campaign_roas(tables.order_lines(spark, data_dir("odd")), spend)
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_stream_cancellation_rate_counts_every_line(spark, chunks):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, output, checkpoint = (os.path.join(work, p) for p in ("source", "out", "checkpoint"))
    os.makedirs(source)
    _feed(source, chunks, CHUNKS)
    result = streams.run_stream_cancellation_rate(spark, source, output, checkpoint, max_files_per_trigger=2)
    lines = tables.order_lines(spark, data_dir("odd")).where("order_date IS NOT NULL")
    total = {r["date"]: r["n"] for r in lines.groupBy(lines.order_date.alias("date")).count().withColumnRenamed("count", "n").collect()}
    got = {r["date"]: r["lines"] for r in result.collect()}
    assert got == total


def test_export_streams_take_each_file_once(spark):
    exports_table = pq.read_table(os.path.join(data_dir("sf0.01"), "export_files.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    parts = [exports_table.slice(i, 3) for i in range(0, exports_table.num_rows, 3)]
    _feed(source, parts, 1)
    streams.run_stream_scan_export_files(spark, source, f"{work}/scan", f"{work}/scan-cp", max_files_per_trigger=1)
    streams.run_stream_ingest_export_files(spark, source, f"{work}/ingest", f"{work}/ingest-cp", max_files_per_trigger=1)
    _feed(source, parts, len(parts))
    scanned = streams.run_stream_scan_export_files(spark, source, f"{work}/scan", f"{work}/scan-cp", max_files_per_trigger=1)
    ingested = streams.run_stream_ingest_export_files(
        spark, source, f"{work}/ingest", f"{work}/ingest-cp", max_files_per_trigger=1
    )
    files = tables.read_table(spark, data_dir("sf0.01"), "export_files")
    assert sorted(spark_rows(scanned)) == sorted(spark_rows(exports.scan_export_files(files)))
    batch = conform.ingest_export_files(files)
    assert ingested.count() == batch.count()
    assert ingested.select("file_id", "record_no").distinct().count() == batch.count()


def test_ingest_job_reads_exports_by_the_shops_header_names(spark):
    folder = data_dir("sf0.001")
    streamed = streams.stream_ingest_export_files(spark, folder)
    assert_same_rows(spark_rows(streamed), spark_rows(jobs.ingest_export_files(spark, folder)))


def test_cancellation_rate_matches_sql(spark, chunks):
    from conftest import duck_connection, duck_rows

    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    _feed(source, chunks, CHUNKS)
    result = streams.run_stream_cancellation_rate(spark, source, f"{work}/out", f"{work}/cp", max_files_per_trigger=3)
    expected = duck_rows(duck_connection(data_dir("odd")), streams.STREAM_CANCELLATION_RATE_SQL)
    assert_same_rows(spark_rows(result), expected, ordered=True)


def test_upsert_moves_a_reloaded_line_between_partitions(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    work = tempfile.mkdtemp(prefix="upsert-test-")
    table = os.path.join(work, "current")
    lines = tables.order_lines(spark, data_dir("sf0.001")).where("order_date IS NOT NULL")
    quality.upsert_current_lines(lines, table)
    # A made-up later load: ten lines reloaded without their dates and as refunded.
    reload = (
        lines.orderBy("order_id", "line_no").limit(10)
        .withColumn("order_date", F.lit(None).cast("date"))
        .withColumn("order_status", F.lit("refunded"))
        .withColumn("ingested_at", F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz"))
    )
    quality.upsert_current_lines(reload, table)
    current = quality.read_current_lines(spark, table)
    keys = current.groupBy("order_id", "line_no").count()
    assert keys.where("count > 1").count() == 0
    assert current.count() == lines.select("order_id", "line_no").distinct().count()
    moved = current.join(reload.select("order_id", "line_no"), ["order_id", "line_no"])
    assert moved.where("order_date IS NULL AND order_status = 'refunded'").count() == 10
