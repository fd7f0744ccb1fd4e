"""Uploads and loads that go wrong: odd quoting, bad bytes, huge numbers, failed
writes. All inputs are made up for the test."""

from __future__ import annotations

import datetime as dt
from itertools import islice

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bazaar.operators import conform, quality
from bazaar.schema import EXPORT_FILES, ORDER_LINES
from bazaar.sources.exports import join_lines, parse_delimited
from bazaar.sources.files import read_export_folder
from bazaar.sources.versions import VersionedTable


@pytest.mark.parametrize(
    "text, records",
    [
        ('a,b\n5" pipe,1\n7" pipe,2\n', [['5" pipe', "1"], ['7" pipe', "2"]]),
        ('a,b\n"x\ny",1\r\n"say ""hi""",2', [["x\ny", "1"], ['say "hi"', "2"]]),
        ('a,b\n"never closed,1\nnext,2\n', [['"never closed', "1"], ["next", "2"]]),
        ('a,b\n"q",x\ry\n', [["q", "x\ry"]]),
        ("a,b\n\"" + "z" * 200_000 + '",1', [["z" * 200_000, "1"]]),
    ],
)
def test_awkward_quoting_keeps_all_records(text, records):
    assert parse_delimited(text)["records"] == records


def test_files_that_are_not_utf8_are_unreadable(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "bad.csv").write_bytes(b"a,b\n\xff\xfe,2\n")
    found = {r.file_name: r.content for r in read_export_folder(spark, str(tmp_path)).collect()}
    assert found == {"good.csv": "a,b\n1,2\n", "bad.csv": None}


def test_numbers_beyond_the_range_become_null(spark):
    text = "order_id,quantity,unit_price\n1,3," + "9" * 20 + "\n2,3,4000000000000000000\n3,2,10\n"
    files = spark.createDataFrame(
        [(1, "x.csv", dt.datetime(2024, 1, 1), text)], "file_id long, file_name string, uploaded_at timestamp_ntz, content string"
    )
    found = {r.order_id: r.total_price for r in conform.ingest_export_files(files).collect()}
    assert found == {"1": None, "2": None, "3": 20}


def _line(order: int, day: dt.date, loaded: int) -> dict:
    row = dict.fromkeys(ORDER_LINES.fieldNames())
    return row | {"order_id": order, "line_no": 1, "order_date": day, "source_file": "f", "ingested_at": dt.datetime(2024, 1, loaded)}


def test_a_reload_can_empty_a_day(spark, tmp_path):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    for rows in ([_line(1, first, 1), _line(2, second, 1)], [_line(1, second, 2)], [_line(1, first, 1)]):
        quality.upsert_current_lines(spark.createDataFrame(rows, ORDER_LINES), str(tmp_path), orders_per_part=2)
    found = quality.read_current_lines(spark, str(tmp_path)).select("order_id", "order_date").collect()
    assert sorted(map(tuple, found)) == [(1, second), (2, second)]


def test_a_failed_write_leaves_the_last_version(spark, tmp_path):
    schema = StructType([StructField("name", StringType()), StructField("n", LongType())])
    table = VersionedTable(spark, str(tmp_path), schema)
    assert not table.exists() and table.read().count() == 0
    rows = spark.createDataFrame([("", 1), (None, 2), ("a", 3)], schema)
    table.replace(rows, F.pmod("n", F.lit(2)))
    broken = rows.withColumn("n", F.when(F.col("n") == 3, F.raise_error(F.lit("lost")).cast("long")).otherwise(F.col("n") + 10))
    with pytest.raises(Exception, match="lost"):
        table.replace(broken, F.lit(0), [0])
    # A manifest that was begun but not completed doesn't count either.
    (tmp_path / "manifests" / "000000000009-x").mkdir()
    assert sorted(table.read().collect(), key=str) == sorted(rows.collect(), key=str)
    table.replace(rows.where("n = 3").withColumn("n", F.lit(4).cast("long")), F.lit(0), [0])
    assert sorted(r.n for r in table.read().collect()) == [1, 3, 4]


def test_commas_before_one_or_two_last_digits_are_decimal_marks(spark):
    texts = {"12,50": 12.5, "1.234,5": 1234.5, "12,500": 12500, "1,234,567.5": 1234567.5, "۱۲٫۵": 12.5, "-3,25": -3.25, "a,5": None}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = table.select("text", conform.parse_number("text").cast("double")).collect()
    assert dict(map(tuple, found)) == texts


def test_records_are_found_before_the_rest_is_read():
    def lines():
        yield from ["a,b", '1,"two', 'lines"']
        raise AssertionError("read too far")

    assert list(islice(join_lines(lines()), 2)) == ["a,b", '1,"two\nlines"']


def test_headers_alone_are_those_of_the_whole_text(spark):
    texts = [
        "item,sales\n1,2\n", "item,sales", '"item","sales"\n1,2\n', '"it\nem",sales\r\n1,2\n', 'size 5" pipe,item\n1,"2"\n',
        "\ufeff\n \n item ;sales\r\n1;2\n", ";;\nitem;sales\n", '"item,sales\n1,2\n', ",,\n--\n", "", " \n\n",
    ]
    rows = [(i, f"{i}.csv", dt.datetime(2024, 4, 1), text) for i, text in enumerate(texts)]
    found = conform.map_headers(spark.createDataFrame(rows, EXPORT_FILES).coalesce(1)).collect()
    expected = {i: parsed["header"] for i, text in enumerate(texts) if (parsed := parse_delimited(text))}
    assert {r.file_id: r.header for r in found} == expected
