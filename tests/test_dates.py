"""Date parsing: the Persian calendar against ICU's (through DuckDB) over two
centuries, both parsers on awkward texts, and the Persian month trend."""

from __future__ import annotations

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from bazaar.functions.dates import parse_gregorian, parse_jalali, parse_order_date
from bazaar.functions.expressions import persian_parts, with_persian_month


def _icu_persian(first: str, last: str) -> dict:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'; SET Calendar='persian'")
    rows = con.execute(
        f"""SELECT CAST(floor(epoch(d) / 86400) AS BIGINT), date_part('year', d), date_part('month', d),
                   date_part('day', d)
            FROM generate_series(TIMESTAMPTZ '{first} 12:00:00+00', TIMESTAMPTZ '{last} 12:00:00+00',
                                 INTERVAL 1 DAY) AS t(d)"""
    ).fetchall()
    epoch = dt.date(1970, 1, 1)
    return {epoch + dt.timedelta(days=r[0]): (r[1], r[2], r[3]) for r in rows}


def test_persian_calendar_matches_icu(spark):
    icu = _icu_persian("1921-03-21", "2121-03-20")
    days = spark.range(len(icu)).select(F.date_add(F.lit(dt.date(1921, 3, 21)), F.col("id").cast("int")).alias("d"))
    parts = days.select("d", persian_parts("d").alias("p")).select("d", "p.year", "p.month", "p.day")
    text = parts.select(
        "d", F.format_string("%d/%d/%d", "year", "month", "day").alias("t"), "year", "month", "day"
    ).withColumn("back", parse_jalali("t"))
    got = {r["d"]: (r["year"], r["month"], r["day"], r["back"]) for r in text.collect()}
    assert len(got) == len(icu)
    for day, (y, m, d) in icu.items():
        assert got[day] == (y, m, d, day), day


def test_text_cases(spark):
    cases = {
        "1402/07/01": dt.date(2023, 9, 23),
        "1402-09-30 14:05": dt.date(2023, 12, 21),
        "1403/1/1": dt.date(2024, 3, 20),
        "1403/12/30": dt.date(2025, 3, 20),
        "1402/12/30": None,
        "1402/13/01": None,
        "1402/00/10": None,
        "۱۴۰۲/۰۷/۰۱": dt.date(2023, 9, 23),
        " 1402/07/01 ": dt.date(2023, 9, 23),
        "2023-09-23 10:15:00": dt.date(2023, 9, 23),
        "09/23/2023": dt.date(2023, 9, 23),
        "9/23/2023 9:05": dt.date(2023, 9, 23),
        "2023-02-30": None,
        "13/40/2023": None,
        "soon": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_order_date("t").alias("d"))
    assert {r["t"]: r["d"] for r in df.collect()} == cases
    greg = spark.createDataFrame([("2023-9-23",), ("9/23/2023",)], "t string").select(parse_gregorian("t"))
    assert [r[0] for r in greg.collect()] == [None, dt.date(2023, 9, 23)]


def test_persian_month_column(spark):
    df = spark.createDataFrame([(dt.date(2023, 3, 20),), (dt.date(2023, 3, 21),), (dt.date(2024, 3, 19),), (None,)], "d date")
    got = [r["m"] for r in with_persian_month(df, "d", "m").orderBy(F.col("d").asc_nulls_last()).collect()]
    assert got == ["1401-12", "1402-01", "1402-12", None]
