"""Column helpers: time parsing, form fields, day counts, segment rules, hash split."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from valuecraft.functions.columns import (
    created_kind,
    elapsed_days,
    hash_fraction_bucket,
    parse_created,
    parse_integer_field,
    segment_code,
    value_segment,
)

# Order-time texts made up for the test, malformed ones included.
CREATED_CASES = [
    ("2018-03-01 10:15:00", dt.datetime(2018, 3, 1, 10, 15), "ok"),
    ("2018-03-01T10:15:00", dt.datetime(2018, 3, 1, 10, 15), "ok"),
    ("2018-03-01T10:15:00.5", dt.datetime(2018, 3, 1, 10, 15, 0, 500000), "ok"),
    ("2018-03-01T10:15:00.123456", dt.datetime(2018, 3, 1, 10, 15, 0, 123456), "ok"),
    ("  2018-07-04 09:30:00", dt.datetime(2018, 7, 4, 9, 30), "ok"),
    ("\t2018-07-04\n", dt.datetime(2018, 7, 4), "ok"),
    ("2018-07-04", dt.datetime(2018, 7, 4), "ok"),
    ("1900-01-01 00:00:00", dt.datetime(1900, 1, 1), "ok"),
    ("2018-02-30 10:15:00", None, "bad"),
    ("2018-02-28 24:00:00", None, "bad"),
    ("2018-02-28 23:60:00", None, "bad"),
    ("2018-02-28 23:59:60", None, "bad"),
    ("2018-03-01 10:15:00.5", dt.datetime(2018, 3, 1, 10, 15, 0, 500000), "ok"),
    ("2018-03-01  10:15:00", None, "bad"),
    ("2018-03-01T10:15:00.1234567", None, "bad"),
    ("31/12/2018 10:00", None, "bad"),
    ("not recorded", None, "bad"),
    ("TBD", None, "bad"),
    ("", None, "blank"),
    ("   ", None, "blank"),
    (None, None, "blank"),
]


def test_parse_created(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CREATED_CASES], "c string")
    rows = df.select(parse_created("c").alias("ts"), created_kind("c").alias("k")).collect()
    for (text, ts, kind), r in zip(CREATED_CASES, rows):
        assert (r["ts"], r["k"]) == (ts, kind), text


# Form values made up for the test; some are deliberately malformed, as users type them.
FIELD_CASES = [
    ("10", 10), (" 12 ", 12), ("\t19\n", 19), ("+7", 7), ("-3", -3), ("007", 7),
    ("12.5", None), ("abc", None), (None, None), ("", None), ("1e3", None), ("12,000", None),
    ("0x1F", None), ("n/a", None), ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("-9223372036854775808", -9223372036854775808), ("+", None),
]


def test_parse_integer_field(spark):
    df = spark.createDataFrame([(c,) for c, _ in FIELD_CASES], "c string")
    got = [r[0] for r in df.select(parse_integer_field("c")).collect()]
    assert got == [v for _, v in FIELD_CASES]


def test_elapsed_days_counts_whole_24_hour_periods(spark):
    pairs = [
        ("2018-11-30 23:00:00", "2018-12-01 01:00:00", 0),
        ("2018-11-30 01:00:00", "2018-12-01 01:00:00", 1),
        ("2018-11-30 01:00:01", "2018-12-01 01:00:00", 0),
        ("2018-03-10 12:00:00", "2018-03-12 11:59:59.999999", 1),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, d int").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "d"
    )
    for r in df.select(elapsed_days("a", "b").alias("got"), "d").collect():
        assert r["got"] == r["d"]


def test_elapsed_days_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2018-03-10 02:30:00", "2018-03-11 02:30:00")], "a string, b string")
        got = df.select(elapsed_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).collect()[0][0]
        assert got == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_value_segment_and_code(spark):
    df = spark.createDataFrame([(s,) for s in (0, 2, 3, 4, 5, 9, None)], "s int")
    segs = [r[0] for r in df.select(value_segment("s")).collect()]
    assert segs == ["Low-Value", "Low-Value", "Mid-Value", "Mid-Value", "High-Value", "High-Value", None]
    names = spark.createDataFrame([("Low-Value",), ("Mid-Value",), ("High-Value",)], "s string")
    assert [r[0] for r in names.select(segment_code("s")).collect()] == [0, 1, 2]
    with pytest.raises(Exception):
        spark.createDataFrame([("other",)], "s string").select(segment_code("s")).collect()


def test_hash_split_matches_md5_rule():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    keys = list(range(2000000000, 2000000400)) + [1000000077]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r["k"]: r["b"] for r in df.select("k", hash_fraction_bucket("56:", "k").alias("b")).collect()}
    con = duckdb.connect()
    exp = dict(
        con.execute(
            "SELECT k, ('0x' || left(md5('56:' || k::VARCHAR), 8))::BIGINT % 10000 FROM unnest(?::BIGINT[]) t(k)", [keys]
        ).fetchall()
    )
    assert got == exp
