"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import (
    clean_text,
    hex_color,
    is_bad_date,
    is_integer_text,
    minutes_decimal,
    percent_text,
    schedule_hour,
    schedule_seconds,
    strip_cr,
    time_key,
    to_date,
    to_int,
)


def test_text_cleaning(spark):
    df = spark.createDataFrame([("a\r",), (" b \r",), ("",), (None,), ("\r",)], "v string")
    got = df.select(strip_cr("v").alias("s"), clean_text("v").alias("c")).collect()
    assert [(r.s, r.c) for r in got] == [("a", "a"), (" b ", "b"), ("", None), (None, None), ("", None)]


def test_integer_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("x11",), ("",), ("-1",), ("7a",), ("99999999999",)], "v string")
    got = df.select(to_int("v").alias("i"), is_integer_text("v").alias("ok")).collect()
    assert [r.i for r in got] == [12, None, None, -1, None, None]
    assert [r.ok for r in got] == [True, False, False, True, False, False]


def test_iso_dates(spark):
    df = spark.createDataFrame([(" 2010-05-01 ",), ("2010-02-30",), ("",), ("2024-01-05\r",), ("2010-2-3",)], "v string")
    got = df.select(to_date("v").alias("d"), is_bad_date("v").alias("bad")).collect()
    assert [r.d for r in got] == [dt.date(2010, 5, 1), None, None, dt.date(2024, 1, 5), None]
    assert [r.bad for r in got] == [False, True, False, False, True]


def test_schedule_times_pass_midnight(spark):
    df = spark.createDataFrame([("8:05:09",), ("24:10:00",), ("25:61:00",), ("12:00",)], "t string")
    got = df.select(
        schedule_seconds("t").alias("s"), time_key(schedule_seconds("t")).alias("k"), schedule_hour("t").alias("h")
    ).collect()
    assert [r.s for r in got] == [8 * 3600 + 5 * 60 + 9, 24 * 3600 + 600, None, None]
    assert [r.k for r in got] == [805, 10, None, None]
    assert [r.h for r in got][:2] == [8, 24]


def test_minutes_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(3,), (-3,), (100,), (-61,)], "s int")
    got = [r.m for r in df.select(minutes_decimal(F.col("s")).alias("m")).collect()]
    assert got == [Decimal("0.05"), Decimal("-0.05"), Decimal("1.67"), Decimal("-1.02")]


def test_colours_and_percent_text(spark):
    df = spark.createDataFrame(
        [("#97c4df", 395, 400), ("c4df60", 5, 400), ("#12345", 1, 3), (None, 0, 0)], "c string, n int, d int"
    )
    got = df.select(
        hex_color("c").alias("h"),
        percent_text(F.col("n").cast("decimal(20,2)"), F.col("d").cast("decimal(20,2)")).alias("p"),
    ).collect()
    assert [r.h for r in got] == ["#97C4DF", "#C4DF60", None, None]
    assert [r.p for r in got] == ["98.75%", "1.25%", "33.33%", None]
