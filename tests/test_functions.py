"""Column expressions on hand-built rows, including odd ones (made up for the tests)."""

import datetime

from pyspark.sql import functions as F
from tidewater.functions.numbers import parse_decimal, parse_integer, rounded_mean
from tidewater.functions.text import is_nonblank, split_words, strip_controls
from tidewater.functions.times import local_day_key, local_time_text, millis_to_local_midnight


def test_strip_and_blank(spark):
    rows = [("\x00 a b \x1f\r\n",), ("   ",), ("",), (None,), (" ",), ("\t\x0b",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(strip_controls("s").alias("t"), is_nonblank("s").alias("b")).collect()
    assert [r.t for r in got] == ["a b", "", "", None, " ", ""]
    assert [r.b for r in got] == [True, False, False, False, True, False]


def test_split_words_drops_empty_tokens(spark):
    rows = [("  Stone stone\t, lamp.\r\n\x0bcafé x  ",), ("",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.w for r in df.select(split_words("s").alias("w")).collect()]
    assert got == [["Stone", "stone", ",", "lamp.", "café x"], [], [], None]


def test_strict_numbers(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("+4",), (" 5",), ("1e3",), ("3.5",), (".5",),
                                ("NaN",), ("",), ("99999999999999999999",)], "s string")
    got = df.select(parse_integer("s").alias("i"), parse_decimal("s").alias("d")).collect()
    assert [r.i for r in got] == [12, -3, 4, None, None, None, None, None, None, None]
    assert [r.d for r in got] == [12.0, -3.0, 4.0, None, None, 3.5, 0.5, None, None, 1e20]


def test_rounded_mean_halves_away_from_zero(spark):
    rows = [(1, "1.00"), (1, "1.01"), (2, "-1.00"), (2, "-1.01"), (3, "2.675"), (4, "1"), (4, "2"),
            (4, "2"), (5, None)]
    df = spark.createDataFrame(rows, "k int, v string").withColumn("v", F.col("v").cast("decimal(18,6)"))
    agg = df.groupBy("k").agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    got = {r.k: r.m for r in agg.select("k", rounded_mean("s", "n", 2).alias("m")).collect()}
    assert got == {1: 1.01, 2: -1.01, 3: 2.68, 4: 1.67, 5: None}


def test_local_time_labels(spark):
    utc = datetime.timezone.utc
    rows = [(datetime.datetime(2026, 3, 1, 16, 0, 0, tzinfo=utc),),
            (datetime.datetime(2026, 3, 1, 15, 59, 59, 999500, tzinfo=utc),),
            (datetime.datetime(2026, 2, 28, 23, 0, 0, tzinfo=utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(local_time_text("ts", 480).alias("t"), local_day_key("ts", 480).alias("d"),
                    millis_to_local_midnight("ts", 480).alias("m")).collect()
    assert [tuple(r) for r in got] == [
        ("2026/03/02 00:00:00", "20260302", 86_400_000),
        ("2026/03/01 23:59:59", "20260301", 1),
        ("2026/03/01 07:00:00", "20260301", 61_200_000),
    ]
