"""Parsing of the feed's text fields; the inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridecohort.functions import calendar_days, elapsed_days, parse_duration, parse_timestamp


def test_timestamps(spark):
    rows = [
        ("2024-03-01 10:00:00 UTC", dt.datetime(2024, 3, 1, 10)),
        ("2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 10)),
        ("2024-13-45 25:61:00 UTC", None),
        ("2024-02-30 10:00:00", None),
        ("03/14/2024 8:15", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string").select(parse_timestamp("s").alias("t"))
    assert [r["t"] for r in df.collect()] == [r[1] for r in rows]


def test_durations(spark):
    rows = [("413", 413.0), ("413.0", 413.0), ("-5", -5.0), ("n/a", None), ("", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string").select(parse_duration("s").alias("d"))
    assert [r["d"] for r in df.collect()] == [r[1] for r in rows]


def test_elapsed_and_calendar_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 2, 9, 59, 59), dt.datetime(2024, 3, 1, 10)),
         (dt.datetime(2024, 2, 29, 9), dt.datetime(2024, 3, 1, 10))],
        "a timestamp, b timestamp",
    )
    out = df.select(elapsed_days("a", "b").alias("e"), calendar_days("a", "b").alias("c")).collect()
    # -25 hours rounds down to -2 whole days, unlike truncation toward zero.
    assert [(r["e"], r["c"]) for r in out] == [(0, 1), (-2, -1)]
    assert df.select(F.lit(1)).count() == 2
