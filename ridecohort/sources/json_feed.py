"""The trip feed in its delivered form: JSON Lines files in one folder per day.

A line counts if it holds exactly one complete JSON object; fields may come in any order,
and unknown ones are ignored. Every other line is set aside as it is, with its day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecohort.sources.readers import days_between, read_partition_range, typed_trips
from ridecohort.sources.schemas import RAW_TRIP_COLUMNS
from ridecohort.sources.writers import overwrite_days

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NO_NUMBER = r"""[^"\d-]*+"""
_TEXT = r'''"[^"\\]*+(?:\\.[^"\\]*+)*+"'''
BARE_NUMBER = rf"\G({_NO_NUMBER}(?:{_TEXT}{_NO_NUMBER})*+)(-?\d[\d.eE+-]*+)"
"""A number outside of quoted text, and all that stands between it and the one before."""


def parse_feed_line(line: Column) -> Column:
    """The feed's twelve fields as text, as a struct; null unless ``line`` is exactly one JSON object.

    The parser stops at the end of the first value and would accept whatever follows. So the line is read as
    the first entry of a list whose second and last is a hash of the line, which no line can
    contain. Bare numbers are quoted first, so they stay as they are written.
    """
    written = F.when(line.rlike(r":\s*-?\d"), F.regexp_replace(line, BARE_NUMBER, '$1"$2"')).otherwise(line)
    end = F.xxhash64(line).cast("string")
    fields = ", ".join(f"`{c}` string" for c in RAW_TRIP_COLUMNS)
    entries = F.from_json(F.concat(F.lit("["), written, F.lit(',{"end":"'), end, F.lit('"}]')), f"array<struct<{fields}, `end` string>>", STRICT_JSON)
    alone = (F.size(entries) == 2) & (F.try_element_at(entries, F.lit(2))["end"] == end)
    return F.when(alone, F.try_element_at(entries, F.lit(1)))


def read_feed_lines(spark: SparkSession, root: str, first, last, partition_col: str = "start_date") -> DataFrame:
    """``(line, start_date)`` of the day folders ``first..last`` under ``<root>/<partition_col>=<day>/``.

    A missing day has no lines. Only the folders of the range are listed.
    """
    lines = read_partition_range(spark, root, first, last, partition_col, LINE_SCHEMA, "text", lineSep="\n")
    return lines.select("line", F.col(partition_col).alias("start_date"))


def feed_trips(lines: DataFrame) -> DataFrame:
    """The trips of ``(line, start_date)`` in the columns of the raw trip table, repeats kept; broken lines are left out."""
    fields = parse_feed_line(F.col("line")).alias("fields")
    return lines.select(fields, "start_date").where("fields IS NOT NULL").select(*(F.col(f"fields.{c}") for c in RAW_TRIP_COLUMNS), "start_date")


def broken_lines(lines: DataFrame) -> DataFrame:
    """The lines of ``(line, start_date)`` that are no trip, unchanged."""
    return lines.where(parse_feed_line(F.col("line")).isNull())


def ingest_json_feed(
    spark: SparkSession, feed_root: str, quarantine_root: str, first: dt.date, last: dt.date, partition_col: str = "start_date"
) -> DataFrame:
    """Typed trips of the days ``first..last`` of a JSON feed, one row per readable line.

    All other lines are stored under ``<quarantine_root>/<partition_col>=<day>/``; every day of the range is
    replaced, also by no lines at all, so a repeated run gives the same quarantine.
    """
    lines = read_feed_lines(spark, feed_root, first, last, partition_col)
    broken = broken_lines(lines).withColumnRenamed("start_date", partition_col)
    overwrite_days(spark, broken, quarantine_root, partition_col, days_between(first, last))
    return typed_trips(feed_trips(lines))
