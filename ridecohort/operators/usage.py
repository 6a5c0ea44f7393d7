"""Trip duration aggregates: route averages per day, daily means, rolling means, profiles.

All inputs are raw trips with parsed ``ts`` and ``dur`` columns (see
:func:`ridecohort.sources.readers.with_parsed`). Means are computed from sums
and counts so they combine map-side; a day's mean weights every trip equally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecohort.sources.schemas import KEYS


def daily_route_average(parsed: DataFrame, with_trips: bool = False) -> DataFrame:
    """Mean parsed duration per ``start_date`` and route key (nulls are values).

    One row per distinct (day, user, subscriber type, start and end station, zip).
    ``avg_duration_sec`` is null when no duration of the group parses.
    """
    aggs = [F.avg("dur").alias("avg_duration_sec")]
    if with_trips:
        aggs.insert(0, F.count(F.lit(1)).alias("trips"))
    return parsed.groupBy("start_date", *KEYS).agg(*aggs)


def avg_duration_per_day(parsed: DataFrame) -> DataFrame:
    """Rows and mean parsed duration per partition day (negatives included)."""
    return parsed.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("dur").alias("avg_duration_sec")
    )


def avg_duration_rolling(parsed: DataFrame, days: int = 7) -> DataFrame:
    """Trips and mean duration over the ``days`` partition days ending at each day.

    Per-day sums and counts are rolled up with a range window over the day
    number; the window sees one row per partition day, so it stays small.
    """
    daily = parsed.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("dur").alias("s"),
        F.count("dur").alias("c"),
    )
    day_no = F.unix_date("start_date")
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "start_date",
        F.sum("n").over(w).cast("bigint").alias(f"trips_{days}d"),
        F.try_divide(F.sum("s").over(w), F.sum("c").over(w)).alias(f"avg_duration_{days}d"),
    )


def duration_by_subscriber_type(parsed: DataFrame) -> DataFrame:
    """Per day and subscriber type text as stored: trips, mean duration, unreadable durations."""
    return parsed.groupBy("start_date", "subscriber_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("dur").alias("avg_duration_sec"),
        F.count_if(F.col("dur").isNull()).alias("unreadable_durations"),
    )


def hourly_trip_profile(parsed: DataFrame) -> DataFrame:
    """Trips and mean duration by ISO weekday (1 = Monday) and UTC hour of the start."""
    return (
        parsed.where(F.col("ts").isNotNull())
        .groupBy(
            (F.weekday("ts") + 1).alias("weekday"),
            F.hour("ts").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("dur").alias("avg_duration_sec"))
    )
