"""Trips and riders per period, with subtotals by city and subscriber type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecohort.operators.profiles import known_type

PERIODS = ("day", "week", "month")
KEYS = ["period", "period_start", "by_city", "city", "by_type", "subscriber_type"]


def _start(period: str, day: Column) -> Column:
    return F.to_date(F.date_trunc(period, day))


def _split(rows: DataFrame) -> DataFrame:
    """``rows`` once for each way to split them; a column that they are not split by is null."""
    ways = F.array(*(F.struct(F.lit(c).alias("by_city"), F.lit(t).alias("by_type")) for c in (True, False) for t in (True, False)))
    others = [c for c in rows.columns if c not in ("city", "subscriber_type")]
    return rows.withColumn("s", F.explode(ways)).select(
        *others, "s.*", F.when(F.col("s.by_city"), F.col("city")).alias("city"), F.when(F.col("s.by_type"), F.col("subscriber_type")).alias("subscriber_type")
    )


def _trips(typed: DataFrame) -> DataFrame:
    per_day = typed.groupBy("start_date", "city", "subscriber_type").agg(F.count("*").alias("trips"))
    starts = F.array(*(F.struct(F.lit(p).alias("period"), _start(p, F.col("start_date")).alias("period_start")) for p in PERIODS))
    return _split(per_day.select(F.explode(starts).alias("p"), "city", "subscriber_type", "trips").select("p.*", "city", "subscriber_type", "trips"))


def _riders(typed: DataFrame) -> DataFrame:
    """Distinct riders of every period and split.

    A rider's days are the bits of one number per month. It goes on to the end of the month's last week, so that each week
    is whole in the month of its Monday.
    """
    day, month = F.col("start_date"), F.col("month")
    months = F.array_distinct(F.array(_start("month", day), _start("month", _start("week", day))))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.coalesce(F.datediff(day, month), F.lit(0)))
    parts = (
        typed.where("user_id IS NOT NULL")
        .withColumn("month", F.explode(months))
        .groupBy("user_id", "month", "city", "subscriber_type")
        .agg(F.bit_or(bit).alias("days"))
        .repartition("user_id", "month")
    )
    split = ["month", "by_city", "city", "by_type", "subscriber_type"]
    riders = _split(parts).groupBy("user_id", *split).agg(F.bit_or("days").alias("days"))

    length = F.coalesce(F.day(F.last_day(month)), F.lit(31))
    monday = F.coalesce((7 - F.weekday(month)) % 7, F.lit(0))

    def any_day(first: Column, days: Column) -> Column:
        """Riders with a trip on one of ``days`` days from the month's day ``first`` on, counted from 0."""
        bits = F.call_function("shiftleft", F.lit(1).cast("bigint"), days) - 1
        return F.count_if((first < length) & (F.call_function("shiftright", F.col("days"), first).bitwiseAND(bits) != 0))

    spans = [("day", F.lit(i), F.lit(1)) for i in range(31)] + [("week", monday + 7 * i, F.lit(7)) for i in range(5)] + [("month", F.lit(0), length)]
    counts = riders.groupBy(*split).agg(*(any_day(first, days).alias(f"_{i}") for i, (_, first, days) in enumerate(spans)))
    rows = F.array(
        *(F.struct(F.lit(p).alias("period"), F.date_add("month", first).alias("period_start"), F.col(f"_{i}").alias("riders")) for i, (p, first, _) in enumerate(spans))
    )
    return counts.select(*split[1:], F.explode(rows).alias("r")).select(*split[1:], "r.*").where("riders > 0")


def usage_cube(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``trips`` and distinct ``riders`` of every day, week and month: for each city and type, each city, each type and all.

    ``by_city`` and ``by_type`` tell which of them a row is split by. A null in a split column is the group of trips
    without a known value. Weeks start on Monday.

    Trips add up from the days of each city and type. Distinct riders of a subtotal are no sum of its parts, so riders are
    counted anew for every row, from one small row per rider, month, city and type; even a shared account has few of them.
    """
    cities = stations.groupBy("station_id").agg(F.min("city").alias("city"))
    typed = raw_trips.join(cities, raw_trips["start_station_id"] == cities["station_id"], "left").select(
        "user_id", "start_date", "city", known_type(F.col("subscriber_type")).alias("subscriber_type")
    )
    both = _trips(typed).withColumn("riders", F.lit(0).cast("bigint")).unionByName(_riders(typed).withColumn("trips", F.lit(0).cast("bigint")))
    return both.groupBy(*KEYS).agg(F.sum("trips").alias("trips"), F.sum("riders").alias("riders"))
