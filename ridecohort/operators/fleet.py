"""How many bikes are in use at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecohort.functions import parse_timestamp
from ridecohort.operators.quality import record_hashes


def rides(raw_trips: DataFrame) -> DataFrame:
    """``(start, end)`` of every ride with a readable start and a later readable end; exact copies of a record count once."""
    return (
        raw_trips.select(parse_timestamp("start_timestamp").alias("start"), parse_timestamp("end_date").alias("end"), *record_hashes())
        .where("end > start")
        .distinct()
        .select("start", "end")
    )


def peak_bikes_in_use(raw_trips: DataFrame) -> DataFrame:
    """``day, peak_bikes, peak_time``: the most rides under way at one moment of each day, and the first such moment.

    A ride is under way from its start, included, to its end, excluded. Days run from the earliest to the latest start.
    Starts and ends are first summed per second. A day's sum is then all that later days need of it, so the
    running count never passes through one task: days are counted each for themselves, from what the days before
    leave in use.
    """
    found = rides(raw_trips)
    changes = found.select(F.explode(F.array(F.struct(F.col("start").alias("time"), F.lit(1).alias("change")), F.struct(F.col("end").alias("time"), F.lit(-1).alias("change")))).alias("c"))
    seconds = changes.groupBy("c.time").agg(F.sum("c.change").alias("change"))
    span = found.agg(F.to_date(F.min("start")).alias("first"), F.to_date(F.max("start")).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # every day has a moment at midnight, when the bikes of the day before are still in use
    midnights = days.select(F.col("day").cast("timestamp").alias("time"), F.lit(0).cast("long").alias("change"))
    moments = seconds.union(midnights).groupBy("time").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("time"))

    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # over one row per day
    carried = moments.groupBy("day").agg(F.sum("change").alias("change")).select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("time"))
    counted = moments.withColumn("running", running).join(carried, "day").join(days, "day", "left_semi")
    in_use = F.col("carried") + F.col("running")
    return counted.groupBy("day").agg(F.max(in_use).alias("peak_bikes"), F.max_by("time", F.struct(in_use, -F.unix_seconds("time"))).alias("peak_time"))
