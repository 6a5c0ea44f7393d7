"""Publishing trips as open data in which nobody stands out."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecohort.functions import parse_timestamp
from ridecohort.operators.quality import record_hashes
from ridecohort.session import stored

LEVELS = (
    ("start_day", "start_hour", "start_station_id", "end_station_id"),
    ("start_day", "start_station_id", "end_station_id"),
    ("start_day", "start_station_id"),
)
"""What trips are grouped by, from fine to coarse."""


def trips_per_rider(raw_trips: DataFrame) -> DataFrame:
    """``trips`` of each rider in every group of the finest level; repeated deliveries of a record count once.

    Records are brought together by group and rider, where copies meet too, so they are shuffled once.
    """
    start, group = parse_timestamp("start_timestamp"), [*LEVELS[0], "user_id"]
    trips = raw_trips.select(F.to_date(start).alias("start_day"), F.hour(start).alias("start_hour"), "start_station_id", "end_station_id", "user_id", *record_hashes())
    return trips.repartition(*group).distinct().groupBy(*group).agg(F.count("*").alias("trips"))


def grouped_for_release(rows: DataFrame, fewest_riders: int) -> tuple[DataFrame, DataFrame]:
    """Groups of at least ``fewest_riders`` riders, each trip at the finest of :data:`LEVELS` that has one; and the rows left over.

    ``rows`` have the finest level's columns, ``user_id`` and ``trips``, one row per rider of a group. Riders are counted by
    plain aggregates, so a busy route is never one task's work.
    """
    released = []
    for level, keys in enumerate(LEVELS, 1):
        riders = rows if keys == LEVELS[0] else rows.groupBy(*keys, "user_id").agg(F.sum("trips").alias("trips"))
        groups = riders.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.count("user_id").alias("riders"))
        large = groups.where(F.col("riders") >= fewest_riders)
        absent = {c: F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in LEVELS[0] if c not in keys}
        released.append(large.select(F.lit(level).alias("level"), *(absent.get(c, F.col(c)) for c in LEVELS[0]), "trips", "riders"))
        taken = large.select(*(F.col(c).alias(f"_{c}") for c in keys))
        rows = rows.join(taken, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys)), "left_anti")
    return reduce(DataFrame.unionByName, released), rows


def export_open_data(spark: SparkSession, raw_trips: DataFrame, root: str, fewest_riders: int = 5) -> DataFrame:
    """Write the releasable groups of trips to ``<root>/trips``, and the trips withheld, by reason, to ``<root>/withheld``.

    ``root`` is a folder that does not exist yet. The files hold no rider ids, trip ids or exact times. Repeated
    deliveries of a record count once. Trips without a readable start or without a start station are withheld, and so are
    those whose day and station had too few riders for the coarsest level. Trips without a rider count as trips, not as riders.

    Returns the groups as written.
    """
    rows = stored(trips_per_rider(raw_trips), "trips-per-rider")
    usable = F.col("start_day").isNotNull() & F.col("start_station_id").isNotNull()

    released, left = grouped_for_release(rows.where(usable), fewest_riders)
    released.write.parquet(f"{root}/trips")
    unusable = rows.where(~usable).select(F.lit("no start").alias("reason"), "trips")
    withheld = unusable.unionByName(left.select(F.lit("too few riders").alias("reason"), "trips"))
    withheld.groupBy("reason").agg(F.sum("trips").alias("trips")).write.parquet(f"{root}/withheld")
    return spark.read.parquet(f"{root}/trips")
