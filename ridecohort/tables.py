"""Where the input tables live: one folder holding ``<name>.parquet`` per table.

``trip_logs`` is the raw trip feed, ``rider_snapshots`` the stored first-seen
snapshots, ``route_averages`` the stored daily route aggregates and
``bike_stations`` the station list. Each table may be a single Parquet file or a
(partitioned) folder of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecohort.session import use_utc
from ridecohort.sources.readers import (
    read_agg_table,
    read_raw_trips,
    read_snapshot_table,
    read_stations,
    with_parsed,
)

# The stored snapshot that seeds first-seen tracking, and the first day the
# daily jobs process (the day after it).
SEED_DAY = dt.date(2024, 2, 29)
FIRST_DAY = SEED_DAY + dt.timedelta(days=1)


@dataclass(frozen=True)
class Warehouse:
    """Input tables under ``root``."""

    root: str
    spark: SparkSession

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(root.rstrip("/"), use_utc(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw_trips(self) -> DataFrame:
        return read_raw_trips(self.spark, self.path("trip_logs"))

    def trips(self) -> DataFrame:
        """Raw trips plus parsed ``ts`` and ``dur``."""
        return with_parsed(self.raw_trips())

    def feed_lines(self) -> DataFrame:
        """``(line, start_date)`` of the days that the feed delivered after those of the trip table."""
        return self.spark.read.parquet(self.path("trip_feed_lines")).select("line", "start_date")

    def snapshots(self) -> DataFrame:
        return read_snapshot_table(self.spark, self.path("rider_snapshots"))

    def route_averages(self) -> DataFrame:
        return read_agg_table(self.spark, self.path("route_averages"))

    def stations(self) -> DataFrame:
        return read_stations(self.spark, self.path("bike_stations"))


def last_day(trips: DataFrame):
    """The last partition day, as a scalar subquery column."""
    return trips.select(F.max("start_date")).scalar()


def last_day_value(trips: DataFrame) -> dt.date:
    """The last partition day as a driver-side value (one aggregated row)."""
    return trips.select(F.max("start_date").alias("d")).first()["d"]
