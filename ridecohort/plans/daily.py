"""Runnable daily jobs over a warehouse folder.

Each function takes a session and the folder holding the input tables, seeds
the job store from history where the job needs earlier outputs, runs the job
(writing real partitions under the shared folder named by
``spark.checkpoint.dir``) and returns what it wrote, read back from the files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridecohort.plans.jobs import (
    RetentionStore,
    bootstrap_store,
    run_daily,
    run_daily_avg_duration,
    run_retention,
    run_unique_users,
    trips_of,
)
from ridecohort.session import fresh_dir
from ridecohort.sources.readers import typed_trips
from ridecohort.sources.schemas import HORIZONS, check_horizon
from ridecohort.tables import FIRST_DAY, SEED_DAY, Warehouse

# Default processing day of the retention jobs: far enough into the trip span
# that every horizon looks back at processed days.
RETENTION_DAY = dt.date(2024, 3, 10)


def _store(spark: SparkSession, purpose: str, root: str | None) -> RetentionStore:
    return RetentionStore(root or fresh_dir(spark, purpose))


def _seed(spark: SparkSession, w: Warehouse, store: RetentionStore, seed_day: dt.date, snapshot_day: dt.date, agg_days=()) -> None:
    bootstrap_store(spark, store, w.trips(), w.snapshots(), w.route_averages(), seed_day, snapshot_day, agg_days)


def job_unique_users(
    spark: SparkSession, data_dir: str, day: dt.date = FIRST_DAY, store_root: str | None = None, seed_day: dt.date = SEED_DAY
) -> DataFrame:
    """Advance the first-seen snapshot to ``day`` and return ``users[day]`` as stored."""
    w = Warehouse.at(spark, data_dir)
    store = _store(spark, "unique-users", store_root)
    _seed(spark, w, store, seed_day, day - dt.timedelta(days=1))
    run_unique_users(spark, typed_trips(trips_of(w.raw_trips(), day)), store, day)
    return store.snapshot(spark, day)


def job_daily_avg_duration(
    spark: SparkSession, data_dir: str, day: dt.date = FIRST_DAY, store_root: str | None = None
) -> DataFrame:
    """Store the route averages of ``day`` and return them as stored."""
    w = Warehouse.at(spark, data_dir)
    store = _store(spark, "daily-agg", store_root)
    run_daily_avg_duration(spark, typed_trips(trips_of(w.raw_trips(), day)), store, day)
    return store.aggregate(spark, day)


def job_retention(
    spark: SparkSession,
    data_dir: str,
    horizon: int,
    day: dt.date = RETENTION_DAY,
    store_root: str | None = None,
    seed_day: dt.date = SEED_DAY,
) -> DataFrame:
    """Run the N-day retention job for ``day`` and return the stored rows of ``day - N``.

    Reads ``users[day]`` and the route rows of ``day - N`` as stored, and writes ``day - N`` of the horizon alone.
    """
    check_horizon(horizon)
    w = Warehouse.at(spark, data_dir)
    store = _store(spark, f"retention-{horizon}", store_root)
    lookback = day - dt.timedelta(days=horizon)
    _seed(spark, w, store, seed_day, day, [lookback])
    store.known_snapshot(spark, day)
    run_retention(spark, typed_trips(trips_of(w.raw_trips(), day)), store, day, horizon)
    return store.retention_rows(spark, horizon, lookback)


def job_retention_day1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily 1-day retention job for the default processing day."""
    return job_retention(spark, data_dir, 1)


def job_retention_day3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily 3-day retention job for the default processing day."""
    return job_retention(spark, data_dir, 3)


def job_retention_day7(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily 7-day retention job for the default processing day."""
    return job_retention(spark, data_dir, 7)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = RETENTION_DAY,
    store_root: str | None = None,
    seed_day: dt.date = SEED_DAY,
) -> DataFrame:
    """All five jobs for ``day`` in dependency order; rows written per output."""
    w = Warehouse.at(spark, data_dir)
    store = _store(spark, "daily-run", store_root)
    _seed(spark, w, store, seed_day, day - dt.timedelta(days=1), [day - dt.timedelta(days=n) for n in HORIZONS])
    return run_daily(spark, trips_of(w.raw_trips(), day), store, day)
