"""The steps of the daily jobs as runnable queries, for inspecting one stage at a time.

Each function reads the warehouse folder and returns one intermediate of the
daily pipeline for processing day :data:`STEP_DAY` (scans, projections, joins,
aggregates, scalar expressions and sinks). Sinks write real partitions under the
shared folder and return them as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecohort.functions import days_ago, epoch_seconds, horizon_indicator
from ridecohort.operators import retention as R
from ridecohort.operators import users as U
from ridecohort.operators.usage import daily_route_average
from ridecohort.plans.jobs import RetentionStore, USERS_SCHEMA
from ridecohort.session import fresh_dir
from ridecohort.sources.readers import on_day, read_table, typed_trips, with_parsed
from ridecohort.sources.schemas import HORIZONS, KEYS, select_column_set
from ridecohort.sources.writers import overwrite_partition
from ridecohort.tables import FIRST_DAY, SEED_DAY, Warehouse

# Processing day of the step queries, and the day whose look-back hits the
# stored aggregates (its day-3 look-back is before the first processed day).
STEP_DAY = dt.date(2024, 3, 10)
LOOKBACK_DAY = FIRST_DAY


def _prev(day: dt.date, n: int = 1) -> dt.date:
    return day - dt.timedelta(days=n)


def _users_as_of(w: Warehouse, day: dt.date) -> DataFrame:
    return U.first_seen(U.seed_snapshot(w.snapshots(), SEED_DAY), w.trips(), FIRST_DAY, day)


def _trips_of(w: Warehouse, day: dt.date) -> DataFrame:
    return typed_trips(on_day(w.raw_trips(), day))


# -- scans -------------------------------------------------------------------------


def scan_trips_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of the processing day, the kept columns only."""
    w = Warehouse.at(spark, data_dir)
    return select_column_set(_trips_of(w, STEP_DAY), "trip")


def scan_user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored first-seen snapshot, times parsed."""
    w = Warehouse.at(spark, data_dir)
    return U.seed_snapshot(w.snapshots(), SEED_DAY)


def scan_agg_lookback(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """The stored route rows of ``LOOKBACK_DAY - horizon``."""
    w = Warehouse.at(spark, data_dir)
    return on_day(w.route_averages(), _prev(LOOKBACK_DAY, horizon)).select(*KEYS, "avg_duration_sec")


# -- projections and filters ---------------------------------------------------------


def project_column_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``uniqueUser`` column set of the latest stored snapshot, as stored."""
    w = Warehouse.at(spark, data_dir)
    return select_column_set(on_day(w.snapshots(), SEED_DAY, "snapshot_date"), "uniqueUser")


def project_first_seen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing day's trips as first-seen candidates."""
    w = Warehouse.at(spark, data_dir)
    return U.first_seen_candidates(_trips_of(w, STEP_DAY))


def _tenure_of_day(w: Warehouse, day: dt.date) -> DataFrame:
    trips = _trips_of(w, day).select("user_id", "start_timestamp")
    users = _users_as_of(w, day)
    return R.fn_tenure_days(trips.join(users, "user_id"))


def filter_tenure(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """The processing day's trips whose tenure is ``horizon`` days."""
    w = Warehouse.at(spark, data_dir)
    return R.filter_tenure(_tenure_of_day(w, STEP_DAY), horizon).select(
        "user_id", "start_timestamp", "user_days_of_join"
    )


# -- joins ----------------------------------------------------------------------------


def join_trips_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing day's trips with first times as known the day before
    (the day's new riders stay unmatched)."""
    w = Warehouse.at(spark, data_dir)
    trips = _trips_of(w, STEP_DAY).select("user_id", "start_timestamp")
    return R.join_trips_first_seen(trips, _users_as_of(w, _prev(STEP_DAY)))


def _returners(w: Warehouse, day: dt.date) -> DataFrame:
    tenure = _tenure_of_day(w, day).where(F.col("user_days_of_join").isin(*HORIZONS))
    return R.distinct_returners(tenure)


def join_agg_returners(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Route rows of ``day - horizon`` with the tenure of riders back on ``day``."""
    w = Warehouse.at(spark, data_dir)
    agg = daily_route_average(on_day(w.trips(), _prev(STEP_DAY, horizon))).drop("start_date")
    returners = R.filter_tenure(_returners(w, STEP_DAY), horizon)
    return R.join_agg_returners(agg, returners).select(*KEYS, "avg_duration_sec", "user_days_of_join")


# -- aggregates ------------------------------------------------------------------------


def agg_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route averages of every processed day."""
    w = Warehouse.at(spark, data_dir)
    return daily_route_average(U.trips_since(w.trips(), FIRST_DAY))


def agg_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rider's earliest time over the seed snapshot and all trips."""
    w = Warehouse.at(spark, data_dir)
    return U.first_seen(U.seed_snapshot(w.snapshots(), SEED_DAY), w.trips(), None)


def distinct_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders back on the processing day with a tenure of 1, 3 or 7 days."""
    return _returners(Warehouse.at(spark, data_dir), STEP_DAY)


def distinct_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """``users[day]`` de-duplicated after being supplied twice."""
    w = Warehouse.at(spark, data_dir)
    users = _users_as_of(w, STEP_DAY)
    return U.distinct_snapshot(users.unionByName(users))


def union_snapshot_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous day's snapshot followed by the day's candidates, duplicates kept."""
    w = Warehouse.at(spark, data_dir)
    return U.union_snapshot_candidates(
        _users_as_of(w, _prev(STEP_DAY)), U.first_seen_candidates(_trips_of(w, STEP_DAY))
    )


def agg_retention_flags(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Route rows of ``day - horizon`` re-grouped into 0/1 flags."""
    w = Warehouse.at(spark, data_dir)
    agg = daily_route_average(on_day(w.trips(), _prev(STEP_DAY, horizon))).drop("start_date")
    returners = R.filter_tenure(_returners(w, STEP_DAY), horizon)
    return R.agg_retention_flags(R.join_agg_returners(agg, returners))


# -- scalar functions --------------------------------------------------------------------


def fn_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds of the processing day's start times, parsed from the raw text."""
    w = Warehouse.at(spark, data_dir)
    return with_parsed(on_day(w.raw_trips(), STEP_DAY)).select(
        "user_id", epoch_seconds("ts").alias("start_epoch")
    )


def fn_tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure in elapsed days of every processed trip, from the first time known that day."""
    w = Warehouse.at(spark, data_dir)
    trips = U.trips_since(w.trips(), FIRST_DAY)
    by_day = U.first_seen_by_day(U.seed_snapshot(w.snapshots(), SEED_DAY), trips, FIRST_DAY)
    return trips.join(by_day.select("user_id", "start_date", "first_timestamp"), ["user_id", "start_date"]).select(
        "user_id",
        F.col("ts").alias("start_timestamp"),
        R.tenure("ts", "first_timestamp").alias("user_days_of_join"),
    )


def fn_horizon_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of tenure 1, 3 and 7 for the processing day's trips."""
    w = Warehouse.at(spark, data_dir)
    t = _tenure_of_day(w, STEP_DAY)
    return t.select(
        "user_id", *[horizon_indicator("user_days_of_join", n).alias(f"is_day{n}") for n in HORIZONS]
    )


def fn_days_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each partition day and horizon, the look-back day."""
    w = Warehouse.at(spark, data_dir)
    days = w.raw_trips().select(F.col("start_date").alias("processed_date")).distinct()
    return days.select(
        "processed_date", F.explode(F.array(*[F.lit(n) for n in HORIZONS])).alias("horizon")
    ).withColumn("lookback_date", days_ago("processed_date", F.col("horizon")))


def fn_parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed durations of the processing day's trips."""
    w = Warehouse.at(spark, data_dir)
    return _trips_of(w, STEP_DAY).select("user_id", "duration_sec")


# -- sinks ---------------------------------------------------------------------------------


def sink_user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``users[day]`` as the day's snapshot partition and read it back."""
    w = Warehouse.at(spark, data_dir)
    store = RetentionStore(fresh_dir(spark, "sink-users"))
    overwrite_partition(_users_as_of(w, STEP_DAY), store.snapshots, STEP_DAY, "snapshot_date")
    return read_table(spark, f"{store.snapshots}/snapshot_date={STEP_DAY}", USERS_SCHEMA)


def sink_daily_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day's route averages as its aggregate partition and read them back."""
    w = Warehouse.at(spark, data_dir)
    store = RetentionStore(fresh_dir(spark, "sink-agg"))
    overwrite_partition(daily_route_average(on_day(w.trips(), STEP_DAY)), store.aggregates, STEP_DAY)
    return store.aggregate(spark, STEP_DAY)


def sink_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processing day's retention rows of every horizon under ``day - N``
    and read them back, tagged with day and horizon."""
    from ridecohort.plans.backfill import retention_rows

    w = Warehouse.at(spark, data_dir)
    store = RetentionStore(fresh_dir(spark, "sink-retention"))
    rows = retention_rows(w)
    for n in HORIZONS:
        lookback = _prev(STEP_DAY, n)
        part = rows.where((F.col("horizon") == n) & (F.col("start_date") == F.lit(lookback)))
        overwrite_partition(part.drop("horizon"), store.retention(n), lookback)
    return store.all_retention(spark)

