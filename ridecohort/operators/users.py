"""First-seen tracking: when each rider was first seen, as of any processing day.

``users[D]`` holds one row per rider (a null ``user_id`` is a rider too) with
the earliest parsed start time over the seed snapshot and every trip filed in
partitions up to ``D``. All grouping here is by ``user_id`` with ``min``, which
Spark aggregates partially before the shuffle, so a rider holding a third of all
trips costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecohort.functions import as_date
from ridecohort.sources.readers import on_day, snapshot_of, typed_snapshot


def first_seen_candidates(trips: DataFrame) -> DataFrame:
    """Typed trips -> ``user_id, first_timestamp`` candidates (one per trip)."""
    return trips.select("user_id", F.col("start_timestamp").alias("first_timestamp"))


def union_snapshot_candidates(previous: DataFrame, candidates: DataFrame) -> DataFrame:
    """Append a day's candidates to the previous snapshot, duplicates kept."""
    return previous.select("user_id", "first_timestamp").unionByName(
        candidates.select("user_id", "first_timestamp")
    )


def agg_first_seen(df: DataFrame) -> DataFrame:
    """Earliest ``first_timestamp`` per ``user_id`` (null when none parse)."""
    return df.groupBy("user_id").agg(F.min("first_timestamp").alias("first_timestamp"))


def distinct_snapshot(df: DataFrame) -> DataFrame:
    """Drop repeated snapshot rows."""
    return df.distinct()


def advance_snapshot(previous: DataFrame, trips_of_day: DataFrame) -> DataFrame:
    """``users[D]`` from ``users[D-1]`` and the typed trips filed under ``D``."""
    return agg_first_seen(
        union_snapshot_candidates(previous, first_seen_candidates(trips_of_day))
    )


def seed_snapshot(snapshots_raw: DataFrame, seed_day) -> DataFrame:
    """Typed ``user_id, first_timestamp`` of the stored snapshot of ``seed_day``."""
    return snapshot_of(typed_snapshot(snapshots_raw), seed_day)


def trips_since(parsed: DataFrame, first_day, last_day=None) -> DataFrame:
    """Parsed trips filed from ``first_day`` (and up to ``last_day``); ``None`` leaves
    that end open."""
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (F.col("start_date") >= as_date(first_day))
    if last_day is not None:
        cond = cond & (F.col("start_date") <= as_date(last_day))
    return parsed.where(cond)


def first_seen(seed: DataFrame, parsed: DataFrame, first_day, last_day=None) -> DataFrame:
    """``users[last_day]``: seed snapshot plus trips filed ``first_day..last_day``.

    ``parsed`` are raw trips with the parsed time in ``ts``. Without ``last_day``
    every partition counts (the rider's overall first time).
    """
    trips = trips_since(parsed, first_day, last_day).select(
        "user_id", F.col("ts").alias("first_timestamp")
    )
    return agg_first_seen(seed.select("user_id", "first_timestamp").unionByName(trips))


def with_cohort_date(users: DataFrame) -> DataFrame:
    """Add ``cohort_date``: the UTC date of ``first_timestamp``."""
    return users.withColumn("cohort_date", F.to_date("first_timestamp"))


def first_seen_by_day(seed: DataFrame, parsed: DataFrame, first_day, last_day=None) -> DataFrame:
    """``users[D]`` restricted to the riders active on ``D``, for every partition day ``D``.

    Returns ``user_id, start_date, first_timestamp, day_min_ts, day_max_ts`` with one
    row per (rider, partition day with a trip of theirs): the rider's first time
    as known on that day (seed plus trips filed up to and including it) and the
    earliest and latest parsed start filed that day. Computed as a per-(rider, day)
    aggregate and a running ``min`` over each rider's days, so its cost grows with
    rider-days, never with one rider's trip count.
    """
    daily = (
        trips_since(parsed, first_day, last_day)
        .groupBy("user_id", "start_date")
        .agg(
            F.min("ts").alias("day_min_ts"),
            F.max("ts").alias("day_max_ts"),
        )
    )
    seeded = seed.groupBy("user_id").agg(F.min("first_timestamp").alias("seed_ts"))
    # Null ids form their own group here, but never flag anything downstream.
    joined = daily.join(seeded, daily.user_id.eqNullSafe(seeded.user_id), "left").select(
        daily.user_id, "start_date", "day_min_ts", "day_max_ts", "seed_ts"
    )
    upto = Window.partitionBy("user_id").orderBy("start_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.withColumn(
        "first_timestamp",
        F.least(F.min("day_min_ts").over(upto), F.col("seed_ts")),
    ).drop("seed_ts")


def snapshot_chain(
    seed: DataFrame, parsed: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Every ``users[D]`` for ``D`` in ``first_day..last_day``, tagged ``snapshot_date``.

    Each rider's first time only changes on days they ride, so one row per
    (rider, active day) with the running minimum is expanded over the days until
    the rider's next active day. Output size is riders x days, the size of the
    full copies themselves; no join and no per-rider trip list.
    """
    daily = (
        trips_since(parsed, first_day, last_day)
        .groupBy("user_id", "start_date")
        .agg(F.min("ts").alias("day_min_ts"))
    )
    seed_rows = seed.groupBy("user_id").agg(F.min("first_timestamp").alias("day_min_ts")).withColumn(
        "start_date", as_date(first_day)
    )
    # The seed counts as known from the first processing day on.
    events = daily.unionByName(seed_rows).groupBy("user_id", "start_date").agg(
        F.min("day_min_ts").alias("day_min_ts")
    )
    w = Window.partitionBy("user_id").orderBy("start_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = events.select(
        "user_id",
        "start_date",
        F.min("day_min_ts").over(upto).alias("first_timestamp"),
        F.coalesce(
            F.date_sub(F.lead("start_date").over(w), 1), as_date(last_day)
        ).alias("valid_to"),
    )
    return spans.select(
        F.explode(F.sequence("start_date", "valid_to")).alias("snapshot_date"),
        "user_id",
        "first_timestamp",
    )


def user_growth(users: DataFrame) -> DataFrame:
    """First-time riders per cohort date and the running total of riders to date.

    Riders with no parsed time have no cohort and are left out, as is the null
    rider. The running total is a window over one row per cohort date.
    """
    per_day = (
        with_cohort_date(users)
        .where(F.col("user_id").isNotNull() & F.col("cohort_date").isNotNull())
        .groupBy("cohort_date")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    # One row per calendar day with new riders: a single ordered partition is small.
    running = Window.orderBy("cohort_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "cohort_date",
        "new_users",
        F.sum("new_users").over(running).cast("bigint").alias("total_users"),
    )


def users_on(users_by_day: DataFrame, day) -> DataFrame:
    """Rows of a ``snapshot_date``-tagged frame for one day."""
    return on_day(users_by_day, day, "snapshot_date").select("user_id", "first_timestamp")
