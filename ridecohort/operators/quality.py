"""Data-quality checks of the trip feed and of stored snapshots.

The feed repeats records, files some late, and carries unreadable or missing
values. These operators measure and isolate those problems; they never fix
rows silently. Exact copies are told by two hashes of the full row, so that
aggregations hold and shuffle a few numbers for each record, not its texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecohort.functions import parse_duration, parse_timestamp
from ridecohort.sources.schemas import RAW_TRIP_COLUMNS

ALL_COLUMNS = [*RAW_TRIP_COLUMNS, "start_date"]


def record_hashes() -> list[Column]:
    """Two hashes that tell whole feed records apart, so that exact copies are found without shuffling their texts.

    Hashes skip nulls, so they include which fields are null.
    """
    fields = [F.col(c) for c in ALL_COLUMNS]
    empty = [c.isNull() for c in fields]
    return [F.xxhash64(*fields, *empty).alias("one"), F.xxhash64(F.lit(1), *empty, *fields).alias("two")]


def full_row_copies(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct full feed row (nulls equal) with its hashes ``one`` and ``two``, the ``columns`` asked for and ``copies``."""
    return raw.select(*columns, *record_hashes()).groupBy(*columns, "one", "two").agg(F.count("*").alias("copies"))


def quarantine_reasons(raw: DataFrame) -> Column:
    """Array of failed checks among 'user_id', 'start_timestamp', 'duration_sec'."""
    dur = parse_duration("duration_sec")
    checks = [
        F.when(F.col("user_id").isNull(), F.lit("user_id")),
        F.when(parse_timestamp("start_timestamp").isNull(), F.lit("start_timestamp")),
        F.when(dur.isNull() | (dur < 0), F.lit("duration_sec")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_trips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed trips, quarantined raw rows with ``reasons``).

    A row is quarantined when its rider id is null, its start time unreadable,
    or its duration unreadable or negative. Clean plus quarantined equals the input.
    """
    tagged = raw.withColumn("reasons", quarantine_reasons(raw))
    bad = F.size("reasons") > 0
    quarantine = tagged.where(bad).select(*ALL_COLUMNS, "reasons")
    clean = tagged.where(~bad).select(
        "user_id",
        "subscriber_type",
        parse_duration("duration_sec").alias("duration_sec"),
        "start_station_id",
        "zip_code",
        "end_station_id",
        parse_timestamp("start_timestamp").alias("start_timestamp"),
        "start_date",
    )
    return clean, quarantine


def trip_quality_report(raw: DataFrame) -> DataFrame:
    """Per partition day: rows, repeated rows, null riders, unreadable times and
    durations, negative durations, rides over a day, late rows and unreturned bikes."""
    ts, dur = F.col("_ts"), F.col("_dur")
    counts = (
        raw.withColumn("_ts", parse_timestamp("start_timestamp"))
        .withColumn("_dur", parse_duration("duration_sec"))
        .groupBy("start_date")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("user_id").isNull()).alias("null_users"),
            F.count_if(ts.isNull()).alias("bad_times"),
            F.count_if(dur.isNull()).alias("bad_durations"),
            F.count_if(dur < 0).alias("negative_durations"),
            F.count_if(dur > 86400).alias("long_rides"),
            F.count_if(F.to_date(ts) < F.col("start_date")).alias("late_rows"),
            F.count_if(F.col("end_station_id").isNull()).alias("no_return"),
        )
    )
    repeated = full_row_copies(raw, "start_date").groupBy("start_date").agg(F.sum(F.col("copies") - 1).alias("repeated_rows"))
    # one row per day on both sides; a day may be null
    return counts.join(repeated.withColumnRenamed("start_date", "_day"), F.col("start_date").eqNullSafe(F.col("_day"))).select(
        "start_date", "rows", "repeated_rows", "null_users", "bad_times", "bad_durations", "negative_durations", "long_rides", "late_rows", "no_return"
    )


def late_arrival_report(parsed: DataFrame) -> DataFrame:
    """Rows whose start's UTC date differs from their partition day, per (partition, trip day)."""
    return (
        parsed.where(F.col("ts").isNotNull())
        .select("start_date", F.to_date("ts").alias("trip_day"))
        .where(F.col("trip_day") != F.col("start_date"))
        .groupBy("start_date", "trip_day")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("days_late", F.datediff("start_date", "trip_day"))
    )


def duplicate_trip_report(raw: DataFrame) -> DataFrame:
    """Every full row present more than once, with its number of copies.

    Only records whose hashes repeat are grouped by their texts. They are looked up, so that no task sorts whole records.
    """
    repeated = full_row_copies(raw).where(F.col("copies") > 1).select("one", "two").hint("shuffle_hash")
    found = raw.select(*ALL_COLUMNS, *record_hashes()).join(repeated, ["one", "two"], "left_semi")
    return found.groupBy(*ALL_COLUMNS).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def trip_id_collisions(raw: DataFrame) -> DataFrame:
    """Trip ids carried by two or more distinct full rows."""
    return (
        full_row_copies(raw, "trip_id", "user_id")
        .groupBy("trip_id")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("user_id").alias("users"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def snapshot_consistency_check(snapshots_raw: DataFrame) -> DataFrame:
    """Problems between consecutive stored snapshot dates: riders missing or moved
    later, repeated (date, rider) rows, unreadable times. A null id is a rider."""
    per = snapshots_raw.groupBy("snapshot_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(parse_timestamp("first_timestamp")).alias("t"),
        F.count_if(parse_timestamp("first_timestamp").isNull()).alias("bad"),
    )
    dates = snapshots_raw.select("snapshot_date").distinct()
    # One row per stored date: a single ordered window is small.
    prev = dates.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))
    cur = per.join(prev, "snapshot_date")
    p = per.select(
        F.col("snapshot_date").alias("prev_date"),
        F.col("user_id").alias("p_user"),
        F.col("t").alias("p_t"),
    )
    on = (cur.prev_date == p.prev_date) & cur.user_id.eqNullSafe(p.p_user)
    later = cur.join(p, on).where(F.col("t") > F.col("p_t")).select(
        "snapshot_date", "user_id", F.lit("later").alias("issue"), F.lit(None).cast("bigint").alias("detail")
    )
    pairs = prev.where(F.col("prev_date").isNotNull())
    prev_users = pairs.join(p, "prev_date")
    cur_keys = per.select(F.col("snapshot_date").alias("c_date"), F.col("user_id").alias("c_user"))
    missing = (
        prev_users.join(
            cur_keys,
            (prev_users.snapshot_date == cur_keys.c_date) & prev_users.p_user.eqNullSafe(cur_keys.c_user),
            "left_anti",
        )
        .select(
            "snapshot_date",
            F.col("p_user").alias("user_id"),
            F.lit("missing").alias("issue"),
            F.lit(None).cast("bigint").alias("detail"),
        )
    )
    repeated = per.where(F.col("n") > 1).select(
        "snapshot_date", "user_id", F.lit("repeated").alias("issue"), F.col("n").alias("detail")
    )
    unreadable = per.where(F.col("bad") > 0).select(
        "snapshot_date", "user_id", F.lit("unreadable").alias("issue"), F.lit(None).cast("bigint").alias("detail")
    )
    return missing.unionByName(later).unionByName(repeated).unionByName(unreadable)


def partition_coverage_report(
    trips_raw: DataFrame, snapshots_raw: DataFrame, aggs: DataFrame
) -> DataFrame:
    """Per day from the earliest to the latest day in any dataset: rows of trips,
    snapshots and aggregates, and whether the snapshot chain has a gap there."""
    t = trips_raw.groupBy(F.col("start_date").alias("day")).agg(F.count(F.lit(1)).alias("trip_rows"))
    s = snapshots_raw.groupBy(F.col("snapshot_date").alias("day")).agg(F.count(F.lit(1)).alias("snapshot_rows"))
    a = aggs.groupBy(F.col("start_date").alias("day")).agg(F.count(F.lit(1)).alias("agg_rows"))
    present = t.select("day").unionByName(s.select("day")).unionByName(a.select("day"))
    bounds = present.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    j = days.join(t, "day", "left").join(s, "day", "left").join(a, "day", "left")
    j = j.select(
        "day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("trip_rows", "snapshot_rows", "agg_rows")],
    )
    # One row per calendar day: a single ordered window is small.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max((F.col("snapshot_rows") > 0).cast("int")).over(before)
    return j.withColumn(
        "snapshot_gap", (F.col("snapshot_rows") == 0) & (F.coalesce(earlier, F.lit(0)) == 1)
    )


__all__ = [
    "duplicate_trip_report",
    "full_row_copies",
    "late_arrival_report",
    "partition_coverage_report",
    "quarantine_reasons",
    "snapshot_consistency_check",
    "split_trips",
    "trip_id_collisions",
    "trip_quality_report",
]
