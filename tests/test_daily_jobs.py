"""The five daily jobs on a published example day of nine trips with its snapshot and
route rows, and the edge cases of the retention rule on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridecohort.functions import parse_timestamp
from ridecohort.operators.retention import day_retention
from ridecohort.plans.jobs import RetentionStore, run_daily, run_retention, run_unique_users
from ridecohort.sources.readers import read_trip_partition, typed_trips
from ridecohort.sources.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from ridecohort.sources.writers import overwrite_partition

DAY = dt.date(2014, 1, 2)

# (user, duration, start station, end station, zip, start time on 2014-01-02)
EXAMPLE_TRIPS = [
    ("9", "413", "80", "9", "95112", "17:19"),
    ("2", "1007", "35", "38", "94306", "13:43"),
    ("5", "255", "12", "11", "95112", "11:30"),
    ("3", "211", "10", "8", "95113", "12:00"),
    ("3", "159", "10", "8", "95113", "16:13"),
    ("2", "205", "14", "6", "94133", "11:59"),
    ("4", "172", "14", "4", "95012", "22:50"),
    ("8", "205", "14", "6", "95124", "11:59"),
    ("1", "172", "14", "4", "94406", "22:50"),
]
# Stored first-seen snapshot of 2014-01-01.
EXAMPLE_SNAPSHOT = [
    ("4", "2013-12-26 11:21:00 UTC"),
    ("1", "2013-12-30 08:30:00 UTC"),
    ("8", "2014-01-01 08:54:00 UTC"),
]
# Stored route rows: (day, user, start station, end station, zip, mean duration).
EXAMPLE_AGGS = [
    (dt.date(2014, 1, 1), "8", "35", "38", "94406", 86.0),
    (dt.date(2013, 12, 30), "1", "80", "9", "95124", 984.0),
    (dt.date(2013, 12, 26), "4", "12", "11", "95012", 1200.0),
]


def raw_row(user, duration, start, end, zip_code, when, day=DAY, stype="Subscriber"):
    values = {c: None for c in RAW_TRIP_COLUMNS}
    values.update(
        trip_id=f"t{user}{when}",
        user_id=user,
        subscriber_type=stype,
        c_subscription_type=stype,
        duration_sec=duration,
        start_timestamp=when,
        start_station_id=start,
        end_station_id=end,
        zip_code=zip_code,
    )
    return tuple(values[c] for c in RAW_TRIP_COLUMNS) + (day,)


def example_raw(spark):
    rows = [raw_row(u, d, s, e, z, f"2014-01-02 {t}:00 UTC") for u, d, s, e, z, t in EXAMPLE_TRIPS]
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def seeded_store(spark, root) -> RetentionStore:
    store = RetentionStore(root)
    snap = spark.createDataFrame(EXAMPLE_SNAPSHOT, "user_id string, first_timestamp string").select(
        "user_id", parse_timestamp("first_timestamp").alias("first_timestamp")
    )
    overwrite_partition(snap, store.snapshots, dt.date(2014, 1, 1), "snapshot_date")
    aggs = spark.createDataFrame(
        [(d, u, "Subscriber", s, e, z, m) for d, u, s, e, z, m in EXAMPLE_AGGS],
        "start_date date, user_id string, subscriber_type string, start_station_id string, "
        "end_station_id string, zip_code string, avg_duration_sec double",
    )
    store.write_days(spark, aggs, store.aggregates, [dt.date(2013, 12, 26), dt.date(2013, 12, 30), dt.date(2014, 1, 1)])
    return store


def test_five_jobs_give_the_expected_rows(spark, scratch):
    store = seeded_store(spark, scratch)
    report = {r["dataset"]: (r["n_rows"], r["n_flagged"]) for r in run_daily(spark, example_raw(spark), store, DAY).collect()}
    assert report == {"unique-user": (7, 0), "agg": (8, 0), "1": (1, 1), "3": (1, 1), "7": (1, 1)}

    users = {r["user_id"]: r["first_timestamp"].strftime("%Y-%m-%d %H:%M") for r in store.snapshot(spark, DAY).collect()}
    assert users == {
        "4": "2013-12-26 11:21", "1": "2013-12-30 08:30", "8": "2014-01-01 08:54",
        "5": "2014-01-02 11:30", "2": "2014-01-02 11:59", "3": "2014-01-02 12:00", "9": "2014-01-02 17:19",
    }
    agg = store.aggregate(spark, DAY).collect()
    assert len(agg) == 8
    assert [r["avg_duration_sec"] for r in agg if r["user_id"] == "3"] == [185.0]

    expected = {1: ("8", (1, 0, 0)), 3: ("1", (0, 1, 0)), 7: ("4", (0, 0, 1))}
    for n, (user, flags) in expected.items():
        rows = store.retention_rows(spark, n, DAY - dt.timedelta(days=n)).collect()
        assert [(r["user_id"], (r["retention_day1"], r["retention_day3"], r["retention_day7"])) for r in rows] == [
            (user, flags)
        ]


def test_json_day_partition_reads_like_parquet(spark, scratch):
    example_raw(spark).drop("start_date").write.json(f"{scratch}/start_date={DAY}")
    typed = read_trip_partition(spark, scratch, DAY, fmt="json")
    assert typed.count() == 9
    assert typed.where(F.col("start_timestamp").isNull() | F.col("duration_sec").isNull()).count() == 0
    missing = read_trip_partition(spark, scratch, DAY + dt.timedelta(days=1), fmt="json")
    assert missing.count() == 0 and missing.columns == typed.columns


def _flag(spark, first: str, back: str, basis="elapsed", horizon=1, back_day=None):
    d = dt.datetime.fromisoformat(back).date() if back_day is None else back_day
    trips = typed_trips(spark.createDataFrame([raw_row("u", "60", "1", "2", "9", back, d)], RAW_TRIP_SCHEMA))
    users = spark.createDataFrame([("u", dt.datetime.fromisoformat(first))], "user_id string, first_timestamp timestamp")
    agg = spark.createDataFrame(
        [("u", "Subscriber", "1", "2", None, 60.0)],
        "user_id string, subscriber_type string, start_station_id string, end_station_id string, "
        "zip_code string, avg_duration_sec double",
    )
    row = day_retention(trips, users, agg, horizon, basis).first()
    return row[f"retention_day{horizon}"]


def test_one_second_short_is_not_retained_on_elapsed_basis(spark):
    assert _flag(spark, "2024-03-01 10:00:00", "2024-03-02 09:59:59") == 0
    assert _flag(spark, "2024-03-01 10:00:00", "2024-03-02 09:59:59", basis="calendar") == 1


def test_exact_boundary_is_retained(spark):
    assert _flag(spark, "2024-03-01 10:00:00", "2024-03-02 10:00:00") == 1


def test_previous_cohort_is_flagged(spark):
    # First seen the evening before; the return trip 36 hours later counts as day 1.
    assert _flag(spark, "2024-02-29 20:00:00", "2024-03-02 08:00:00") == 1


def test_long_time_rider_is_not_flagged(spark):
    assert _flag(spark, "2024-01-01 10:00:00", "2024-03-02 10:00:00") == 0


def test_bad_horizon_is_rejected_before_reading(spark):
    from ridecohort.plans.daily import job_retention

    with pytest.raises(ValueError):
        job_retention(spark, "/nonexistent/folder", 2)


def test_cold_start_and_snapshot_gap(spark, scratch):
    store = RetentionStore(scratch)
    trips = typed_trips(example_raw(spark))
    run_unique_users(spark, trips, store, DAY)
    assert store.snapshot(spark, DAY).count() == 7
    with pytest.raises(FileNotFoundError, match=str(DAY + dt.timedelta(days=1))):
        run_unique_users(spark, trips, store, DAY + dt.timedelta(days=2))


def test_null_rider_and_null_zip_survive(spark, scratch):
    store = seeded_store(spark, scratch)
    raw = example_raw(spark).unionByName(
        spark.createDataFrame([raw_row(None, "n/a", "3", "4", None, "unknown")], RAW_TRIP_SCHEMA)
    )
    run_daily(spark, raw, store, DAY)
    users = store.snapshot(spark, DAY)
    assert users.where(F.col("user_id").isNull()).count() == 1
    agg = store.aggregate(spark, DAY)
    null_row = agg.where(F.col("user_id").isNull()).first()
    assert null_row["zip_code"] is None and null_row["avg_duration_sec"] is None
    assert dict(agg.dtypes)["zip_code"] == "string"


def test_rerun_replaces_only_its_day(spark, scratch):
    store = seeded_store(spark, scratch)
    trips = typed_trips(example_raw(spark))
    run_retention(spark, trips, store, DAY, 1)
    run_unique_users(spark, trips, store, DAY)
    run_retention(spark, trips, store, DAY, 1)
    before = store.retention_rows(spark, 1, DAY - dt.timedelta(days=1)).collect()
    run_retention(spark, trips, store, DAY, 1)
    assert store.retention_rows(spark, 1, DAY - dt.timedelta(days=1)).collect() == before
    run_retention(spark, trips.limit(0), store, DAY, 1)
    flags = store.retention_rows(spark, 1, DAY - dt.timedelta(days=1)).collect()
    assert [r["retention_day1"] for r in flags] == [0]
    assert store.aggregate(spark, dt.date(2013, 12, 26)).count() == 1


def test_daily_run_reads_the_snapshot_once_for_all_horizons(spark, scratch, monkeypatch):
    read, snapshot = [], RetentionStore.snapshot

    def recorded(self, session, day):
        read.append(day)
        return snapshot(self, session, day)

    monkeypatch.setattr(RetentionStore, "snapshot", recorded)
    run_daily(spark, example_raw(spark), seeded_store(spark, scratch), DAY)
    assert read.count(DAY) == 2  # for the riders who came back, and for the report
