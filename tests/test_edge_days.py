"""Days that are split, empty, single or only half written."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ridecohort.operators import activity
from ridecohort.operators.models import station_demand_forecast
from ridecohort.operators.users import seed_snapshot
from ridecohort.plans.backfill import retention_rows
from ridecohort.plans.jobs import RetentionStore
from ridecohort.sources.writers import has_completed_write, overwrite_partition, partition_path

TRIP = "user_id string, start_date date, ts timestamp, start_station_id string"


def trips(spark, rows):
    """Trips made up for the tests: rider, partition day, start time, station."""
    return spark.createDataFrame(rows, TRIP)


def test_failed_write_is_not_taken_for_a_finished_one(spark, scratch):
    store, day = RetentionStore(f"{scratch}/store"), dt.date(2024, 3, 2)
    users = spark.createDataFrame([("1", dt.datetime(2024, 3, 1))], "user_id string, first_timestamp timestamp")
    overwrite_partition(users, store.snapshots, day - dt.timedelta(days=1), "snapshot_date")
    with pytest.raises(Exception, match="broken"):
        overwrite_partition(users.withColumn("first_timestamp", F.raise_error(F.lit("broken"))), store.snapshots, day, "snapshot_date")
    assert not has_completed_write(spark, partition_path(store.snapshots, day, "snapshot_date"))
    with pytest.raises(FileNotFoundError):
        store.previous_snapshot(spark, day + dt.timedelta(days=1))


def test_single_partition_day_has_no_user_flow(spark):
    day = dt.date(2024, 3, 4)
    assert activity.user_flow(trips(spark, [("1", day, dt.datetime(2024, 3, 4, 8), "a")])).count() == 0


def test_day_without_riders_keeps_its_week(spark):
    day = dt.date(2024, 3, 4)
    rows = [(u, day + dt.timedelta(days=i), dt.datetime(2024, 3, 4), "a") for u, i in (("1", 0), ("2", 0), (None, 1), ("1", 2))]
    found = {r.start_date.day: (r.dau, r.wau, r.mau) for r in activity.active_users_rolling(trips(spark, rows)).collect()}
    assert found == {4: (2, 2, 2), 5: (0, 2, 2), 6: (1, 2, 2)}


def test_forecast_follows_weekdays_and_ignores_late_partitions(spark):
    monday, rows = dt.datetime(2024, 3, 4, 9), []
    for i in range(28):  # one trip a day, three on Mondays, the last filed two days late
        start = monday + dt.timedelta(days=i)
        rows += [("1", start.date(), start, "a")] * (3 if i % 7 == 0 else 1)
    rows.append(("1", (start + dt.timedelta(days=2)).date(), start, "a"))
    stations = spark.createDataFrame([("a",), ("b",)], "station_id string")
    found = {(r.station_id, r.forecast_date): r.predicted_departures for r in station_demand_forecast(trips(spark, rows), stations).collect()}
    assert min(d for _, d in found) == dt.date(2024, 4, 1) and len(found) == 14
    assert found["a", dt.date(2024, 4, 1)] == pytest.approx(3) and found["a", dt.date(2024, 4, 2)] == pytest.approx(1)
    assert found["b", dt.date(2024, 4, 1)] == 0
