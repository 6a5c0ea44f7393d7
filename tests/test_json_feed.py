"""The feed's JSON lines, and catching up with its days across stops and failures, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridecohort.plans import jobs
from ridecohort.plans.catch_up import catch_up
from ridecohort.plans.jobs import RetentionStore
from ridecohort.sources.json_feed import feed_trips, ingest_json_feed, read_feed_lines
from ridecohort.sources.writers import list_partitions

DAY = dt.date(2024, 5, 1)
NEXT = DAY + dt.timedelta(days=1)

# Corrupted on purpose: cut off, joined, or no object at all.
BROKEN = [
    "", "  ", '{"user_id":"1"', '{"user_id":"1"}}', '{"user_id":"1"} {"user_id":"2"}', '{"user_id":"1"},{"user_id":"2"}',
    '{"user_id":"1"}] {}', '[{"user_id":"1"}]', "null", '"text"', "5", "{'user_id':'1'}", '{"user_id":1,}', '{"user_id":"1"}x',
]
READABLE = {
    '{"user_id":"007","zip_code":" 94107 "}': ("007", " 94107 ", None),
    ' {"zip_code":null, "app_version":{"a":[1,{"user_id":"no"}]}, "user_id":"8"} ': ("8", None, None),
    '{"User_ID":"other name","duration_sec":4.130}': (None, None, "4.130"),
    '{"duration_sec":1e2,"user_id":12345678901234567890}': ("12345678901234567890", None, "1e2"),
    '{"duration_sec": -0.50,"zip_code":"x: 1.50, \\"2.0\\", 3"}': (None, 'x: 1.50, "2.0", 3', "-0.50"),
    "{}": (None, None, None),
    '{"user_id":"' + 'long \\" text, 1 ' * 5000 + '","duration_sec":7}': ('long " text, 1 ' * 5000, None, "7"),
}


def write_lines(spark, root, day, lines, partition_col="start_date"):
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{root}/{partition_col}={day}")


def test_exactly_one_object_makes_a_trip_and_all_else_is_set_aside(spark, scratch):
    feed, aside = f"{scratch}/feed", f"{scratch}/broken"
    lines = [*BROKEN, *READABLE, *list(READABLE)[:1]]
    write_lines(spark, feed, DAY, lines, "ride_date")
    for _ in range(2):  # a repeated run sets the same lines aside
        typed = ingest_json_feed(spark, feed, aside, DAY, NEXT, "ride_date")
    kept = spark.read.parquet(f"{aside}/ride_date={DAY}")
    assert sorted(r.line for r in kept.collect()) == sorted(BROKEN)
    assert typed.count() + kept.count() == len(lines)
    assert list_partitions(spark, aside, "ride_date") == [str(DAY), str(NEXT)]
    raw = feed_trips(read_feed_lines(spark, feed, DAY, NEXT, "ride_date")).select("user_id", "zip_code", "duration_sec")
    assert sorted(map(str, map(tuple, raw.collect()))) == sorted(str(READABLE[x]) for x in lines if x in READABLE)
    assert typed.where(F.col("start_date") != F.lit(DAY)).count() == 0
    assert sorted(r.duration_sec for r in typed.where("duration_sec IS NOT NULL").collect()) == [-0.5, 4.13, 7.0]


def ride(user, start, duration="60"):
    return json.dumps({"user_id": user, "duration_sec": duration, "start_station_id": "1", "start_timestamp": f"{start} UTC"})


@pytest.fixture()
def feed(spark, scratch):
    write_lines(spark, f"{scratch}/feed", DAY, [ride("1", f"{DAY} 08:00:00"), ride("2", f"{DAY} 09:00:00"), "{"])
    write_lines(spark, f"{scratch}/feed", NEXT, [ride("1", f"{NEXT} 08:00:00"), ride("2", f"{NEXT} 08:59:59"), ride(None, "unknown")])
    return f"{scratch}/feed"


def new_store(spark, root) -> RetentionStore:
    store = RetentionStore(root, fmt="json", partition_col="ride_date")
    store.write_snapshot(spark.createDataFrame([("3", dt.datetime(2024, 4, 1))], jobs.USERS_SCHEMA), DAY - dt.timedelta(days=1))
    return store


def contents(spark, store):
    users = {day: sorted(map(str, store.snapshot(spark, day).collect())) for day in (DAY, NEXT)}
    return users, sorted(map(str, store.all_aggregates(spark).collect())), sorted(map(str, store.all_retention(spark).collect()))


def test_a_stop_at_any_write_changes_nothing_in_the_end(spark, feed, scratch, monkeypatch):
    clean = new_store(spark, f"{scratch}/clean")
    assert catch_up(spark, feed, clean, DAY) == [DAY, NEXT]
    assert catch_up(spark, feed, clean, DAY) == []
    flags = {(str(r.start_date), r.user_id): r.retention_day1 for r in clean.all_retention(spark, (1,)).collect()}
    assert flags == {(str(DAY), "1"): 1, (str(DAY), "2"): 0}

    store, whole = new_store(spark, f"{scratch}/stopped"), jobs.overwrite_partition
    for stop in range(5):
        writes = iter(range(5))

        def stopping(df, root, day, column, fmt, **options):
            if next(writes) == stop:  # half of the rows are there when the write breaks off
                df.limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").format(fmt).save(f"{root}/{column}={day}")
                raise RuntimeError("stopped")
            return whole(df, root, day, column, fmt, **options)

        monkeypatch.setattr(jobs, "overwrite_partition", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            catch_up(spark, feed, store, DAY)
    monkeypatch.setattr(jobs, "overwrite_partition", whole)
    assert catch_up(spark, feed, store, DAY) == [DAY, NEXT]
    assert contents(spark, store) == contents(spark, clean)


def test_outputs_are_json_with_the_feeds_time_text(spark, feed, scratch):
    store = new_store(spark, f"{scratch}/store")
    catch_up(spark, feed, store, DAY, DAY)
    lines = [json.loads(r.value) for r in spark.read.text(f"{store.snapshots}/snapshot_date={DAY}").collect()]
    assert {x["user_id"]: x["first_timestamp"] for x in lines} == {
        "1": "2024-05-01 08:00:00 UTC", "2": "2024-05-01 09:00:00 UTC", "3": "2024-04-01 00:00:00 UTC"
    }
    assert list_partitions(spark, store.aggregates, "ride_date") == [str(DAY)]
    assert [list_partitions(spark, store.retention(n), "ride_date") for n in (1, 3, 7)] == [["2024-04-30"], ["2024-04-28"], ["2024-04-24"]]


def test_a_missing_day_before_is_named(spark, feed, scratch):
    with pytest.raises(FileNotFoundError, match=str(DAY)):
        catch_up(spark, feed, new_store(spark, f"{scratch}/store"), NEXT)
