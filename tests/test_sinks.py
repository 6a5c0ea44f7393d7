"""Sinks and splits: column sets, republishing, quarantine totals, restatement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridecohort.operators.users import seed_snapshot
from ridecohort.plans.backfill import publish, retention_rows
from ridecohort.plans.reports import write_quarantine_split
from ridecohort.sources.schemas import select_column_set
from ridecohort.tables import  Warehouse


def test_unknown_column_set_raises(spark, small_dir):
    stations = Warehouse.at(spark, small_dir).stations()
    assert select_column_set(stations, "station").columns == ["station_id", "name"]
    with pytest.raises(KeyError):
        select_column_set(stations, "nope")


def test_republishing_a_day_replaces_only_that_day(spark, small_dir, scratch):
    w = Warehouse.at(spark, small_dir)
    rows = retention_rows(w)
    table = "published_" + scratch.rsplit("-", 1)[-1]
    publish(spark, rows, table, f"{scratch}/table")
    before = spark.table(table).groupBy("start_date").count().toPandas().set_index("start_date")["count"]
    day = dt.date(2024, 3, 5)
    publish(spark, rows.where(F.col("start_date") == F.lit(day)).limit(3), table, f"{scratch}/table")
    after = spark.table(table).groupBy("start_date").count().toPandas().set_index("start_date")["count"]
    assert after[day] <= 3
    assert after.drop(day).sort_index().equals(before.drop(day).sort_index())


def test_quarantine_and_clean_rows_add_up(spark, small_dir, scratch):
    raw = Warehouse.at(spark, small_dir).raw_trips()
    counts = write_quarantine_split(spark, raw, scratch).toPandas()
    per_day = raw.groupBy("start_date").count().toPandas().set_index("start_date")["count"]
    totals = counts.set_index("start_date")
    assert (totals.clean_rows + totals.quarantined_rows).sort_index().tolist() == per_day.sort_index().tolist()


def test_ingest_reports_unreadable_values(spark, small_dir, duck_small):
    from ridecohort.plans.reports import ingest_partition

    typed, report = ingest_partition(spark, small_dir, dt.date(2024, 3, 1))
    row = report.first()
    assert row["rows"] == typed.count()
    assert row["unreadable_times"] == typed.where(F.col("start_timestamp").isNull()).count()
    expected = duck_small.execute(
        "SELECT count(*) FILTER (TRY_CAST(duration_sec AS DOUBLE) IS NULL) FROM trip_logs "
        "WHERE start_date = DATE '2024-03-01'"
    ).fetchone()[0]
    assert row["unreadable_durations"] == expected


def test_ingested_trips_come_with_a_stored_report(spark, small_dir, scratch):
    from ridecohort.plans.reports import ingest_trips

    typed = ingest_trips(spark, small_dir, out_root=scratch)
    (report,) = spark.read.parquet(f"{scratch}/report").collect()
    unread = [typed.where(f"{c} IS NULL").count() for c in ("start_timestamp", "duration_sec")]
    assert [report.rows, report.unreadable_times, report.unreadable_durations] == [typed.count(), *unread]


def test_skewed_partitions_are_split_once_they_exceed_what_other_tasks_get(spark):
    from ridecohort.session import use_utc

    assert use_utc(spark).conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes") == "64MB"
