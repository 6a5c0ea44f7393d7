"""Plan shape: filters reach the scan, partition reads list only their range,
nothing runs row-at-a-time Python or a Cartesian product."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from ridecohort.plans import backfill, reports
from ridecohort.plans.jobs import RetentionStore, run_days
from ridecohort.plans.open_data import trips_per_rider
from ridecohort.sources.readers import on_day, read_partition_range
from ridecohort.tables import FIRST_DAY, Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, small_dir):
    w = Warehouse.at(spark, small_dir)
    plan = plan_text(on_day(w.raw_trips(), dt.date(2024, 3, 10)).select("user_id"))
    assert "PushedFilters" in plan and "start_date" in plan.split("PushedFilters")[1][:200]


def test_partition_range_reads_only_its_folders(spark, small_dir, scratch):
    w = Warehouse.at(spark, small_dir)
    w.raw_trips().write.partitionBy("start_date").parquet(scratch)
    df = read_partition_range(spark, scratch, dt.date(2024, 3, 2), dt.date(2024, 3, 4))
    folders = {f.split("start_date=")[1][:10] for f in df.inputFiles()}
    assert folders == {"2024-03-02", "2024-03-03", "2024-03-04"}


@pytest.mark.parametrize(
    "query",
    [backfill.retention_all_horizons, reports.daily_active_users, reports.cohort_retention_matrix,
     reports.days_to_second_trip, reports.trip_quality_report, reports.active_users_rolling],
)
def test_no_python_rows_or_cartesian_products(spark, small_dir, query):
    plan = plan_text(query(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("query", [reports.duplicate_trip_report, reports.trip_quality_report, reports.trip_id_collisions])
def test_only_repeated_records_are_grouped_by_their_texts(spark, small_dir, query):
    plan = plan_text(query(spark, small_dir))
    every_record = plan.split("ShuffledHashJoin")[-1] if query is reports.duplicate_trip_report else plan
    keys = [line.split("keys=[")[1].split("]")[0] for line in every_record.splitlines() if "Aggregate(keys=[" in line]
    assert keys and not any("start_station_name" in k for k in keys)


@pytest.mark.parametrize("query", [reports.trip_quality_report, reports.trip_id_collisions])
def test_records_are_compared_in_many_partitions_whatever_the_session_has(spark, small_dir, query):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < 100
    numbers = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan_text(query(spark, small_dir)))
    assert numbers and min(map(int, numbers)) >= 200


@pytest.mark.parametrize("column", ["start_date", "ride_date"])
def test_day_folders_are_written_without_sorting_the_rows(spark, small_dir, scratch, column):
    table = f"days_{column}_{scratch.rsplit('-', 1)[-1]}"
    Warehouse.at(spark, small_dir).raw_trips().withColumnRenamed("start_date", column).createOrReplaceTempView("given")
    spark.sql(f"CREATE TABLE {table} (trip_id string, {column} date) USING parquet PARTITIONED BY ({column}) LOCATION '{scratch}'")
    try:
        plan = spark.sql(f"EXPLAIN INSERT INTO {table} SELECT trip_id, {column} FROM given").first()[0]
    finally:
        spark.sql(f"DROP TABLE {table}")
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan


def test_a_range_of_days_is_processed_without_keeping_its_trips(spark, small_dir, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda self, *level: kept.append(self.columns) or self)
    run_days(spark, Warehouse.at(spark, small_dir).raw_trips(), RetentionStore(scratch), FIRST_DAY, FIRST_DAY + dt.timedelta(days=1))
    assert not kept


def test_new_riders_are_scored_without_reading_the_trips_again(spark, small_dir):
    assert not any("trip_logs" in path for path in reports.churn_prediction(spark, small_dir).inputFiles())


def test_trips_for_release_are_shuffled_once(spark, small_dir):
    plan = plan_text(trips_per_rider(Warehouse.at(spark, small_dir).raw_trips()))
    assert plan.count("Exchange hashpartitioning") == 1
