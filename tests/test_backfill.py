"""Range plans equal the day-by-day jobs; snapshot laws; upsert idempotency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_rows
from ridecohort.operators.users import first_seen, seed_snapshot
from ridecohort.plans.backfill import merge_trip_partitions, read_first_seen_table, seed_first_seen_table
from ridecohort.plans.jobs import RetentionStore
from ridecohort.tables import FIRST_DAY, SEED_DAY, Warehouse

LAST = dt.date(2024, 3, 6)


def test_snapshot_chain_laws(spark, small_dir):
    from ridecohort.plans.backfill import snapshot_chain_backfill

    chain = snapshot_chain_backfill(spark, small_dir)
    nxt = chain.select(
        "user_id", F.date_sub("snapshot_date", 1).alias("snapshot_date"), F.col("first_timestamp").alias("later")
    )
    j = chain.join(nxt, [chain.user_id.eqNullSafe(nxt.user_id), chain.snapshot_date == nxt.snapshot_date], "left")
    last = chain.agg(F.max("snapshot_date")).first()[0]
    missing_later = j.where(nxt.later.isNull() & chain.first_timestamp.isNotNull() & (chain.snapshot_date < F.lit(last)))
    assert missing_later.count() == 0
    assert j.where(nxt.later > chain.first_timestamp).count() == 0


def test_first_seen_upsert_is_idempotent_and_order_free(spark, small_dir, scratch):
    w = Warehouse.at(spark, small_dir)
    trips = w.trips()
    seed_first_seen_table(spark, scratch, seed_snapshot(w.snapshots(), SEED_DAY))
    days = sorted(r[0] for r in trips.select("start_date").distinct().collect())
    merge_trip_partitions(spark, scratch, trips, days[1::2])
    merge_trip_partitions(spark, scratch, trips, days[::2])
    once = read_first_seen_table(spark, scratch).toPandas()
    assert merge_trip_partitions(spark, scratch, trips, days) == []
    expected = first_seen(seed_snapshot(w.snapshots(), SEED_DAY), trips, None)
    expected = expected.withColumn("first_day", F.to_date("first_timestamp"))
    assert_same_rows(once, expected.toPandas())


def test_snapshot_chain_resumes_after_a_stop(spark, small_dir, scratch):
    from ridecohort.plans.backfill import write_snapshot_chain

    w = Warehouse.at(spark, small_dir)
    trips = w.trips().where(F.col("start_date") <= F.lit(LAST))
    seed = seed_snapshot(w.snapshots(), SEED_DAY)
    stopped = RetentionStore(f"{scratch}/stopped")
    # A run stopped after the third day, then restarted.
    write_snapshot_chain(spark, stopped, trips, seed, FIRST_DAY, dt.date(2024, 3, 3), days_per_job=2)
    write_snapshot_chain(spark, stopped, trips, seed, FIRST_DAY, LAST, days_per_job=2)
    whole = RetentionStore(f"{scratch}/whole")
    write_snapshot_chain(spark, whole, trips, seed, FIRST_DAY, LAST)
    day = FIRST_DAY
    while day <= LAST:
        assert_same_rows(stopped.snapshot(spark, day).toPandas(), whole.snapshot(spark, day).toPandas())
        day += dt.timedelta(days=1)
