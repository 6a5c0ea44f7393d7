"""Backfills: what the daily jobs would have written for a whole date range, in one plan.

Running the five daily jobs once per day costs one job chain per day and reads
the full first-seen snapshot every day. The range versions here compute the
same rows with a fixed number of shuffles, whatever the number of days:

* first-seen times as known on each day come from a per-(rider, day) aggregate
  and a running minimum (no per-day snapshot reads);
* route rows of every day are one grouped aggregate;
* returners of every (day, horizon) are one pruned join;
* flags are one left join on (rider, due day, horizon).

Outputs are written partitioned by ``horizon`` and ``start_date`` under the
shared folder and returned as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecohort.operators import retention as R
from ridecohort.operators.users import first_seen_by_day, seed_snapshot, snapshot_chain, trips_since
from ridecohort.plans.jobs import RetentionStore, USERS_SCHEMA
from ridecohort.session import fresh_dir
from ridecohort.sources.readers import read_table
from ridecohort.sources.schemas import FLAG_COLUMNS, HORIZONS, KEYS, RETENTION_SCHEMA
from ridecohort.sources.upsert import read_min_table, upsert_min
from ridecohort.sources.writers import (
    has_completed_write,
    list_partitions,
    overwrite_partition,
    overwrite_partitions,
    partition_path,
)
from ridecohort.tables import FIRST_DAY, SEED_DAY, Warehouse, last_day, last_day_value

BACKFILL_SCHEMA = T.StructType(
    RETENTION_SCHEMA.fields + [T.StructField("horizon", T.IntegerType())]
)
BACKFILL_COLUMNS = ["start_date", "horizon", *KEYS, "avg_duration_sec", *FLAG_COLUMNS]


def retention_rows(w: Warehouse, basis: str = "elapsed", horizons=HORIZONS) -> DataFrame:
    """The rows every daily N-day job from the first processing day to the last
    partition day writes, tagged ``start_date`` (= D-N) and ``horizon``."""
    trips = w.trips()
    seed = seed_snapshot(w.snapshots(), SEED_DAY)
    by_day = first_seen_by_day(seed, trips, FIRST_DAY)
    returners = R.returners_by_day(trips, by_day, horizons, basis)
    aggs = R.route_aggregates(
        trips, w.route_averages(), FIRST_DAY, FIRST_DAY - dt.timedelta(days=max(horizons))
    )
    return R.retention_backfill(aggs, returners, FIRST_DAY, last_day(trips), horizons)


def write_backfill(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write retention rows partitioned by horizon and day; return them read back."""
    overwrite_partitions(rows, root, ["horizon", "start_date"])
    back = read_table(spark, root, BACKFILL_SCHEMA, basePath=root)
    return back.select(*BACKFILL_COLUMNS)


def retention_backfill(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Retention rows of every processing day and horizon (elapsed 24-hour basis)."""
    w = Warehouse.at(spark, data_dir)
    return write_backfill(spark, retention_rows(w), out_root or fresh_dir(spark, "retention"))


def retention_calendar_basis(
    spark: SparkSession, data_dir: str, out_root: str | None = None
) -> DataFrame:
    """Like :func:`retention_backfill`, counting calendar days instead of 24-hour periods."""
    w = Warehouse.at(spark, data_dir)
    return write_backfill(
        spark, retention_rows(w, "calendar"), out_root or fresh_dir(spark, "retention-calendar")
    )


def retention_all_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route row from the first stored day on, with all three flags at once."""
    w = Warehouse.at(spark, data_dir)
    trips = w.trips()
    seed = seed_snapshot(w.snapshots(), SEED_DAY)
    returners = R.returners_by_day(trips, first_seen_by_day(seed, trips, FIRST_DAY))
    aggs = R.route_aggregates(
        trips, w.route_averages(), FIRST_DAY, FIRST_DAY - dt.timedelta(days=max(HORIZONS))
    )
    return R.retention_all_horizons(aggs, returners, last_day(trips))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows, flagged rows, riders and flagged riders per day and horizon."""
    w = Warehouse.at(spark, data_dir)
    return R.retention_summary(retention_rows(w))


# -- the first-seen snapshot chain ------------------------------------------------


def write_snapshot_chain(
    spark: SparkSession,
    store: RetentionStore,
    trips_parsed: DataFrame,
    seed: DataFrame,
    first_day: dt.date,
    last: dt.date,
    days_per_job: int = 7,
) -> None:
    """Write ``users[D]`` for every day ``first_day..last``: one partition per day,
    in day order, resuming at the first day without a completed partition.

    ``days_per_job`` days are computed in one plan from the last written snapshot
    (or ``seed`` before any is written) and kept (memory, spilling to disk) while
    their partitions are written one by one.
    """
    start = first_day
    previous = seed
    while start <= last and has_completed_write(
        spark, partition_path(store.snapshots, start, "snapshot_date")
    ):
        previous = None
        start += dt.timedelta(days=1)
    if previous is None:
        previous = store.snapshot(spark, start - dt.timedelta(days=1))
    while start <= last:
        end = min(last, start + dt.timedelta(days=days_per_job - 1))
        chain = snapshot_chain(previous, trips_parsed, start, end).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            day = start
            while day <= end:
                rows = chain.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
                overwrite_partition(rows, store.snapshots, day, "snapshot_date", store.fmt)
                day += dt.timedelta(days=1)
        finally:
            chain.unpersist()
        previous = store.snapshot(spark, end)
        start = end + dt.timedelta(days=1)


def snapshot_chain_backfill(
    spark: SparkSession, data_dir: str, store_root: str | None = None, days_per_job: int = 7
) -> DataFrame:
    """Rebuild the first-seen snapshot of every processing day; return all of them."""
    w = Warehouse.at(spark, data_dir)
    store = RetentionStore(store_root or fresh_dir(spark, "snapshot-chain"))
    trips = w.trips()
    write_snapshot_chain(
        spark,
        store,
        trips,
        seed_snapshot(w.snapshots(), SEED_DAY),
        FIRST_DAY,
        last_day_value(trips),
        days_per_job,
    )
    schema = T.StructType(USERS_SCHEMA.fields + [T.StructField("snapshot_date", T.DateType())])
    back = read_table(spark, store.snapshots, schema, basePath=store.snapshots)
    return back.where(F.col("snapshot_date") >= F.lit(FIRST_DAY)).select(
        "snapshot_date", "user_id", "first_timestamp"
    )


# -- one current first-seen table -------------------------------------------------


def merge_trip_partitions(
    spark: SparkSession, root: str, trips_parsed: DataFrame, days: list[dt.date]
) -> list[dt.date]:
    """Upsert the first-seen times of the trips filed under ``days`` into the table
    at ``<root>/table``; days already merged (see ``<root>/merged``) are skipped.

    Returns the days merged now.
    """
    merged_log = f"{root}/merged"
    done = set(list_partitions(spark, merged_log, "start_date", completed=False))
    todo = sorted(d for d in days if str(d) not in done)
    if not todo:
        return []
    updates = trips_parsed.where(F.col("start_date").isin(*[F.lit(d) for d in todo])).select(
        "user_id", F.col("ts").alias("first_timestamp")
    )
    upsert_min(spark, updates, f"{root}/table")
    log = spark.createDataFrame([(d,) for d in todo], "start_date date").withColumn(
        "merged_at", F.current_timestamp()
    )
    overwrite_partitions(log, merged_log, "start_date")
    return todo


def seed_first_seen_table(spark: SparkSession, root: str, seed: DataFrame) -> None:
    """Start the current first-seen table from a stored snapshot (idempotent)."""
    upsert_min(spark, seed.select("user_id", "first_timestamp"), f"{root}/table")


def read_first_seen_table(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, first_timestamp, first_day`` of the current table."""
    return read_min_table(spark, f"{root}/table", USERS_SCHEMA).withColumn(
        "first_day", F.to_date("first_timestamp")
    )


def first_seen_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None, days_per_merge: int = 14
) -> DataFrame:
    """Merge every trip partition into one current first-seen table.

    Partitions are merged newest first, ``days_per_merge`` at a time, to show the
    result does not depend on order; each merge is recorded, so a rerun is a no-op.
    """
    w = Warehouse.at(spark, data_dir)
    root = root or fresh_dir(spark, "first-seen")
    trips = w.trips()
    seed_first_seen_table(spark, root, seed_snapshot(w.snapshots(), SEED_DAY))
    # The list of partition days (one value per day) drives the merge order.
    days = [r["start_date"] for r in trips_since(trips, FIRST_DAY).select("start_date").distinct().collect()]
    days.sort(reverse=True)
    for i in range(0, len(days), days_per_merge):
        merge_trip_partitions(spark, root, trips, days[i : i + days_per_merge])
    return read_first_seen_table(spark, root)


# -- publishing --------------------------------------------------------------------


def publish(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    path: str,
    partition_cols=("start_date", "horizon"),
) -> None:
    """Publish ``rows`` as a Parquet catalog table partitioned by ``partition_cols``.

    The first publish creates the table at ``path``; later ones replace only the
    partitions present in ``rows`` (dynamic partition overwrite). Rows are
    rebalanced by partition first, so that each gets few files.
    """
    rows = rows.hint("rebalance", *partition_cols)
    if not spark.catalog.tableExists(table):
        (
            rows.write.format("parquet")
            .partitionBy(*partition_cols)
            .option("path", path)
            .saveAsTable(table)
        )
        return
    columns = spark.table(table).columns
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.select(*columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)


def publish_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish the retention backfill as a catalog table and read it back by SQL."""
    w = Warehouse.at(spark, data_dir)
    path = fresh_dir(spark, "published")
    table = table or "retention_" + path.rsplit("-", 1)[-1]
    publish(spark, retention_rows(w), table, path)
    cols = ", ".join(["date_format(start_date, 'yyyy-MM-dd') AS start_date", "horizon", *KEYS,
                      "avg_duration_sec", *FLAG_COLUMNS])
    return spark.sql(f"SELECT {cols} FROM {table}")


__all__ = [
    "first_seen_upsert",
    "merge_trip_partitions",
    "publish",
    "publish_table",
    "retention_all_horizons",
    "retention_backfill",
    "retention_calendar_basis",
    "retention_rows",
    "retention_summary",
    "snapshot_chain_backfill",
    "write_snapshot_chain",
]
