"""The five daily jobs and the daily run.

For processing day ``D``:

* unique users: ``users[D]`` = earliest time per rider over ``users[D-1]`` and
  the trips filed under ``D``; stored as a full copy in partition ``D``;
* daily average duration: route averages of ``D``'s trips, partition ``D``;
* retention for N in 1, 3, 7: the route rows of ``D-N`` flagged by
  :func:`ridecohort.operators.retention.day_retention`, partition ``D-N`` of the
  N-day folder.

Outputs live in a :class:`RetentionStore`. Every job overwrites exactly one day
partition, so a failed or repeated run never touches other days, and a rerun of
the same day rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecohort.operators.retention import day_returners, flag_day_routes, route_aggregates
from ridecohort.operators.usage import daily_route_average
from ridecohort.operators.users import advance_snapshot, first_seen, seed_snapshot
from ridecohort.session import stored
from ridecohort.sources.readers import (
    days_between,
    empty_frame,
    in_range,
    on_day,
    read_stored_days,
    read_table,
    typed_trips,
    with_parsed,
)
from ridecohort.sources.schemas import AGG_SCHEMA, HORIZONS, KEYS, RETENTION_SCHEMA, check_horizon
from ridecohort.sources.writers import (
    has_completed_write,
    list_partitions,
    overwrite_days,
    overwrite_partition,
    overwrite_partitions,
    partition_path,
)

USERS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("first_timestamp", T.TimestampType())]
)
AGG_LEAF_SCHEMA = T.StructType([f for f in AGG_SCHEMA.fields if f.name != "start_date"])
RETENTION_LEAF_SCHEMA = T.StructType([f for f in RETENTION_SCHEMA.fields if f.name != "start_date"])


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


# Times in JSON outputs, as the feed writes them.
JSON_TIMES = "yyyy-MM-dd HH:mm:ss 'UTC'"


@dataclass(frozen=True)
class RetentionStore:
    """Output folders of the daily jobs under one root.

    ``unique-user/<snapshot_col>=D``, ``agg/<partition_col>=D`` and
    ``<N>/<partition_col>=D`` for each horizon ``N``. Only partitions with the marker of a completed
    write are ever read; what a failed write left counts as missing.
    """

    root: str
    fmt: str = "parquet"
    partition_col: str = "start_date"
    snapshot_col: str = "snapshot_date"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/unique-user"

    @property
    def aggregates(self) -> str:
        return f"{self.root}/agg"

    def retention(self, horizon: int) -> str:
        return f"{self.root}/{horizon}"

    @property
    def options(self) -> dict[str, str]:
        """Options of every read and write."""
        return {"timestampFormat": JSON_TIMES} if self.fmt == "json" else {}

    # -- writes ------------------------------------------------------------
    def write_snapshot(self, users: DataFrame, day) -> str:
        return overwrite_partition(users, self.snapshots, day, self.snapshot_col, self.fmt, **self.options)

    def write_aggregate(self, rows: DataFrame, day) -> str:
        return overwrite_partition(rows, self.aggregates, day, self.partition_col, self.fmt, **self.options)

    def write_retention(self, rows: DataFrame, horizon: int, day) -> str:
        return overwrite_partition(rows, self.retention(horizon), day, self.partition_col, self.fmt, **self.options)

    def write_days(self, spark: SparkSession, rows: DataFrame, root: str, days) -> None:
        """Replace the partitions of ``days`` in one of the store's folders; ``rows`` have their day in
        ``start_date``, or in ``snapshot_date`` if they are snapshots."""
        own, given = (self.snapshot_col, "snapshot_date") if root == self.snapshots else (self.partition_col, "start_date")
        overwrite_days(spark, rows.withColumnRenamed(given, own), root, own, days, self.fmt, **self.options)

    # -- reads -------------------------------------------------------------
    def _day(self, spark: SparkSession, root: str, column: str, day, schema: T.StructType) -> DataFrame:
        leaf = partition_path(root, day, column)
        if not has_completed_write(spark, leaf):
            return empty_frame(spark, schema)
        return read_table(spark, leaf, schema, self.fmt, **self.options)

    def _all(self, spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
        own = T.StructType([T.StructField(self.partition_col, f.dataType) if f.name == "start_date" else f for f in schema])
        rows = read_stored_days(spark, root, own, self.partition_col, self.fmt, **self.options)
        return rows.withColumnRenamed(self.partition_col, "start_date")

    def snapshot(self, spark: SparkSession, day) -> DataFrame:
        """``users[day]``; zero rows when the partition is absent."""
        return self._day(spark, self.snapshots, self.snapshot_col, day, USERS_SCHEMA)

    def known_snapshot(self, spark: SparkSession, day) -> DataFrame:
        """``users[day]``, which must exist if the store holds any older snapshot.

        With none at all this is a cold start (zero rows). Otherwise raise: starting over would
        silently reset every rider's first-seen time.
        """
        stored = list_partitions(spark, self.snapshots, self.snapshot_col)
        older = [d for d in stored if d < str(day)]
        if older and str(day) not in stored:
            raise FileNotFoundError(
                f"first-seen snapshot for {day} is missing but {older[-1]} exists; run the unique-users job for {day} first"
            )
        return self.snapshot(spark, day)

    def previous_snapshot(self, spark: SparkSession, day) -> DataFrame:
        """``users[day-1]``, as in :meth:`known_snapshot`."""
        return self.known_snapshot(spark, _day(day) - dt.timedelta(days=1))

    def aggregate(self, spark: SparkSession, day) -> DataFrame:
        """Route rows of ``day``; zero rows when absent."""
        return self._day(spark, self.aggregates, self.partition_col, day, AGG_LEAF_SCHEMA)

    def all_aggregates(self, spark: SparkSession) -> DataFrame:
        """Route rows of every stored day, tagged ``start_date``."""
        return self._all(spark, self.aggregates, AGG_SCHEMA)

    def retention_rows(self, spark: SparkSession, horizon: int, day) -> DataFrame:
        return self._day(spark, self.retention(horizon), self.partition_col, day, RETENTION_LEAF_SCHEMA)

    def all_retention(self, spark: SparkSession, horizons=HORIZONS) -> DataFrame:
        """Every stored retention row of every horizon, tagged ``start_date`` and ``horizon``."""
        frames = [self._all(spark, self.retention(n), RETENTION_SCHEMA).withColumn("horizon", F.lit(n)) for n in horizons]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        flags = [f.name for f in RETENTION_SCHEMA.fields if f.name.startswith("retention_day")]
        return out.select("start_date", "horizon", *KEYS, "avg_duration_sec", *flags)

    def finished(self, spark: SparkSession, day, horizons=HORIZONS) -> bool:
        """True when every output that the daily jobs of ``day`` write is complete."""
        outputs = [(self.snapshots, self.snapshot_col, 0), (self.aggregates, self.partition_col, 0)]
        outputs += [(self.retention(n), self.partition_col, n) for n in horizons]
        return all(
            has_completed_write(spark, partition_path(root, _day(day) - dt.timedelta(days=back), column)) for root, column, back in outputs
        )


# -- the five jobs -------------------------------------------------------------


def run_unique_users(spark: SparkSession, trips_day: DataFrame, store: RetentionStore, day) -> str:
    """Advance the first-seen snapshot to ``day``; ``trips_day`` are typed trips of ``day``."""
    previous = store.previous_snapshot(spark, day)
    users = advance_snapshot(previous, trips_day)
    return store.write_snapshot(users, day)


def run_daily_avg_duration(
    spark: SparkSession, trips_day: DataFrame, store: RetentionStore, day
) -> str:
    """Route averages of ``day``'s typed trips into partition ``day``."""
    parsed = trips_day.withColumn("dur", F.col("duration_sec"))
    agg = daily_route_average(parsed).drop("start_date")
    return store.write_aggregate(agg, day)


def run_retention(
    spark: SparkSession,
    trips_day: DataFrame,
    store: RetentionStore,
    day,
    horizon: int,
    basis: str = "elapsed",
    returners: DataFrame | None = None,
) -> str:
    """Flag the route rows of ``day - horizon`` and store them under that day.

    ``returners``: the day's, if they are known already (:func:`ridecohort.operators.retention.day_returners`).
    """
    check_horizon(horizon)
    lookback = _day(day) - dt.timedelta(days=horizon)
    if returners is None:
        returners = day_returners(trips_day, store.snapshot(spark, day), (horizon,), basis)
    flagged = flag_day_routes(store.aggregate(spark, lookback), returners, horizon)
    return store.write_retention(flagged, horizon, lookback)


def run_daily(
    spark: SparkSession, raw_trips_day: DataFrame, store: RetentionStore, day, horizons=HORIZONS
) -> DataFrame:
    """Run the five jobs for ``day`` in dependency order; return rows written per output.

    The day's trips are parsed once and kept (memory, spilling to disk) for all
    five jobs. The snapshot of ``day`` is written before it is read for the retention jobs,
    once for all of them: it holds every rider there has been, and those who came back are few.
    """
    for n in horizons:
        check_horizon(n)
    trips = typed_trips(raw_trips_day).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_unique_users(spark, trips, store, day)
        run_daily_avg_duration(spark, trips, store, day)
        returners = stored(day_returners(trips, store.snapshot(spark, day), horizons), "returners")
        for n in horizons:
            run_retention(spark, trips, store, day, n, returners=returners)
    finally:
        trips.unpersist()
    return written_report(spark, store, day, horizons)


def written_report(spark: SparkSession, store: RetentionStore, day, horizons=HORIZONS) -> DataFrame:
    """Rows (and flags set) of the outputs a daily run for ``day`` wrote, read from the files."""
    d = _day(day)
    parts = [
        store.snapshot(spark, d).agg(
            F.lit("unique-user").alias("dataset"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(0).cast("bigint").alias("n_flagged"),
        ),
        store.aggregate(spark, d).agg(
            F.lit("agg").alias("dataset"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(0).cast("bigint").alias("n_flagged"),
        ),
    ]
    for n in horizons:
        rows = store.retention_rows(spark, n, d - dt.timedelta(days=n))
        flags = sum((F.col(f"retention_day{h}") for h in HORIZONS[1:]), F.col(f"retention_day{HORIZONS[0]}"))
        parts.append(
            rows.agg(
                F.lit(str(n)).alias("dataset"),
                F.count(F.lit(1)).alias("n_rows"),
                F.coalesce(F.sum(flags), F.lit(0)).cast("bigint").alias("n_flagged"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_days(
    spark: SparkSession,
    raw_trips: DataFrame,
    store: RetentionStore,
    first,
    last,
    horizons=HORIZONS,
    agg_days=None,
) -> None:
    """Write what :func:`run_daily` writes for every day ``first..last``, in one plan per output.

    Snapshots ``first..last`` come from the stored ``users[first-1]`` and a running
    minimum, route rows from one aggregate, and the flags of every ``(D, N)`` from
    one pruned join -- a fixed number of jobs however many days the range holds.
    Each output reads only the columns of the trips that it needs, which costs less than keeping all of them.
    ``raw_trips`` are the raw rows filed under those days. With ``agg_days`` only
    those days' route rows are rewritten (the others are read as stored).
    """
    from ridecohort.operators.retention import retention_backfill, returners_by_day
    from ridecohort.operators.users import first_seen_by_day, snapshot_chain

    first, last = _day(first), _day(last)
    for n in horizons:
        check_horizon(n)
    previous = store.previous_snapshot(spark, first)
    parsed = with_parsed(in_range(raw_trips, first, last))
    chain = snapshot_chain(previous, parsed, first, last)
    store.write_days(spark, chain, store.snapshots, days_between(first, last))
    aggs_new = daily_route_average(parsed)
    if agg_days is not None:
        aggs_new = aggs_new.where(F.col("start_date").isin(*[F.lit(d) for d in agg_days]))
    store.write_days(spark, aggs_new, store.aggregates, days_between(first, last) if agg_days is None else agg_days)
    # few rows, which every horizon looks at
    returners = stored(returners_by_day(parsed, first_seen_by_day(previous, parsed, first, last), horizons), "returners")
    for n in horizons:
        back = dt.timedelta(days=n)
        aggs = in_range(store.all_aggregates(spark), first - back, last - back)
        rows = retention_backfill(aggs, returners, first, last, horizons).where(F.col("horizon") == n).drop("horizon")
        store.write_days(spark, rows, store.retention(n), days_between(first - back, last - back))
    # last, so that a day whose outputs were not all written still counts as changed
    write_manifest(spark, in_range(raw_trips, first, last), store, first, last)


# -- restatement -----------------------------------------------------------------

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("fingerprint", T.LongType()),
        T.StructField("start_date", T.DateType()),
    ]
)


def partition_fingerprints(raw_trips: DataFrame) -> DataFrame:
    """Rows and an order-independent fingerprint (sum of row hashes) per partition day."""
    from ridecohort.sources.schemas import RAW_TRIP_COLUMNS

    h = F.xxhash64(*[F.col(c) for c in RAW_TRIP_COLUMNS])
    return raw_trips.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h.cast("decimal(38,0)")).cast("decimal(38,0)").alias("_s"),
    ).select("rows", F.pmod(F.col("_s"), F.lit(2**61 - 1)).cast("bigint").alias("fingerprint"), "start_date")


def write_manifest(spark: SparkSession, raw_trips: DataFrame, store: RetentionStore, first, last) -> None:
    """Record the fingerprint of every partition day ``first..last`` the jobs
    processed; a day without rows is recorded with zero rows, so rows landing
    there later are noticed too."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(_day(first)), F.lit(_day(last)))).alias("start_date")
    )
    manifest = days.join(partition_fingerprints(raw_trips), "start_date", "left").select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("fingerprint", F.lit(0)).cast("bigint").alias("fingerprint"),
        "start_date",
    )
    overwrite_partitions(manifest, f"{store.root}/manifest", "start_date", store.fmt)


def changed_partitions(spark: SparkSession, raw_trips: DataFrame, store: RetentionStore) -> list[dt.date]:
    """Processed partition days whose trip rows differ from when they were processed.

    Returns a short driver-side list of days (one value per changed day).
    """
    root = f"{store.root}/manifest"
    seen = read_table(spark, root, MANIFEST_SCHEMA, store.fmt, missing_ok=True, basePath=root)
    now = partition_fingerprints(raw_trips.join(seen.select("start_date"), "start_date", "left_semi"))
    diff = seen.alias("s").join(now.alias("n"), "start_date", "left").where(
        (F.coalesce(F.col("n.rows"), F.lit(0)) != F.col("s.rows"))
        | (F.coalesce(F.col("n.fingerprint"), F.lit(0)) != F.col("s.fingerprint"))
    )
    return sorted(r["start_date"] for r in diff.select("start_date").collect())


def restate(
    spark: SparkSession, raw_trips: DataFrame, store: RetentionStore, last, horizons=HORIZONS
) -> list[dt.date]:
    """Rewrite every stored output that records added to processed partitions change.

    For the earliest changed day ``m``: snapshots ``m..last`` (first-seen times can
    move earlier for every later day), the route rows of the changed days, and
    the retention rows of every processing day ``m..last``. Returns the changed days.
    """
    changed = changed_partitions(spark, raw_trips, store)
    if changed:
        run_days(spark, raw_trips, store, changed[0], last, horizons, agg_days=changed)
    return changed


# -- cold start ----------------------------------------------------------------


def bootstrap_store(
    spark: SparkSession,
    store: RetentionStore,
    trips_parsed: DataFrame,
    snapshots_raw: DataFrame,
    stored_aggs: DataFrame,
    seed_day: dt.date,
    snapshot_day,
    agg_days=(),
) -> None:
    """Initialise what a new store lacks of the inputs that the daily jobs read, from history.

    Writes ``users[snapshot_day]`` (seed snapshot plus trips filed from ``seed_day + 1``
    on, in one aggregation) and the route rows of ``agg_days`` (stored aggregates
    before ``seed_day + 1``, else recomputed).

    Completely written partitions stay as they are, and others are written anew. A store that holds any snapshot gets none
    here, so a missing one still stops the jobs that need it.
    """
    snapshot_day = _day(snapshot_day)
    first_day = seed_day + dt.timedelta(days=1)
    if not list_partitions(spark, store.snapshots, store.snapshot_col):
        seed = seed_snapshot(snapshots_raw, seed_day)
        users = seed if snapshot_day <= seed_day else first_seen(seed, trips_parsed, first_day, snapshot_day)
        store.write_snapshot(users, snapshot_day)
    stored = set(list_partitions(spark, store.aggregates, store.partition_col))
    missing = sorted(_day(d) for d in agg_days if str(d) not in stored)
    if not missing:
        return
    aggs = route_aggregates(trips_parsed, stored_aggs, first_day, missing[0], missing[-1]).where(F.col("start_date").isin(missing))
    store.write_days(spark, aggs, store.aggregates, missing)


def trips_of(raw_trips: DataFrame, day) -> DataFrame:
    """Raw rows filed under ``day`` (pruned/pushed to the scan)."""
    return on_day(raw_trips, day)


__all__ = [
    "KEYS",
    "RetentionStore",
    "bootstrap_store",
    "run_daily",
    "run_daily_avg_duration",
    "run_retention",
    "run_unique_users",
    "trips_of",
    "with_parsed",
    "written_report",
]
