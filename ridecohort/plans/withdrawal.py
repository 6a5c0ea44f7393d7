"""Taking a faulty day of the feed back out of everything that was computed with it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecohort.functions import as_date
from ridecohort.operators.retention import retention_backfill, returners_by_day
from ridecohort.operators.usage import daily_route_average
from ridecohort.operators.users import first_seen_by_day, snapshot_chain
from ridecohort.session import stored
from ridecohort.sources.readers import days_between, in_range, on_day, with_parsed
from ridecohort.sources.schemas import AGG_SCHEMA, HORIZONS, KEYS, RETENTION_SCHEMA
from ridecohort.sources.versions import VersionedTable

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("first_timestamp", T.TimestampType()), T.StructField("snapshot_date", T.DateType())]
)


@dataclass(frozen=True)
class DailyTables:
    """What the daily jobs compute, as tables whose partitions are replaced all at once."""

    users: VersionedTable
    routes: VersionedTable
    retention: dict[int, VersionedTable]

    @classmethod
    def under(cls, root: str) -> "DailyTables":
        return cls(
            VersionedTable(f"{root}/unique-user", "snapshot_date", SNAPSHOT_SCHEMA),
            VersionedTable(f"{root}/agg", "start_date", AGG_SCHEMA),
            {n: VersionedTable(f"{root}/{n}", "start_date", RETENTION_SCHEMA) for n in HORIZONS},
        )

    def retention_rows(self, spark: SparkSession) -> DataFrame:
        """The stored rows of every horizon."""
        flags = [f.name for f in RETENTION_SCHEMA if f.name.startswith("retention_day")]
        rows = reduce(DataFrame.unionByName, (table.read(spark).withColumn("horizon", F.lit(n)) for n, table in self.retention.items()))
        return rows.select("start_date", "horizon", *KEYS, "avg_duration_sec", *flags)


def replace_changed(spark: SparkSession, table: VersionedTable, rows: DataFrame, days: list[dt.date]) -> list[dt.date]:
    """Make ``rows`` the table's content for ``days``, replacing only partitions whose rows differ; returns their days.

    ``rows`` are computed once, and compared with the old ones as they are written.
    """
    return [dt.date.fromisoformat(day) for day in table.replace(spark, in_range(rows, days[0], days[-1], table.column), days, True)]


def recompute_days(spark: SparkSession, raw_trips: DataFrame, tables: DailyTables, first: dt.date, last: dt.date, route_days: list[dt.date]) -> dict[str, list[dt.date]]:
    """Bring all outputs of the processing days ``first..last`` into line with ``raw_trips``; returns each table's changed days.

    Starts from the snapshot of the day before ``first``. Route averages are computed anew for ``route_days`` only.
    Nothing that is read here is replaced here before it was used, so after a failure the same call does the rest.
    """
    before = first - dt.timedelta(days=1)
    if str(before) not in tables.users.folders(spark):
        raise FileNotFoundError(f"there is no snapshot for {before} to start from")
    days = days_between(first, last)
    known = on_day(tables.users.read(spark), before, "snapshot_date").select("user_id", "first_timestamp")
    trips = with_parsed(in_range(raw_trips, first, last))

    changed = {"users": replace_changed(spark, tables.users, snapshot_chain(known, trips, first, last), days)}
    averages = daily_route_average(trips.where(F.col("start_date").isin(route_days)))
    # a day between route_days that is not among them must keep its rows
    changed["routes"] = [day for d in _runs(route_days) for day in replace_changed(spark, tables.routes, averages, d)]
    # few rows, which every horizon looks at
    returners = stored(returners_by_day(trips, first_seen_by_day(known, trips, first, last)), "returners")
    for n, table in tables.retention.items():
        back = dt.timedelta(days=n)
        looked_at = in_range(tables.routes.read(spark), first - back, last - back)
        flagged = retention_backfill(looked_at, returners, first, last).where(F.col("horizon") == n)
        changed[f"retention {n}"] = replace_changed(spark, table, flagged, days_between(first - back, last - back))
    return changed


def _runs(days: list[dt.date]) -> list[list[dt.date]]:
    """``days`` in order, split where one is missing."""
    runs: list[list[dt.date]] = []
    for day in sorted(days):
        if runs and day - runs[-1][-1] == dt.timedelta(days=1):
            runs[-1].append(day)
        else:
            runs.append([day])
    return runs


def withdraw_day(spark: SparkSession, raw_trips: DataFrame, tables: DailyTables, day: dt.date) -> dict[str, list[dt.date]]:
    """Make all stored outputs what they would be if the feed had delivered nothing for ``day``; returns each table's changed days.

    Trips that started on ``day`` but were filed later stay. Riders known only from withdrawn trips leave the snapshots, and
    others are first seen at their earliest remaining trip, which also moves the days on which they count as returned.
    """
    last = dt.date.fromisoformat(max(tables.users.folders(spark)))
    return recompute_days(spark, raw_trips.where(F.col("start_date") != as_date(day)), tables, day, last, [day])
