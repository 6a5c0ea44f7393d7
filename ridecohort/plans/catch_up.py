"""Bringing a store of daily outputs up to date with the days a JSON feed has delivered since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridecohort.plans.jobs import RetentionStore, run_daily
from ridecohort.sources.json_feed import feed_trips, read_feed_lines
from ridecohort.sources.readers import days_between, on_day
from ridecohort.sources.writers import list_partitions


def catch_up(
    spark: SparkSession,
    feed_root: str,
    store: RetentionStore,
    first: dt.date,
    last: dt.date | None = None,
    partition_col: str = "start_date",
    other_trips: DataFrame | None = None,
) -> list[dt.date]:
    """Run the five daily jobs for every day ``first..last`` that ``store`` lacks, in day order.

    The trips of a day are the readable lines of its folder ``<feed_root>/<partition_col>=<day>/`` and
    its rows in ``other_trips``, a raw trip table, if given. A day without either still
    gets its outputs. Without ``last``, the newest folder of the feed is the last day.

    Each day starts from the stored state of the day before. A missing snapshot of that day raises, if older
    ones exist. A day whose five outputs are all complete is skipped; any other is
    done anew from its trips, so a run may stop anywhere and be started again. Returns the days done now.
    """
    if last is None:
        delivered = list_partitions(spark, feed_root, partition_col, completed=False)
        if not delivered:
            return []
        last = dt.date.fromisoformat(delivered[-1])
    done = []
    for day in days_between(first, last):
        if store.finished(spark, day):
            continue
        trips = feed_trips(read_feed_lines(spark, feed_root, day, day, partition_col))
        if other_trips is not None:
            trips = trips.unionByName(on_day(other_trips, day).select(*trips.columns))
        run_daily(spark, trips, store, day)
        done.append(day)
    return done
