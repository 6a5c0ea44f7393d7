"""Tables whose partitions are replaced all at once, through failures, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from ridecohort.sources import upsert

DAY = dt.date(2024, 4, 1)


def rows(spark, values):
    return spark.createDataFrame([(u, DAY + dt.timedelta(days=d), "clashing") for u, d in values], "user_id string, start_date date, active string")


def contents(spark, table):
    return sorted((r.user_id or "", (r.start_date - DAY).days) for r in table.read(spark).collect())


def failing(*_args, **_options):
    raise RuntimeError("stopped")


def test_an_upsert_that_changes_nothing_writes_nothing(spark, scratch):
    schema = "user_id string, first_timestamp timestamp"
    start = dt.datetime(2024, 4, 1)
    upsert.upsert_min(spark, spark.createDataFrame([("a", start), ("b", None), (None, start)], schema), scratch)
    table = upsert.min_table(scratch, spark.createDataFrame([], schema).schema)
    before = table.folders(spark)
    upsert.upsert_min(spark, spark.createDataFrame([("a", start + dt.timedelta(1)), ("b", None), (None, None)], schema), scratch)
    assert table.folders(spark) == before
    upsert.upsert_min(spark, spark.createDataFrame([("b", start)], schema), scratch)
    changed = {value for value, folder in table.folders(spark).items() if folder != before[value]}
    assert len(changed) == 1
    assert sorted(map(str, table.read(spark).select("user_id", "first_timestamp").collect())) == sorted(
        map(str, spark.createDataFrame([("a", start), ("b", start), (None, start)], schema).collect())
    )
