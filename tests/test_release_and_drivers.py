"""Open data, traits of returning riders, and withdrawn days, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from ridecohort.operators.drivers import TRAITS, fit_odds, retention_drivers
from ridecohort.plans.open_data import export_open_data
from ridecohort.sources.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA

DAY = dt.date(2024, 3, 4)  # a Monday


def trip(user, start, from_station="1", to_station="2", kind="Customer", filed=None):
    text = {"user_id": user, "start_timestamp": f"{start:%Y-%m-%d %H:%M:%S} UTC" if start else "unknown", "start_station_id": from_station}
    text |= {"end_station_id": to_station, "subscriber_type": kind, "duration_sec": "60", "trip_id": f"{user}-{start}"}
    return (*(text.get(c) for c in RAW_TRIP_COLUMNS), filed or (start or dt.datetime(2024, 3, 4)).date())


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, 4, hour) + dt.timedelta(days=day)


def test_trips_are_published_at_the_finest_level_with_enough_riders(spark, scratch):
    rows = [trip(str(u), at(0, 8)) for u in range(3)] * 2  # delivered twice
    rows += [trip(None, at(0, 8)), trip("0", at(0, 9)), trip("7", at(0, 9))]  # nine o'clock has two riders, the route has no more left
    rows += [trip("7", at(0, 10), to_station=None), trip("8", at(0, 11), to_station=None), trip("9", at(0, 11), to_station=None)]
    rows += [trip("7", at(1)), trip("8", at(1)), trip("9", None), trip("9", at(0), from_station=None)]
    found = sorted(map(tuple, export_open_data(spark, spark.createDataFrame(rows, RAW_TRIP_SCHEMA), scratch, fewest_riders=3).collect()))
    assert found == [(1, DAY, 8, "1", "2", 4, 3), (2, DAY, None, "1", None, 3, 3)]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/withheld").collect()} == {("no start", 2), ("too few riders", 4)}


def test_odds_minimise_the_loss_over_all_riders(spark):
    rng = random.Random(3)
    rows, riders = [], []
    for user in map(str, range(120)):
        day, early = rng.randrange(7), rng.random() < 0.4
        traits = {"subscriber": rng.random() < 0.6, "round_trip": rng.random() < 0.2, "several_trips": rng.random() < 0.3, "morning": early, "weekend": day >= 5}
        kind, end = " SUBSCRIBER" if traits["subscriber"] else None, "1" if traits["round_trip"] else None
        first = at(day, 7 if early else 12)
        rows.append(trip(user, first, to_station=end, kind=kind))
        if traits["several_trips"]:
            rows.append(trip(user, first + dt.timedelta(hours=1), to_station=end, kind=kind))
        back = rng.random() < (0.7 if traits["subscriber"] else 0.3)
        if back:
            rows.append(trip(user, first + dt.timedelta(days=7)))
        riders.append(([1, *(traits[t] for t in TRAITS)], back))
    rows += [trip("late", at(13)), trip(None, at(13))]  # not known yet whether this one returns
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    parsed = raw.selectExpr("*", "cast(left(start_timestamp, 19) as timestamp) as ts")
    users = parsed.groupBy("user_id").agg({"ts": "min"}).toDF("user_id", "first_timestamp")
    found = {r.trait: r for r in retention_drivers(parsed, users, DAY).collect()}
    assert {t: (r.riders, r.retained) for t, r in found.items()} == {
        t: (sum(x[i] for x, _ in riders), sum(x[i] and y for x, y in riders)) for i, t in enumerate(TRAITS, 1)
    }
    slopes = [math.log(found[t].odds_ratio) for t in TRAITS]

    def gradient(b0):
        b = [b0, *slopes]
        errors = [(x, 1 / (1 + math.exp(-sum(v * c for v, c in zip(x, b)))) - y) for x, y in riders]
        return [sum(e * x[i] for x, e in errors) + b[i] for i in range(len(b))]

    low, high = -20.0, 20.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if gradient(middle)[0] < 0 else (low, middle)
    assert max(map(abs, gradient(low))) < 1e-8


def test_the_fit_ends_whatever_the_order_and_number_of_riders(monkeypatch):
    solve, steps = np.linalg.solve, []

    def counted(*args):
        steps.append(1)
        assert len(steps) < 100, "the fit does not end"
        return solve(*args)

    monkeypatch.setattr(np.linalg, "solve", counted)
    rng = np.random.default_rng(5)
    traits = np.array(list(np.ndindex(*[2] * len(TRAITS))), dtype=float)
    for scale in (1, 100, 1e6):
        riders = rng.integers(1, 99, len(traits)) * scale
        retained = np.floor(riders * rng.random(len(traits)))
        for _ in range(50):
            steps.clear()
            order = rng.permutation(len(traits))
            odds = fit_odds(traits[order], riders[order], retained[order])
            x = np.column_stack([np.ones(len(traits)), traits])
            errors = x.T @ (riders / (1 + np.exp(-x @ odds)) - retained) + odds
            assert np.abs(errors).max() < 1e-12 * riders.sum()


def test_traits_without_riders_have_even_odds(spark):
    none = spark.createDataFrame([], RAW_TRIP_SCHEMA).selectExpr("*", "cast(null as timestamp) as ts")
    users = none.selectExpr("user_id", "ts as first_timestamp")
    assert [tuple(r) for r in retention_drivers(none, users, DAY).collect()] == [(t, 0, 0, 1.0) for t in TRAITS]


def contents(spark, tables):
    rows = [tables.users.read(spark), tables.routes.read(spark), tables.retention_rows(spark)]
    return [sorted(map(str, part.collect())) for part in rows]
