"""The usage cube, on trips made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from ridecohort.operators.cube import usage_cube

TRIPS = "user_id string, start_date date, start_station_id string, subscriber_type string"


def made_up_trips(count: int) -> list[tuple]:
    rng = random.Random(5)
    days = [dt.date(2024, 1, 25) + dt.timedelta(days=i) for i in range(70)]
    return [(rng.choice([*"abcdefgh", None]), rng.choice([*days, None]), rng.choice("123"), rng.choice(["Customer", " subscriber", "?"])) for _ in range(count)]


def stations(spark):
    return spark.createDataFrame([("1", "Here"), ("2", "There"), ("2", "Yonder")], "station_id string, city string")


def test_riders_of_every_period_and_split_are_distinct(spark):
    rows, expected = made_up_trips(900), defaultdict(list)
    for user, day, station, kind in rows:
        city, kind = {"1": "Here", "2": "There"}.get(station), {"Customer": "Customer", " subscriber": "Subscriber"}.get(kind)
        starts = {"day": day, "week": day and day - dt.timedelta(days=day.weekday()), "month": day and day.replace(day=1)}
        for period, start in starts.items():
            for by_city in (True, False):
                for by_type in (True, False):
                    expected[period, start, by_city, city if by_city else None, by_type, kind if by_type else None].append(user)
    found = usage_cube(spark.createDataFrame(rows, TRIPS), stations(spark)).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found} == {k: (len(v), len(set(v) - {None})) for k, v in expected.items()}


def test_no_row_is_kept_for_each_rider_and_day(spark):
    cube = usage_cube(spark.createDataFrame(made_up_trips(9), TRIPS), stations(spark))
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    per_rider = [line.split("]")[0] for line in plan.splitlines() if "Aggregate [user_id" in line]
    assert len(per_rider) == 2 and not any("start" in keys for keys in per_rider)
