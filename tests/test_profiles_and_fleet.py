"""Rider types over time, rider scores and bikes in use, against plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from ridecohort.operators.fleet import peak_bikes_in_use
from ridecohort.operators.profiles import rider_segments, rider_type_history, score_bounds
from ridecohort.sources.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA

MONDAY = dt.datetime(2024, 3, 4)


def test_types_of_a_shared_account_are_numbered_across_days(spark):
    rng = random.Random(1)
    rows = []
    for user, share in (("kiosk", 0.5), ("rare", 0.02), ("never", 0)):
        for _ in range(400):
            kind = "customer " if rng.random() < share else " SUBSCRIBER"
            rows.append((user, MONDAY + dt.timedelta(hours=rng.randrange(300)), kind))
    rows += [(None, MONDAY, "Customer"), ("x", None, "Customer"), ("x", MONDAY, "day pass"), ("x", MONDAY, None)]
    found = {}
    for r in rider_type_history(spark.createDataFrame(rows, "user_id string, ts timestamp, subscriber_type string")).collect():
        found[r.user_id, r.period] = (r.subscriber_type, r.valid_from, r.valid_to, r.trips)
    expected = {}
    for user in ("kiosk", "rare", "never"):
        runs = []
        for ts, kind in sorted((ts, kind.strip().capitalize()) for u, ts, kind in rows if u == user):
            if not runs or runs[-1][0] != kind:
                runs.append([kind, ts, 0])
            runs[-1][2] += 1
        for i, (kind, ts, trips) in enumerate(runs, 1):
            expected[user, i] = (kind, ts, runs[i][1] if i < len(runs) else None, trips)
    assert found == expected


def test_scores_count_strictly_worse_riders(spark):
    rng = random.Random(2)
    values = [1] * 300 + [2] * 100 + [rng.randrange(3, 10**12) for _ in range(500)]
    bounds = score_bounds(spark.createDataFrame([("m", v) for v in values] + [("one", 5)], "measure string, value long"))
    counts = Counter(values)
    for value in {1, 2, *values[-50:]}:
        worse = sum(n for v, n in counts.items() if v < value)
        assert 1 + sum(value >= b for b in bounds["m"]) == 1 + 5 * worse // len(values)
    assert "one" not in bounds


def test_segments_ignore_unreadable_durations(spark):
    day = MONDAY.date()
    rows = [("a", day, 60.9), ("a", day, None), ("a", day + dt.timedelta(1), -5.0), ("b", day, 1.0), (None, day + dt.timedelta(9), 9.0)]
    found = {r.user_id: tuple(r)[1:] for r in rider_segments(spark.createDataFrame(rows, "user_id string, start_date date, dur double")).collect()}
    assert found == {"a": (8, 2, 60, 3, 3, 3), "b": (9, 1, 1, 1, 1, 1)}


def ride(trip_id, start, end):
    text = {"trip_id": trip_id, "start_timestamp": start, "end_date": end}
    return (*(text.get(c) for c in RAW_TRIP_COLUMNS), MONDAY.date())


def test_peaks_at_midnight_at_equal_times_and_over_days_without_rides(spark):
    rows = [
        ride("1", "2024-03-04 10:00:00 UTC", "2024-03-04 11:00:00"),
        ride("2", "2024-03-04 11:00:00 UTC", "2024-03-07 00:00:00 UTC"),  # starts as the first one ends
        ride("3", "2024-03-04 23:00:00 UTC", "2024-03-05 00:00:00 UTC"),  # ends at midnight
        ride("3", "2024-03-04 23:00:00 UTC", "2024-03-05 00:00:00 UTC"),  # the same record again
        ride("4", "2024-03-07 00:00:00 UTC", "2024-03-07 00:00:01 UTC"),
        ride("5", "2024-03-07 09:00:00 UTC", "2024-03-09 09:00:00 UTC"),
        ride("6", "2024-03-10 09:00:00 UTC", "2024-03-10 09:00:00 UTC"),  # no time in use
        ride("7", "unknown", "2024-03-12 09:00:00 UTC"),
    ]
    found = {r.day.day: (r.peak_bikes, str(r.peak_time)[8:]) for r in peak_bikes_in_use(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)).collect()}
    assert found == {4: (2, "04 23:00:00"), 5: (1, "05 00:00:00"), 6: (1, "06 00:00:00"), 7: (1, "07 00:00:00")}
    assert peak_bikes_in_use(spark.createDataFrame(rows[-2:], RAW_TRIP_SCHEMA)).count() == 0
