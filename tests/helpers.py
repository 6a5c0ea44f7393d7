"""Comparison of a Spark result with an expected pandas frame, as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trip_logs", "rider_snapshots", "route_averages", "bike_stations", "trip_feed_lines"]


def _fmt(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "None"
        if float(v).is_integer():
            return str(int(v))
        return "%.9g" % v
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_fmt(x) for x in v])
    s = str(v)
    return s[:-9] if s.endswith(" 00:00:00") and len(s) == 19 else s


def normalise(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_fmt(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    cols = list(actual.columns)
    assert cols == list(expected.columns), f"columns {cols} != {list(expected.columns)}"
    a, e = normalise(actual, cols), normalise(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} expected"
    diff = [x for x, y in zip(a, e) if x != y][:5]
    assert a == e, f"first differing rows: {diff}"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
