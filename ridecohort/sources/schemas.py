"""Declared schemas, key columns and named column sets.

Every read declares its schema: no inference pass over the data, and a column
that happens to be all null in one partition keeps its type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S = T.StringType()

# The raw feed: twelve text fields plus the partition day.
RAW_TRIP_COLUMNS = [
    "trip_id",
    "user_id",
    "subscriber_type",
    "c_subscription_type",
    "duration_sec",
    "start_timestamp",
    "end_date",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "zip_code",
]
RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in RAW_TRIP_COLUMNS] + [T.StructField("start_date", T.DateType())]
)

# Typed trips: the seven kept fields, parsed, plus the partition day.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("subscriber_type", S),
        T.StructField("duration_sec", T.DoubleType()),
        T.StructField("start_station_id", S),
        T.StructField("zip_code", S),
        T.StructField("end_station_id", S),
        T.StructField("start_timestamp", T.TimestampType()),
        T.StructField("start_date", T.DateType()),
    ]
)

# Stored first-seen snapshots, as text (the stored form) and typed.
RAW_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("first_timestamp", S),
        T.StructField("snapshot_date", T.DateType()),
    ]
)
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("first_timestamp", T.TimestampType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

# The route key of the daily duration aggregate.
KEYS = ["user_id", "subscriber_type", "start_station_id", "end_station_id", "zip_code"]
HORIZONS = (1, 3, 7)
FLAG_COLUMNS = [f"retention_day{n}" for n in HORIZONS]

AGG_SCHEMA = T.StructType(
    [T.StructField("start_date", T.DateType())]
    + [T.StructField(k, S) for k in KEYS]
    + [T.StructField("avg_duration_sec", T.DoubleType())]
)
RETENTION_SCHEMA = T.StructType(
    AGG_SCHEMA.fields + [T.StructField(f, T.IntegerType()) for f in FLAG_COLUMNS]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", S),
        T.StructField("name", S),
        T.StructField("city", S),
        T.StructField("dock_count", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("installed_on", T.DateType()),
    ]
)

# Named column sets: the kept trip fields, the snapshot fields and the station fields.
COLUMN_SETS = {
    "trip": [
        "user_id",
        "subscriber_type",
        "duration_sec",
        "start_station_id",
        "zip_code",
        "end_station_id",
        "start_timestamp",
    ],
    "uniqueUser": ["user_id", "first_timestamp"],
    "station": ["station_id", "name"],
}


def select_column_set(df: DataFrame, name: str, column_sets: dict | None = None) -> DataFrame:
    """Keep the columns of set ``name``, in the set's order.

    Raises ``KeyError`` for an unknown set instead of silently selecting nothing.
    """
    sets = COLUMN_SETS if column_sets is None else column_sets
    if name not in sets:
        raise KeyError(f"unknown column set {name!r}; known: {sorted(sets)}")
    return df.select(*sets[name])


def check_horizon(horizon: int, horizons=HORIZONS) -> int:
    """Reject a retention horizon outside ``horizons`` before any data is read."""
    if horizon not in horizons:
        raise ValueError(f"horizon must be one of {tuple(horizons)}, got {horizon!r}")
    return horizon
