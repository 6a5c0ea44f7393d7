"""Readers for the trip feed, the stored first-seen snapshots, daily aggregates and stations.

Datasets are day-partitioned tables. A table may be stored either as a folder of
``<partition>=<yyyy-MM-dd>/`` sub-folders (partition pruning on the path) or as
Parquet files that carry the day as a column (row-group pruning from the pushed
filter). Both are read the same way: a declared schema and a predicate on the
day column, so Catalyst prunes and pushes down and nothing scans history it
does not need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecohort.functions import as_date, parse_duration, parse_timestamp
from ridecohort.sources.schemas import (
    AGG_SCHEMA,
    RAW_SNAPSHOT_SCHEMA,
    RAW_TRIP_SCHEMA,
    STATION_SCHEMA,
    select_column_set,
)
from ridecohort.sources.writers import list_partitions, partition_path


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Zero rows with the given, correctly typed columns."""
    return spark.createDataFrame([], schema)


def is_missing_path(err: AnalysisException) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return cond == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    missing_ok: bool = False,
    **options,
) -> DataFrame:
    """Read ``path`` with a declared schema.

    With ``missing_ok`` an absent path reads as an empty frame of ``schema``;
    every other failure (corrupt files, permissions) still raises.
    """
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as err:
        if missing_ok and is_missing_path(err):
            return empty_frame(spark, schema)
        raise


def read_raw_trips(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw trip feed: twelve text fields plus ``start_date``."""
    return read_table(spark, path, RAW_TRIP_SCHEMA, fmt, **options)


def read_stored_days(
    spark: SparkSession, root: str, schema: T.StructType, partition_col: str = "start_date", fmt: str = "parquet", **options
) -> DataFrame:
    """All completely written day partitions under ``root``; what a failed write left behind is not read.

    ``schema`` includes the partition column.
    """
    leaves = [partition_path(root, day, partition_col) for day in list_partitions(spark, root, partition_col)]
    if not leaves:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).options(**options).option("basePath", root).format(fmt).load(leaves)


def on_day(df: DataFrame, day, column: str = "start_date") -> DataFrame:
    """Rows filed under one partition day (pruned or pushed down to the scan)."""
    return df.where(F.col(column) == as_date(day))


def in_range(df: DataFrame, first, last, column: str = "start_date") -> DataFrame:
    """Rows filed under partition days ``first..last``, both included."""
    return df.where(F.col(column).between(as_date(first), as_date(last)))


def with_parsed(raw: DataFrame) -> DataFrame:
    """Add ``ts`` (parsed start time) and ``dur`` (parsed duration) to raw trips."""
    return raw.withColumn("ts", parse_timestamp("start_timestamp")).withColumn(
        "dur", parse_duration("duration_sec")
    )


def typed_trips(raw: DataFrame) -> DataFrame:
    """Raw feed rows -> typed trips with the seven kept columns and the day.

    Unreadable times and durations become null; rows are never dropped.
    """
    return raw.select(
        "user_id",
        "subscriber_type",
        parse_duration("duration_sec").alias("duration_sec"),
        "start_station_id",
        "zip_code",
        "end_station_id",
        parse_timestamp("start_timestamp").alias("start_timestamp"),
        F.col("start_date").cast("date").alias("start_date"),
    )


def read_trip_partition(
    spark: SparkSession, root: str, day, partition_col: str = "start_date", fmt: str = "parquet"
) -> DataFrame:
    """Typed trips of one day from a ``<root>/<partition_col>=<day>/`` leaf.

    Opening the leaf avoids listing every day of history. An absent day reads as
    zero rows.
    """
    leaf_schema = T.StructType([f for f in RAW_TRIP_SCHEMA.fields if f.name != "start_date"])
    raw = read_table(spark, f"{root}/{partition_col}={day}", leaf_schema, fmt, missing_ok=True)
    return typed_trips(raw.withColumn("start_date", as_date(day)))


def read_partition_range(
    spark: SparkSession,
    root: str,
    first,
    last,
    partition_col: str = "start_date",
    schema: T.StructType = RAW_TRIP_SCHEMA,
    fmt: str = "parquet",
    **options,
) -> DataFrame:
    """Rows of partitions ``first..last`` under ``<root>/<partition_col>=<day>/``.

    Only the leaf folders of the range are listed (one existence check per
    calendar day) and read; the partition column comes from the folder names.
    The range predicate is kept, so Catalyst also shows it as a partition filter.
    """
    fields = [f for f in schema.fields if f.name != "start_date"]
    part_schema = T.StructType(fields + [T.StructField(partition_col, T.DateType())])
    first = first if isinstance(first, dt.date) else dt.date.fromisoformat(str(first))
    last = last if isinstance(last, dt.date) else dt.date.fromisoformat(str(last))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    leaves = []
    for day in days_between(first, last):
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{partition_col}={day}")
        if path.getFileSystem(conf).exists(path):
            leaves.append(f"{root}/{partition_col}={day}")
    if not leaves:
        return empty_frame(spark, part_schema)
    df = spark.read.schema(part_schema).options(**options).option("basePath", root).format(fmt).load(leaves)
    return in_range(df, first, last, partition_col)


def read_snapshot_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored first-seen snapshots as text: ``user_id, first_timestamp, snapshot_date``."""
    return read_table(spark, path, RAW_SNAPSHOT_SCHEMA, fmt)


def typed_snapshot(raw: DataFrame) -> DataFrame:
    """Parse snapshot time text like trip times."""
    return raw.select(
        "user_id",
        parse_timestamp("first_timestamp").alias("first_timestamp"),
        "snapshot_date",
    )


def snapshot_of(snapshots: DataFrame, day) -> DataFrame:
    """``user_id, first_timestamp`` of one stored snapshot date."""
    return on_day(snapshots, day, "snapshot_date").select("user_id", "first_timestamp")


def read_agg_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored daily route aggregates (``start_date`` plus the route key and the mean)."""
    return read_table(spark, path, AGG_SCHEMA, fmt)


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The station list, all declared columns."""
    return read_table(spark, path, STATION_SCHEMA, fmt)


def scan_stations(stations: DataFrame) -> DataFrame:
    """Station list narrowed to the station column set: id and name, as stored."""
    return select_column_set(stations, "station")


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Calendar days ``first..last`` (driver-side list of dates, not data)."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def rows_per_partition(
    spark: SparkSession, root: str, first, last, partition_col: str = "start_date"
) -> DataFrame:
    """Rows per partition day ``first..last`` of a day-partitioned trip folder whose
    partition column is named ``partition_col``; only folders in range are listed."""
    df = read_partition_range(spark, root, first, last, partition_col)
    return df.groupBy(partition_col).agg(F.count(F.lit(1)).alias("trips"))


def count_day_partitions(
    spark: SparkSession, datasets: dict[str, tuple[str, str, T.StructType]], days, fmt: str = "parquet"
) -> DataFrame:
    """Rows of each dataset's partition for each day; an absent partition counts 0.

    ``datasets`` maps a name to ``(root, partition_col, leaf_schema)``. Each day is
    read from its leaf folder: a missing folder is an empty, typed frame, while any
    other read failure raises.
    """
    frames = []
    for name, (root, col, schema) in datasets.items():
        for day in days:
            leaf = read_table(spark, f"{root}/{col}={day}", schema, fmt, missing_ok=True)
            frames.append(
                leaf.agg(F.count(F.lit(1)).alias("n_rows")).select(
                    F.lit(name).alias("dataset"), as_date(day).alias("day"), "n_rows"
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
