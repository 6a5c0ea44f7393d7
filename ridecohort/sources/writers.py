"""Writers for day-partitioned outputs.

Each daily output is one ``<root>/<partition>=<day>/`` folder. Writing the leaf
in overwrite mode replaces exactly that day, also when the new result is empty,
and never touches other days. Range outputs use dynamic partition overwrite,
which replaces only the days present in the data. Writes run in parallel: no
``coalesce(1)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def partition_path(root: str, day, partition_col: str = "start_date") -> str:
    """``<root>/<partition_col>=<yyyy-MM-dd>``."""
    return f"{root.rstrip('/')}/{partition_col}={day}"


def overwrite_partition(
    df: DataFrame, root: str, day, partition_col: str = "start_date", fmt: str = "parquet", **options
) -> str:
    """Replace partition ``day`` of ``root`` with ``df`` (which must not carry the
    partition column). Returns the leaf path."""
    leaf = partition_path(root, day, partition_col)
    if partition_col in df.columns:
        df = df.drop(partition_col)
    df.write.mode("overwrite").options(**options).format(fmt).save(leaf)
    return leaf


def overwrite_partitions(
    df: DataFrame, root: str, partition_cols, fmt: str = "parquet", **options
) -> None:
    """Replace the partitions present in ``df``; other partitions stay as they are.

    A rebalance on the partition columns groups each partition's rows into few
    tasks (few files per folder), while adaptive execution splits partitions
    larger than the advisory size across tasks.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .options(**options)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(root)
    )


def overwrite_days(
    spark: SparkSession, df: DataFrame, root: str, partition_col: str, days: Iterable[dt.date], fmt: str = "parquet", **options
) -> None:
    """Replace the partitions of ``days`` under ``root`` by the rows of ``df`` filed under them, in one write.

    ``df`` holds rows of these days only. Days without rows become empty partitions. Each day gets
    its completion marker once its rows are in place; a day whose marker is missing after a failure
    counts as not written.
    """
    overwrite_partitions(df, root, partition_col, fmt, **options)
    # the write has replaced whole folders, markers included, so a marked day is one that it had no rows for
    stale = set(list_partitions(spark, root, partition_col))
    for day in days:
        if str(day) in stale:
            overwrite_partition(df.limit(0), root, day, partition_col, fmt, **options)
        else:
            record_completed_write(spark, partition_path(root, day, partition_col))


def _folder(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def glob(spark: SparkSession, pattern: str) -> list:
    """Paths of the files and folders that match ``pattern``; no data is read."""
    fs, path = _folder(spark, pattern)
    return [status.getPath() for status in fs.globStatus(path) or []]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, path = _folder(spark, folder)
    fs.delete(path, True)


def list_partitions(spark: SparkSession, root: str, partition_col: str, completed: bool = True) -> list[str]:
    """Values of ``partition_col`` that have a folder under ``root``, in order; no data is read.

    By default only folders that carry the marker of a completed write count: a failed write leaves a folder too.
    Folders that others deliver, such as those of the feed, need no marker.
    """
    found = glob(spark, f"{root}/{partition_col}=*{'/_SUCCESS' if completed else ''}")
    return sorted((path.getParent() if completed else path).getName().split("=", 1)[1] for path in found)


def record_completed_write(spark: SparkSession, leaf: str) -> None:
    """Mark partition folder ``leaf`` as finished, after the range write that made it has committed.

    :func:`overwrite_partition` leaves this ``_SUCCESS`` marker by itself.
    """
    fs, path = _folder(spark, f"{leaf}/_SUCCESS")
    fs.create(path, True).close()


def has_completed_write(spark: SparkSession, leaf: str) -> bool:
    """True when partition folder ``leaf`` carries the marker of a finished write.

    A folder alone proves nothing: a failed write can leave an empty one behind.
    """
    fs, path = _folder(spark, f"{leaf}/_SUCCESS")
    return bool(fs.exists(path))
