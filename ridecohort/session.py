"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every query needs for correct and scalable plans:
# times are UTC wall-clock text, and adaptive execution re-plans joins and
# shuffles from runtime sizes (broadcast only what turned out small, split
# skewed partitions such as the shared kiosk account, as soon as they exceed what
# other tasks are given). Shuffles start with many
# partitions, which adaptive execution puts together up to its advisory size, so
# that a task holds no more of a larger table. Tasks that write partitioned folders
# keep a file open for each instead of sorting their rows.
QUERY_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Apply :data:`QUERY_CONF` to the session and return it."""
    for key, value in QUERY_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go there, never to a machine-local folder:
    executors on other hosts must be able to read what a stage wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/ridecohort/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table``, computed once and read from a new folder under the shared root."""
    path = fresh_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
