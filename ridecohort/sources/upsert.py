"""Keep-the-earliest upsert into a stored, hash-bucketed table.

The table holds one row per key with the earliest value seen, in buckets
(``k = pmod(xxhash64(key), buckets)``). A merge rewrites only buckets in which it changes a row, and
all of them at once (:mod:`ridecohort.sources.versions`). Merging with ``min`` is idempotent: replaying a merge
changes nothing and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridecohort.session import shared_root
from ridecohort.sources.versions import VersionedTable


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def min_table(root: str, schema: T.StructType) -> VersionedTable:
    """The stored table of ``schema`` and its bucket column."""
    return VersionedTable(root, "bucket", T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())]))


def read_min_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The stored table (without the bucket column); empty when not yet written."""
    return min_table(root, schema).read(spark).drop("bucket")


def upsert_min(
    spark: SparkSession,
    updates: DataFrame,
    root: str,
    key: str = "user_id",
    value: str = "first_timestamp",
    buckets: int = 64,
) -> None:
    """Merge ``updates`` (``key, value``) into the table at ``root``, keeping the earlier value.

    A null key is a key like any other. Updates that bring neither a new key nor an earlier
    value are dropped before the buckets to rewrite are chosen.
    """
    shared_root(spark)
    new = updates.groupBy(key).agg(F.min(value).alias(value)).withColumn("bucket", bucket_of(key, buckets))
    table = min_table(root, T.StructType([updates.schema[key], updates.schema[value]]))
    current = table.read(spark)
    stored = current.select(F.col(key).alias("_key"), F.col(value).alias("_value"), F.col("bucket").alias("_bucket"))
    same = (F.col("bucket") == F.col("_bucket")) & F.col(key).eqNullSafe(F.col("_key"))
    earlier = F.col(value).isNotNull() & (F.col("_value").isNull() | (F.col(value) < F.col("_value")))
    changed = new.join(stored, same, "left").where(F.col("_bucket").isNull() | earlier).select(*new.columns).checkpoint()
    touched = [row["bucket"] for row in changed.select("bucket").distinct().collect()]  # at most `buckets` numbers
    if touched:
        merged = current.where(F.col("bucket").isin(touched)).unionByName(changed).groupBy("bucket", key).agg(F.min(value).alias(value))
        table.replace(spark, merged, touched)
