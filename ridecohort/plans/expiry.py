"""Deleting riders who have stopped riding from everything that is stored about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecohort.session import shared_root
from ridecohort.sources.versions import VersionedTable

DAYS_KEPT = 28


def expire_inactive_riders(spark: SparkSession, tables: dict[str, VersionedTable], trips: str = "trips", days_kept: int = DAYS_KEPT) -> DataFrame:
    """Delete all rows of riders without a trip in the last ``days_kept`` days from each of ``tables``.

    ``tables`` have a ``user_id`` and are partitioned by day; the one named ``trips`` says who has ridden, and its last day is
    the last one counted. Rows without a rider stay. Only partitions that lose a row are written anew, those of one table all at
    once; the files they replace are then emptied. After a failure a table is as before or done, and a second
    run does the rest.

    Returns ``dataset, day, kept_rows, removed_rows`` for every partition there was.
    """
    shared_root(spark)
    ridden = tables[trips].read(spark).select("user_id", F.col(tables[trips].column).alias("day"))
    last = ridden.select(F.max("day")).scalar()
    active = ridden.where((F.col("day") > F.date_sub(last, days_kept)) & F.col("user_id").isNotNull()).select("user_id").distinct().checkpoint()

    reports = []
    for name, table in tables.items():
        rows = table.read(spark)
        # one row per rider and day meets the list of riders, not every trip of a shared account
        sizes = rows.groupBy("user_id", F.col(table.column).alias("day")).agg(F.count("*").alias("rows"))
        marked = sizes.join(active.withColumn("active", F.lit(True)), "user_id", "left")
        stays = F.col("active").isNotNull() | F.col("user_id").isNull()
        counts = marked.groupBy("day").agg(
            F.sum(F.when(stays, F.col("rows")).otherwise(0)).alias("kept_rows"), F.sum(F.when(stays, 0).otherwise(F.col("rows"))).alias("removed_rows")
        ).checkpoint()
        reports.append(counts.select(F.lit(name).alias("dataset"), "day", "kept_rows", "removed_rows"))
        losing = [row["day"] for row in counts.where("removed_rows > 0").select("day").collect()]
        if losing:
            old = rows.where(F.col(table.column).isin(losing))
            kept = old.join(active, "user_id", "left_semi").select(*rows.columns).unionByName(old.where("user_id IS NULL"))
            table.replace(spark, kept, losing)
        table.erase_replaced(spark)
    return reduce(DataFrame.unionByName, reports)
