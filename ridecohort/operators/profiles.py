"""What riders are like: their subscriber type over time, and how recently, often and long they ride."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecohort.session import shared_root

SCORES = 5


def known_type(column: Column) -> Column:
    """``Subscriber`` or ``Customer``, however it is written; null for anything else."""
    plain = F.lower(F.trim(column))
    return F.when(plain == "subscriber", "Subscriber").when(plain == "customer", "Customer")


def rider_type_history(parsed: DataFrame) -> DataFrame:
    """``user_id, period, subscriber_type, valid_from, valid_to, trips``: one row per unbroken run of a rider's trips of one type.

    Runs are numbered day by day. What a day passes on to the next is its number of runs and its first and last type, so
    no task sorts all trips of one rider, however many a shared account has.
    """
    rider_day = ["user_id", "day"]
    moments = (
        parsed.select("user_id", "ts", known_type(F.col("subscriber_type")).alias("type"))
        .dropna()
        .groupBy("user_id", "ts", "type")
        .agg(F.count("*").alias("trips"))
        .withColumn("day", F.to_date("ts"))
    )
    of_day = Window.partitionBy(*rider_day).orderBy("ts", "type")
    changed = F.coalesce(F.col("type") != F.lag("type").over(of_day), F.lit(True)).cast("int")
    runs = moments.withColumn("changed", changed).withColumn("run", F.sum("changed").over(of_day))

    order = F.struct("ts", "type")
    days = runs.groupBy(*rider_day).agg(F.min_by("type", order).alias("first"), F.max_by("type", order).alias("last"), F.max("run").alias("runs"))
    of_rider = Window.partitionBy("user_id").orderBy("day")
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(of_rider), F.lit(False)).cast("int")
    before = F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(of_rider.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = days.withColumn("goes_on", goes_on).select(*rider_day, (before - F.col("goes_on")).alias("before"))

    periods = (
        runs.join(numbered, rider_day)
        .groupBy("user_id", (F.col("before") + F.col("run")).cast("int").alias("period"))
        .agg(F.any_value("type").alias("subscriber_type"), F.min("ts").alias("valid_from"), F.sum("trips").alias("trips"))
    )
    later = periods.select("user_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(later, ["user_id", "period"], "left").select("user_id", "period", "subscriber_type", "valid_from", "valid_to", "trips")


def score_bounds(values: DataFrame, scores: int = SCORES) -> dict[str, list[int]]:
    """For each measure of ``(measure, value)``, the least values that score 2, 3 and so on; there are fewer if no value scores that high.

    A value scores 1, and one more for each fifth (with five scores) of all values that are smaller. The ranks are exact: equal
    values are counted first, then sorted into ranges of values that are summed side by side.
    """
    shared_root(values.sparkSession)
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("count"))
    ranges = counts.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    up_to = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    offsets = ranges.groupBy("measure", "range").agg(F.sum("count").alias("count")).select(
        "measure", "range", F.coalesce(F.sum("count").over(up_to), F.lit(0)).alias("offset"), F.sum("count").over(Window.partitionBy("measure")).alias("all")
    )
    inside = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = ranges.withColumn("smaller", F.coalesce(F.sum("count").over(inside), F.lit(0))).join(offsets, ["measure", "range"])
    reached = F.floor(scores * (F.col("smaller") + F.col("offset")) / F.col("all"))
    first = smaller.select("measure", "value", F.explode(F.sequence(F.lit(1).cast("long"), reached)).alias("step"), reached.alias("reached")).where("reached > 0")
    bounds: dict[str, list[int]] = {}
    for row in first.groupBy("measure", "step").agg(F.min("value").alias("least")).orderBy("measure", "step").collect():
        bounds.setdefault(row["measure"], []).append(row["least"])
    return bounds


def rider_segments(parsed: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for every rider: how recently, on how many days and how long they rode.

    Riders with equal values have equal scores; a better value never has a lower one.
    """
    last = parsed.select(F.max("start_date")).scalar()
    seconds = F.coalesce(F.when(F.col("dur") > 0, F.col("dur")).try_cast("bigint"), F.lit(0))
    riders = (
        parsed.where("user_id IS NOT NULL")
        .groupBy("user_id", "start_date")
        .agg(F.sum(seconds).alias("seconds"))
        .groupBy("user_id")
        .agg(F.datediff(last, F.max("start_date")).alias("recency_days"), F.count("*").alias("active_days"), F.sum("seconds").alias("ride_seconds"))
    )
    measures = {"recency": -F.col("recency_days").cast("bigint"), "frequency": F.col("active_days"), "time": F.col("ride_seconds")}
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items())))
    bounds = score_bounds(riders.select(values.alias("v")).select("v.*"))

    def score(name: str) -> Column:
        total = F.lit(1)
        for least in bounds.get(name, []):
            total = total + (measures[name] >= least).cast("int")
        return total.alias(f"{name}_score")

    return riders.select("*", *map(score, measures))
