"""Station analytics: daily usage, origin-destination flows, popular routes,
name spellings, unknown ids, and a stationary rank of the trip network.

Station ids are compared as exact text. Both trip ends are handled by stacking
(start, end) into one column with a role tag and aggregating once, instead of
aggregating each end and joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _ends(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per trip end: ``start_date, station_id, is_start, is_end`` (+ extra)."""
    starts = parsed.select(
        "start_date",
        F.col("start_station_id").alias("station_id"),
        F.lit(1).alias("is_start"),
        F.lit(0).alias("is_end"),
        *[F.col(f"start_{e}").alias(e) for e in extra],
    )
    ends = parsed.select(
        "start_date",
        F.col("end_station_id").alias("station_id"),
        F.lit(0).alias("is_start"),
        F.lit(1).alias("is_end"),
        *[F.col(f"end_{e}").alias(e) for e in extra],
    )
    return starts.unionByName(ends).where(F.col("station_id").isNotNull())


def station_daily_usage(parsed: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow (arrivals - departures) per day and station."""
    return (
        _ends(parsed)
        .groupBy("start_date", "station_id")
        .agg(F.sum("is_start").cast("bigint").alias("departures"), F.sum("is_end").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )


def od_matrix(parsed: DataFrame) -> DataFrame:
    """Trips, distinct riders and mean duration per (start, end) station pair."""
    return (
        parsed.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.countDistinct("user_id").alias("riders"),
            F.avg("dur").alias("avg_duration_sec"),
        )
    )


def route_popularity_topk(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used routes of each day (ties by start, then end id, ascending)."""
    counts = (
        parsed.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_date", "start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("start_date").orderBy(
        F.col("trips").desc(), "start_station_id", "end_station_id"
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("start_date", "rank", "start_station_id", "end_station_id", "trips")
    )


def station_name_variants(parsed: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct (station id, name) spellings used by trips, with trip counts and
    whether the station list holds exactly that pair."""
    pairs = (
        _ends(parsed, "station_name")
        .where(F.col("station_name").isNotNull())
        .groupBy("station_id", F.col("station_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    known = stations.select("station_id", "name").distinct().withColumn("listed", F.lit(True))
    return pairs.join(known, ["station_id", "name"], "left").select(
        "station_id", "name", "trips", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def unknown_station_trips(parsed: DataFrame, stations: DataFrame) -> DataFrame:
    """Per day and station id missing from the station list: rows using it as start and as end."""
    known = stations.select("station_id").distinct()
    return (
        _ends(parsed)
        .join(known, "station_id", "left_anti")
        .groupBy("start_date", "station_id")
        .agg(F.sum("is_start").cast("bigint").alias("as_start"), F.sum("is_end").cast("bigint").alias("as_end"))
    )


def station_rank(
    spark: SparkSession,
    parsed: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 300,
    check_every: int = 10,
) -> DataFrame:
    """Stationary rank of a random rider following trip flows (PageRank).

    ``rank(b) = (1-d)/n + d * (sum_a rank(a) w(a,b)/out(a) + dangling/n)``, with
    trip counts as edge weights and riders at stations without departures
    jumping uniformly.

    Power iteration without a driver round-trip per step: the transition table
    carries a zero-weight self row per station, so every station gets an output
    row from the join-and-aggregate step, and the rank mass on stations without
    departures travels with the ranks as a column (a window sum over the station
    rows, one row per station). Steps stay lazy; every ``check_every`` steps the
    ranks are checkpointed to the shared folder, cutting the lineage, and the L1
    change is compared with ``tol``. Ranks that have not settled after ``max_iter`` steps are an error.
    """
    edges = (
        parsed.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    ends = parsed.select(F.col("start_station_id").alias("station_id")).unionByName(
        parsed.select(F.col("end_station_id").alias("station_id"))
    )
    nodes = (
        ends.where(F.col("station_id").isNotNull())
        .distinct()
        .join(out_w.select(F.col("src").alias("station_id"), F.lit(False).alias("has_out")), "station_id", "left")
        .select("station_id", F.col("has_out").isNull().alias("dangling"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if not n:
        return nodes.select("station_id", F.lit(0.0).alias("rank"))
    moves = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    selves = nodes.select(F.col("station_id").alias("src"), F.col("station_id").alias("dst"), F.lit(0.0).alias("p"))
    flags = nodes.select(F.col("station_id").alias("dst"), F.col("dangling").alias("dst_dangling"))
    probs = moves.unionByName(selves).join(flags, "dst").checkpoint(eager=True)
    base = (1.0 - damping) / n
    # One row per station: the window sum is over the (bounded) station list.
    everyone = Window.partitionBy()

    def with_mass(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "mass", F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).over(everyone)
        )

    ranks = with_mass(nodes.withColumn("rank", F.lit(1.0 / n))).checkpoint(eager=True)
    for i in range(1, max_iter + 1):
        step = (
            probs.join(ranks.select(F.col("station_id").alias("src"), "rank", "mass"), "src")
            .groupBy(F.col("dst").alias("station_id"))
            .agg(
                F.sum(F.col("p") * F.col("rank")).alias("inflow"),
                F.max("mass").alias("prev_mass"),
                F.max("dst_dangling").alias("dangling"),
            )
        )
        new = with_mass(
            step.select(
                "station_id",
                "dangling",
                (F.lit(base) + damping * (F.col("inflow") + F.col("prev_mass") / n)).alias("rank"),
            )
        )
        if i % check_every == 0 or i == max_iter:
            new = new.checkpoint(eager=True)
            delta = (
                new.join(ranks.select("station_id", F.col("rank").alias("old")), "station_id")
                .select(F.sum(F.abs(F.col("rank") - F.col("old"))))
                .first()[0]
            )
            ranks = new
            if delta < tol:
                return ranks.select("station_id", "rank")
        else:
            ranks = new
    raise RuntimeError(f"station ranks still changed by {delta} after {max_iter} steps")
