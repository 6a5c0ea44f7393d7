"""Rider activity: daily and rolling actives, profiles, churn, comebacks, streaks, flow.

A rider is active on a partition day when a trip with their (non-null) id is
filed under it. Most measures start from :func:`active_days`, one row per
(rider, day): every rider costs at most one row per day there, so a shared
account with a large share of all trips is no hotter than anyone else, and
windows partitioned by rider stay bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecohort.functions import as_date


def active_days(parsed: DataFrame) -> DataFrame:
    """Distinct ``user_id, start_date`` of trips with a rider id."""
    return parsed.where(F.col("user_id").isNotNull()).select("user_id", "start_date").distinct()


def partition_bounds(parsed: DataFrame) -> DataFrame:
    """One row: ``first_day``, ``last_day`` of the partition days."""
    return parsed.agg(F.min("start_date").alias("first_day"), F.max("start_date").alias("last_day"))


def calendar(parsed: DataFrame, start_offset: int = 0, end_offset: int = 0, name: str = "day") -> DataFrame:
    """Every calendar day from the first partition day (+ ``start_offset``) to the
    last (+ ``end_offset``): one row per day, generated from one aggregated row."""
    b = partition_bounds(parsed).select(
        F.date_add("first_day", start_offset).alias("start"), F.date_add("last_day", end_offset).alias("end")
    )
    # a sequence would count backwards from a start after its end
    return b.where("start <= end").select(F.explode(F.sequence("start", "end")).alias(name))


def per_rider_day(parsed: DataFrame) -> DataFrame:
    """Trips, duration sum and parsed-duration count per (day, rider), null rider included.

    Pre-aggregating here, before any join to rider attributes, means joins see one
    row per (rider, day) instead of one per trip.
    """
    return parsed.groupBy("start_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dur").alias("s"), F.count("dur").alias("c")
    )


def daily_active_users(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Per day: trips (all rows), distinct active riders, and riders new that day.

    ``users``: ``user_id, first_timestamp`` (overall first time).
    """
    firsts = users.select("user_id", F.to_date("first_timestamp").alias("cohort_date"))
    j = per_rider_day(parsed).join(firsts, "user_id", "left")
    return j.groupBy("start_date").agg(
        F.sum("n").alias("trips"),
        F.count("user_id").alias("active_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("cohort_date") == F.col("start_date"))).alias(
            "new_users"
        ),
    )


def active_users_rolling(parsed: DataFrame, windows=(7, 28)) -> DataFrame:
    """Daily, 7-day and 28-day distinct active riders per partition day, and dau / mau.

    Each active day of a rider covers the following ``W`` days up to the rider's
    next active day, so covered spans never overlap; +1/-1 deltas at span ends,
    summed and accumulated over days, give the distinct count of every window
    without expanding riders over days.
    """
    act = active_days(parsed)
    w = Window.partitionBy("user_id").orderBy("start_date")
    nxt = F.lead("start_date").over(w)
    spans = act.select(
        "start_date",
        *[
            F.date_add(
                F.least(
                    F.date_add("start_date", n - 1),
                    F.coalesce(F.date_sub(nxt, 1), F.date_add("start_date", n - 1)),
                ),
                1,
            ).alias(f"end{n}")
            for n in windows
        ],
    )
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    deltas = spans.select(F.col("start_date").alias("day"), one.alias("dau"), *[one.alias(f"w{n}") for n in windows])
    for n in windows:
        deltas = deltas.unionByName(
            spans.select(
                F.col(f"end{n}").alias("day"),
                zero.alias("dau"),
                *[(-one if m == n else zero).alias(f"w{m}") for m in windows],
            )
        )
    # a partition day whose trips all lack a rider changes nothing but has a row of its own
    days = parsed.select(F.col("start_date").alias("day")).distinct()
    deltas = deltas.unionByName(days.select("day", zero.alias("dau"), *[zero.alias(f"w{n}") for n in windows]))
    per_day = deltas.groupBy("day").agg(
        F.sum("dau").alias("dau"), *[F.sum(f"w{n}").alias(f"w{n}") for n in windows]
    )
    # One row per calendar day with a change: a single ordered window is small.
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = per_day.select(
        "day", "dau", *[F.sum(f"w{n}").over(run).alias(f"w{n}") for n in windows]
    )
    out = days.join(covered, "day", "left").select(
        F.col("day").alias("start_date"),
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        *[F.coalesce(f"w{n}", F.lit(0)).cast("bigint").alias(f"w{n}") for n in windows],
    )
    named = out.withColumnRenamed(f"w{windows[0]}", "wau").withColumnRenamed(f"w{windows[1]}", "mau")
    return named.withColumn("stickiness", F.try_divide(F.col("dau").cast("double"), F.col("mau")))


def user_activity_summary(parsed: DataFrame) -> DataFrame:
    """One profile row per rider: first and last trip, trips, active days, total
    riding time and the distinct subscriber type texts used."""
    return (
        parsed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_trip"),
            F.max("ts").alias("last_trip"),
            F.count(F.lit(1)).alias("trips"),
            F.countDistinct("start_date").alias("active_days"),
            F.sum("dur").alias("total_duration_sec"),
            F.array_sort(F.collect_set("subscriber_type")).alias("subscriber_types"),
        )
    )


def churned_users(parsed: DataFrame, quiet_days: int = 14) -> DataFrame:
    """Riders whose last active day is at least ``quiet_days`` before the last partition day."""
    last = parsed.select(F.max("start_date")).scalar()
    per_user = active_days(parsed).groupBy("user_id").agg(F.max("start_date").alias("last_active_day"))
    return per_user.where(F.col("last_active_day") <= F.date_sub(last, quiet_days)).select(
        "user_id", "last_active_day", F.datediff(last, "last_active_day").alias("days_inactive")
    )


def reactivated_users(parsed: DataFrame, gap_days: int = 14) -> DataFrame:
    """One row per comeback: an active day whose previous active day is ``gap_days`` or more before."""
    w = Window.partitionBy("user_id").orderBy("start_date")
    act = active_days(parsed).withColumn("previous_active_day", F.lag("start_date").over(w))
    return act.where(F.datediff("start_date", "previous_active_day") >= gap_days).select(
        "user_id",
        "start_date",
        "previous_active_day",
        F.datediff("start_date", "previous_active_day").alias("gap_days"),
    )


def active_day_streaks(parsed: DataFrame) -> DataFrame:
    """Longest run of consecutive active days per rider (earliest run on ties)."""
    w = Window.partitionBy("user_id").orderBy("start_date")
    act = active_days(parsed).withColumn(
        "run", F.date_sub("start_date", F.row_number().over(w).cast("int"))
    )
    runs = act.groupBy("user_id", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("start_date").alias("first")
    )
    best = runs.groupBy("user_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("first"))).alias("best"),
        F.sum("length").cast("int").alias("active_days"),
    )
    return best.select(
        "user_id",
        (-F.col("best.neg")).cast("int").alias("longest_streak"),
        F.col("best.first").alias("streak_start"),
        "active_days",
    )


def new_vs_returning_daily(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Per day and segment (new, returning, unknown): trips, riders and mean duration."""
    firsts = users.select("user_id", F.to_date("first_timestamp").alias("cohort_date"))
    j = per_rider_day(parsed).join(firsts, "user_id", "left")
    segment = (
        F.when(F.col("user_id").isNull() | F.col("cohort_date").isNull(), F.lit("unknown"))
        .when(F.col("cohort_date") >= F.col("start_date"), F.lit("new"))
        .otherwise(F.lit("returning"))
    )
    return j.groupBy("start_date", segment.alias("segment")).agg(
        F.sum("n").alias("trips"),
        F.count("user_id").alias("users"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("avg_duration_sec"),
    )


def earliest_after(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per rider, the earliest event time strictly after the rider's threshold.

    ``events``: ``user_id, start_date, ts``; ``thresholds``: ``user_id, t0``.
    Per-(rider, day) minima and maxima settle every day that lies wholly after
    ``t0``; only the few (rider, day) pairs that straddle ``t0`` are joined back
    to their raw events. Returns ``user_id, next_ts`` for riders that have one.
    """
    ev = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    daily = ev.groupBy("user_id", "start_date").agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    j = daily.join(thresholds, "user_id").where(F.col("hi") > F.col("t0"))
    whole = j.where(F.col("lo") > F.col("t0")).select("user_id", F.col("lo").alias("next_ts"))
    straddle = j.where(F.col("lo") <= F.col("t0")).select("user_id", "start_date", "t0")
    partial = (
        ev.join(straddle, ["user_id", "start_date"])
        .where(F.col("ts") > F.col("t0"))
        .select("user_id", F.col("ts").alias("next_ts"))
    )
    return whole.unionByName(partial).groupBy("user_id").agg(F.min("next_ts").alias("next_ts"))


def customer_to_subscriber_conversion(parsed: DataFrame) -> DataFrame:
    """Riders who rode as exactly 'Customer' and later as exactly 'Subscriber'."""
    trips = parsed.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    first_customer = (
        trips.where(F.col("subscriber_type") == "Customer")
        .groupBy("user_id")
        .agg(F.min("ts").alias("t0"))
    )
    subs = trips.where(F.col("subscriber_type") == "Subscriber").select("user_id", "start_date", "ts")
    nxt = earliest_after(subs, first_customer)
    return first_customer.join(nxt, "user_id").select(
        "user_id",
        F.col("t0").alias("first_customer_trip"),
        F.col("next_ts").alias("first_subscriber_trip"),
        ((F.unix_seconds("next_ts") - F.unix_seconds("t0")) / F.lit(86400.0)).alias("days_to_convert"),
    )


def days_to_second_trip(parsed: DataFrame, users: DataFrame, since) -> DataFrame:
    """For riders first seen on or after ``since``: their next trip start strictly
    after the first time, and the gap in hours (null when there is none)."""
    new = users.where(
        F.col("user_id").isNotNull() & (F.col("first_timestamp") >= F.to_timestamp(as_date(since)))
    ).select("user_id", "first_timestamp")
    nxt = earliest_after(
        parsed.select("user_id", "start_date", "ts"),
        new.select("user_id", F.col("first_timestamp").alias("t0")),
    )
    return new.join(nxt, "user_id", "left").select(
        "user_id",
        "first_timestamp",
        F.col("next_ts").alias("second_timestamp"),
        ((F.unix_seconds("next_ts") - F.unix_seconds("first_timestamp")) / F.lit(3600.0)).alias(
            "hours_to_second"
        ),
    )


def user_flow(parsed: DataFrame) -> DataFrame:
    """For each base day from the first to the day before the last partition day:
    riders retained into, lost from and gained on the next day."""
    act = active_days(parsed)
    a = act.select("user_id", F.col("start_date").alias("a_day"))
    b = act.select("user_id", F.date_sub("start_date", 1).alias("a_day"), F.lit(True).alias("next"))
    a = a.withColumn("base", F.lit(True))
    j = a.join(b, ["user_id", "a_day"], "full")
    counts = j.groupBy(F.col("a_day").alias("base_date")).agg(
        F.count_if(F.col("base") & F.col("next")).alias("retained_users"),
        F.count_if(F.col("base") & F.col("next").isNull()).alias("lost_users"),
        F.count_if(F.col("base").isNull() & F.col("next")).alias("gained_users"),
    )
    days = calendar(parsed, 0, -1, "base_date")
    return days.join(counts, "base_date", "left").select(
        "base_date",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("retained_users", "lost_users", "gained_users")
        ],
    )


def retention_rate_active(parsed: DataFrame, horizons=(1, 3, 7)) -> DataFrame:
    """Share of each day's active riders active again exactly N calendar days later."""
    act = active_days(parsed)
    last = parsed.select(F.max("start_date")).scalar()
    base = act.withColumn("horizon", F.explode(F.array(*[F.lit(n) for n in horizons]))).withColumn(
        "_due", F.date_add("start_date", F.col("horizon"))
    )
    base = base.where(F.col("_due") <= last)
    back = act.select("user_id", F.col("start_date").alias("_due"), F.lit(1).alias("_back"))
    j = base.join(back, ["user_id", "_due"], "left")
    return j.groupBy("start_date", "horizon").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count("_back").alias("retained_users"),
    ).withColumn("retention_rate", F.col("retained_users") / F.col("active_users"))

