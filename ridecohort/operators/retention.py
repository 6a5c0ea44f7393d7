"""N-day retention flags.

The rule: a daily route row of day ``D-N`` gets ``retention_dayN = 1`` when its
(non-null) rider has a trip filed under ``D`` that starts ``N`` whole 24-hour
periods (rounded down) after the rider's first time as known on ``D``. Rows of
riders who did not come back -- and long-time riders, whose tenure is far past
``N`` -- keep every row with flag 0. With ``basis="calendar"`` the tenure is the
difference of UTC calendar dates instead.

Scale notes
-----------
* Trips are only joined to first-seen times for the (rider, day) pairs that can
  possibly qualify: a per-(rider, day) min/max of the start time, compared with
  the first time, prunes everyone else -- including a shared account that holds
  a large share of all trips but was first seen long ago. The join input is then
  new riders' trips only, and adaptive execution broadcasts it when small.
* The returners table is distinct per (rider, day, horizon), so joining it to
  the route rows cannot fan out; flags are a projection, not a re-grouping.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecohort.functions import SECONDS_PER_DAY, as_date, calendar_days, elapsed_days, parse_timestamp
from ridecohort.operators.users import trips_since
from ridecohort.operators.usage import daily_route_average
from ridecohort.sources.schemas import HORIZONS, KEYS, check_horizon


def tenure(later: Column | str, first: Column | str, basis: str = "elapsed") -> Column:
    """Days from ``first`` to ``later``: elapsed 24-hour periods or calendar days."""
    if basis == "elapsed":
        return elapsed_days(later, first)
    if basis == "calendar":
        return calendar_days(later, first).cast("bigint")
    raise ValueError(f"basis must be 'elapsed' or 'calendar', got {basis!r}")


def fn_tenure_days(trips_with_first: DataFrame, basis: str = "elapsed") -> DataFrame:
    """Add ``user_days_of_join`` from ``start_timestamp`` and ``first_timestamp``."""
    return trips_with_first.withColumn(
        "user_days_of_join", tenure("start_timestamp", "first_timestamp", basis)
    )


def join_trips_first_seen(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Attach each trip's rider's ``first_timestamp`` (left join; the trip's id is kept)."""
    return trips.join(users.select("user_id", "first_timestamp"), "user_id", "left")


def filter_tenure(df: DataFrame, horizon: int, horizons=HORIZONS) -> DataFrame:
    """Rows whose ``user_days_of_join`` equals ``horizon``; other horizons are rejected."""
    check_horizon(horizon, horizons)
    return df.where(F.col("user_days_of_join") == F.lit(horizon))


def distinct_returners(df: DataFrame) -> DataFrame:
    """One row per (rider, tenure), so a later join to route rows cannot fan out."""
    return df.select("user_id", "user_days_of_join").distinct()


def join_agg_returners(agg: DataFrame, returners: DataFrame) -> DataFrame:
    """Route rows with the tenure of their rider where it qualified (left join)."""
    return agg.join(returners, "user_id", "left")


def agg_retention_flags(joined: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Re-group joined route rows into one row per route and mean with 0/1 flags.

    Use this on stored input whose route rows are not known to be unique; on
    fresh aggregates :func:`day_retention` flags by projection and saves a shuffle.
    """
    return joined.groupBy(*KEYS, "avg_duration_sec").agg(
        *[
            F.max(F.when(F.col("user_days_of_join") == n, 1).otherwise(0)).alias(f"retention_day{n}")
            for n in horizons
        ]
    )


def _flag_columns(horizon_col: Column | int, hit: Column, horizons=HORIZONS) -> list[Column]:
    h = F.lit(horizon_col) if isinstance(horizon_col, int) else horizon_col
    return [
        F.when(h == F.lit(n), F.coalesce(hit, F.lit(0))).otherwise(F.lit(0)).cast("int").alias(
            f"retention_day{n}"
        )
        for n in horizons
    ]


def day_retention(
    trips_day: DataFrame,
    users: DataFrame,
    agg_lookback: DataFrame,
    horizon: int,
    basis: str = "elapsed",
    horizons=HORIZONS,
) -> DataFrame:
    """The daily N-day job for processing day ``D``.

    ``trips_day``: typed trips filed under ``D``; ``users``: ``users[D]``;
    ``agg_lookback``: the route rows of ``D-N``. Returns one row per route row with
    the three flags; only ``retention_day{horizon}`` can be 1.
    """
    check_horizon(horizon, horizons)
    return flag_day_routes(agg_lookback, day_returners(trips_day, users, (horizon,), basis), horizon, horizons)


def day_returners(trips_day: DataFrame, users: DataFrame, horizons=HORIZONS, basis: str = "elapsed") -> DataFrame:
    """Distinct ``user_id, start_date, horizon`` of the riders who came back on processing day ``D``.

    ``trips_day`` and ``users`` as in :func:`day_retention`.
    """
    # Per-rider minima and maxima of the day's start times are compared with the
    # first times before any trip-level join, so riders who cannot qualify --
    # among them a shared account with a large share of the day's trips -- never
    # reach the join of trips to first times.
    trips = trips_day.where(F.col("user_id").isNotNull()).select("user_id", "start_date", "start_timestamp")
    daily = trips.groupBy("user_id", "start_date").agg(
        F.min("start_timestamp").alias("day_min_ts"), F.max("start_timestamp").alias("day_max_ts")
    )
    by_day = daily.join(users.select("user_id", "first_timestamp").where(F.col("user_id").isNotNull()), "user_id")
    return returners_by_day(trips, by_day, horizons, basis, parse=False)


def flag_day_routes(agg_lookback: DataFrame, returners: DataFrame, horizon: int, horizons=HORIZONS) -> DataFrame:
    """The route rows of ``D - horizon`` with their flags, from the :func:`day_returners` of ``D``."""
    hits = returners.where(F.col("horizon") == horizon).select("user_id").distinct().withColumn("_hit", F.lit(1))
    joined = agg_lookback.select(*KEYS, "avg_duration_sec").join(hits, "user_id", "left")
    return joined.select(*KEYS, "avg_duration_sec", *_flag_columns(horizon, F.col("_hit"), horizons))


def returners_by_day(
    parsed: DataFrame,
    first_by_day: DataFrame,
    horizons=HORIZONS,
    basis: str = "elapsed",
    parse: bool = True,
) -> DataFrame:
    """Distinct ``user_id, start_date, horizon``: riders with a trip filed under
    ``start_date`` whose tenure from their first time as known that day equals
    ``horizon``.

    ``parsed``: trips with ``user_id, start_date, start_timestamp`` (text, parsed
    here; already a timestamp with ``parse=False``); ``first_by_day``: one row per
    (rider, day) with ``first_timestamp, day_min_ts, day_max_ts``, as made by
    :func:`ridecohort.operators.users.first_seen_by_day`.
    """
    lo_days, hi_days = min(horizons), max(horizons)
    gap_hi = F.unix_seconds("day_min_ts") - F.unix_seconds("first_timestamp")
    gap_lo = F.unix_seconds("day_max_ts") - F.unix_seconds("first_timestamp")
    # (rider, day) pairs whose trips can reach a horizon under either basis.
    candidates = first_by_day.where(
        F.col("user_id").isNotNull()
        & (gap_lo > (lo_days - 1) * SECONDS_PER_DAY)
        & (gap_hi < (hi_days + 1) * SECONDS_PER_DAY)
    ).select("user_id", "start_date", "first_timestamp")
    # Start times are parsed after the join, only for the candidates' trips.
    trips = parsed.where(F.col("user_id").isNotNull()).select("user_id", "start_date", "start_timestamp")
    start = parse_timestamp("start_timestamp") if parse else F.col("start_timestamp")
    t = tenure(start, "first_timestamp", basis)
    return (
        trips.join(candidates, ["user_id", "start_date"])
        .select("user_id", "start_date", t.alias("horizon"))
        .where(F.col("horizon").isin(*horizons))
        .withColumn("horizon", F.col("horizon").cast("int"))
        .distinct()
    )


def route_aggregates(
    parsed: DataFrame, stored: DataFrame, first_day: dt.date, from_day: dt.date, last_day=None
) -> DataFrame:
    """``agg[d]`` for every day from ``from_day``: stored route rows before
    ``first_day``, route averages of the trips filed from ``first_day`` on."""
    old = stored.where(
        (F.col("start_date") < as_date(first_day)) & (F.col("start_date") >= as_date(from_day))
    ).select("start_date", *KEYS, "avg_duration_sec")
    new = daily_route_average(trips_since(parsed, first_day, last_day))
    return old.unionByName(new)


def retention_backfill(
    aggs: DataFrame,
    returners: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    horizons=HORIZONS,
) -> DataFrame:
    """What the daily N-day jobs write for every processing day ``first_day..last_day``.

    One row per route row of ``D-N`` and horizon ``N`` with ``D`` in range, tagged
    ``start_date = D-N`` and ``horizon = N``.
    """
    tagged = (
        aggs.withColumn("horizon", F.explode(F.array(*[F.lit(n) for n in horizons])))
        .withColumn("_due", F.date_add("start_date", F.col("horizon")))
        .where(F.col("_due").between(as_date(first_day), as_date(last_day)))
    )
    hits = returners.select(
        "user_id", F.col("start_date").alias("_due"), "horizon", F.lit(1).alias("_hit")
    )
    joined = tagged.join(hits, ["user_id", "_due", "horizon"], "left")
    return joined.select(
        "start_date",
        "horizon",
        *KEYS,
        "avg_duration_sec",
        *_flag_columns(F.col("horizon"), F.col("_hit"), horizons),
    )


def retention_all_horizons(
    aggs: DataFrame, returners: DataFrame, last_day: dt.date, horizons=HORIZONS
) -> DataFrame:
    """One row per route row with all horizon flags at once.

    ``retention_dayN`` is what the N-day job for ``start_date + N`` gives the row,
    or null when that day is after ``last_day``.
    """
    back = returners.select(
        "user_id", F.date_sub("start_date", F.col("horizon")).alias("start_date"), "horizon"
    )
    hits = back.groupBy("user_id", "start_date").agg(
        *[F.max(F.when(F.col("horizon") == n, 1)).alias(f"_hit{n}") for n in horizons]
    )
    joined = aggs.join(hits, ["user_id", "start_date"], "left")
    flags = [
        F.when(F.date_add("start_date", n) > as_date(last_day), F.lit(None))
        .otherwise(F.coalesce(F.col(f"_hit{n}"), F.lit(0)))
        .cast("int")
        .alias(f"retention_day{n}")
        for n in horizons
    ]
    return joined.select("start_date", *KEYS, "avg_duration_sec", *flags)


def horizon_flag(horizons=HORIZONS) -> Column:
    """The flag column that belongs to each row's ``horizon``."""
    return reduce(
        lambda acc, n: acc.when(F.col("horizon") == n, F.col(f"retention_day{n}")),
        horizons[1:],
        F.when(F.col("horizon") == horizons[0], F.col(f"retention_day{horizons[0]}")),
    )


def retention_summary(backfill: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per day and horizon: route rows, flagged rows, riders and flagged riders.

    Not a retention rate: long-time riders are never flagged.
    """
    flag = horizon_flag(horizons)
    return backfill.groupBy("start_date", "horizon").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(flag == 1).alias("flagged_rows"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct(F.when(flag == 1, F.col("user_id"))).alias("flagged_users"),
    )


__all__ = [
    "agg_retention_flags",
    "day_retention",
    "day_returners",
    "distinct_returners",
    "filter_tenure",
    "flag_day_routes",
    "fn_tenure_days",
    "join_agg_returners",
    "join_trips_first_seen",
    "retention_all_horizons",
    "retention_backfill",
    "retention_summary",
    "returners_by_day",
    "route_aggregates",
    "tenure",
]
