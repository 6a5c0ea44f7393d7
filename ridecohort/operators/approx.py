"""Approximate aggregates for long histories: distinct riders and duration quantiles.

HyperLogLog sketches and the Greenwald-Khanna summary (``percentile_approx``) both
merge partial states, so they aggregate map-side with bounded state per group,
however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's registers (a standard error of 0.5%, 32 KB of state
# for large groups), and the rank accuracy of the quantile summary (rank error <= n/10000).
DISTINCT_REGISTERS = 15
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, keys: list[str], column: str, name: str, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """Estimated distinct non-null ``column`` per ``keys``, in one pass.

    A sketch lists the hashes it has met until they take more room than its registers, so small groups are counted
    all but exactly.
    """
    found = F.hll_sketch_estimate(F.hll_sketch_agg(column, registers))
    return df.groupBy(*keys).agg(F.coalesce(found, F.lit(0)).cast("double").alias(name))


def approx_daily_active_users(parsed: DataFrame, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """Estimated distinct non-null riders per partition day."""
    return approx_distinct(parsed, ["start_date"], "user_id", "approx_active_users", registers)


def approx_station_unique_users(parsed: DataFrame, registers: int = DISTINCT_REGISTERS) -> DataFrame:
    """Estimated distinct riders per start station over the whole history."""
    starts = parsed.where(F.col("start_station_id").isNotNull())
    return approx_distinct(starts, ["start_station_id"], "user_id", "approx_riders", registers)


def approx_duration_quantiles(
    parsed: DataFrame, quantiles=(0.5, 0.9, 0.95), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 95th percentile of parsed durations per day."""
    q = F.percentile_approx("dur", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        parsed.where(F.col("dur").isNotNull())
        .groupBy("start_date")
        .agg(q.alias("_q"))
        .select("start_date", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )
