"""Column expressions that turn the feed's text fields into typed values.

The trip feed delivers every field as text. Times look like
``2024-03-01 17:19:00 UTC`` (the `` UTC`` suffix is sometimes missing) and
durations like ``413`` or ``413.0``. Anything else -- ``unknown``, ``n/a``,
empty text, other date layouts, impossible dates -- becomes null instead of
failing the job. All expressions are built-in Spark functions, so they stay
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time layout: date and time to the second, optional " UTC" suffix.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})( UTC)?\z"
# Accepted duration layout: optionally signed decimal text.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """UTC time text -> ``timestamp``; null when the text does not match the layout
    or names an impossible date or time (month 13, hour 25...).

    Times are read as UTC wall-clock; callers run with the session time zone set
    to UTC (see :func:`ridecohort.session.use_utc`). The pattern fixes the
    layout; the cast of the first 19 characters rejects impossible values.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.substring(c, 1, 19).try_cast("timestamp"))


def parse_duration(c: Column | str) -> Column:
    """Decimal text -> ``double``; null for anything else. Negative values stay negative."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since the epoch of a timestamp column (bigint)."""
    return F.unix_seconds(_col(c))


def elapsed_days(later: Column | str, first: Column | str) -> Column:
    """Whole 24-hour periods from ``first`` to ``later``, rounded down (bigint).

    This is the retention tenure: a rider first seen Monday 18:00 who returns
    Tuesday 09:00 has 0 elapsed days, not 1. Negative gaps round toward minus
    infinity, unlike ``timestampdiff``.
    """
    gap = epoch_seconds(later) - epoch_seconds(first)
    return F.floor(gap / F.lit(SECONDS_PER_DAY))


def calendar_days(later: Column | str, first: Column | str) -> Column:
    """Difference of the UTC calendar dates of two timestamps (int)."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(first)))


def horizon_indicator(tenure: Column | str, horizon: int) -> Column:
    """1 when ``tenure`` equals ``horizon``; 0 otherwise, null included."""
    return F.when(_col(tenure) == F.lit(horizon), F.lit(1)).otherwise(F.lit(0))


def days_ago(day: Column | str, n: Column | int) -> Column:
    """The date ``n`` calendar days before ``day``."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.date_sub(_col(day), n.cast("int"))


def as_date(day) -> Column:
    """A date column from a ``date``, ``yyyy-MM-dd`` text, or a column (kept as is)."""
    if isinstance(day, Column):
        return day
    return F.lit(str(day)).cast("date")
