"""Scalar column expressions: parsing of feed text, tenure and date arithmetic."""

from ridecohort.functions.parsing import (
    SECONDS_PER_DAY,
    as_date,
    calendar_days,
    days_ago,
    elapsed_days,
    epoch_seconds,
    horizon_indicator,
    parse_duration,
    parse_timestamp,
)

__all__ = [
    "SECONDS_PER_DAY",
    "as_date",
    "calendar_days",
    "days_ago",
    "elapsed_days",
    "epoch_seconds",
    "horizon_indicator",
    "parse_duration",
    "parse_timestamp",
]
