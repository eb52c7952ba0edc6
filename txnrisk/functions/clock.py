"""Column expressions for times in seconds since the payment epoch (Monday 2024-01-01 00:00 UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000

_CLOCK_EPOCH_UNIX = 1_704_067_200
_WEEKEND_START = 5 * DAY


def period_no(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the hour, day or week containing a time; negative before the epoch."""
    return F.floor(seconds / period_seconds)


def weekday_no(seconds: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return period_no(F.pmod(seconds, F.lit(WEEK)), DAY).cast("int")


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return period_no(F.pmod(seconds, F.lit(DAY)), HOUR).cast("int")


def to_clock_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the payment epoch, in any session time zone."""
    return F.unix_micros(timestamp) - _CLOCK_EPOCH_UNIX * MICROS


def is_weekend(seconds: Column) -> Column:
    """Return 1.0 for Saturday and Sunday, and 0.0 for other days or a null time."""
    return F.when(F.pmod(seconds, F.lit(WEEK)) >= _WEEKEND_START, 1.0).otherwise(0.0)


def is_weekend_approx(seconds: Column) -> Column:
    """Return the legacy weekend flag, which is always 0.0.

    It takes the time modulo a day instead of a week, so the condition never matches. It is kept
    to preserve feature vector semantics and length; use :func:`is_weekend` for the correct flag.
    """
    return F.when(seconds % DAY > _WEEKEND_START, 1.0).otherwise(0.0)
