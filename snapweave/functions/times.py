"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone to a datetime."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date. Unlike ``date_trunc``, the cast allows predicate pushdown."""
    return as_column(timestamp).cast("date")


def micros_of_day(timestamp: ColumnOrName) -> Column:
    """Return microseconds since midnight."""
    elapsed = as_column(timestamp) - day_of(timestamp).cast("timestamp_ntz")
    # Casting an interval truncates to whole seconds, so scale it first to preserve microseconds.
    return (elapsed * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return F.unix_date(day_of(timestamp)).cast(
        "bigint"
    ) * MICROS_PER_DAY + micros_of_day(timestamp)


def weekday_from_sunday(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1
