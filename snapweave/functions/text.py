"""Strict string parsing and formatting. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column

# Anchor the patterns with \z because $ would also accept a trailing newline.
_INTEGER = r"^-?[0-9]+\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
_DURATION = r"^[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)?\z"
_DURATION_PART = "decimal(34,9)"


def parse_id(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint, ignoring surrounding spaces."""
    text = F.trim(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS[.ffffff]`` timestamp. A ``T`` separator is also allowed."""
    text = F.trim(text)
    return F.when(
        text.rlike(_TIMESTAMP) & ~text.startswith("0000"),
        text.try_cast("timestamp_ntz"),
    )


def duration_seconds(text: ColumnOrName) -> Column:
    """Parse ``minutes`` or ``minutes:seconds`` into seconds. Either part may be fractional.

    The result is exact to nine decimal places. A part that overflows the decimal type fails the job.
    """
    text = as_column(text)
    minutes, seconds = (
        F.substring_index(text, ":", index).cast(_DURATION_PART) for index in (1, -1)
    )
    seconds_or_zero = F.when(text.contains(":"), seconds).otherwise(0)
    return F.when(text.rlike(_DURATION), minutes * 60 + seconds_or_zero)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff``.

    Avoids ``date_format``, which applies the session time zone and shifts times in a DST gap.
    """
    text = as_column(timestamp).cast("string")
    date_time, fraction = (
        F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2)
    )
    return F.concat(date_time, F.lit("."), F.rpad(fraction, 6, "0"))


def join_with_commas(items: ColumnOrName) -> Column:
    """Join an array of numbers or dates into a comma-separated string, preserving order."""
    return F.array_join(as_column(items).cast("array<string>"), ",")
