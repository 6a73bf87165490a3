"""Ratios and sums with well-defined zero and null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column

# Fits any bigint, with enough headroom to multiply it without Spark reducing the decimal scale.
_EXACT_DECIMAL_TYPE = "decimal(28,9)"


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and truncate toward zero, returning null if the divisor is zero."""
    divisor = as_column(divisor)
    return F.call_function("div", as_column(dividend), F.when(divisor != 0, divisor))


def rounded_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and round half away from zero to two decimals; null if the divisor is zero.

    Uses exact arithmetic because floating-point division could round a tie the wrong way.
    """
    numerator = as_column(dividend).cast(_EXACT_DECIMAL_TYPE)
    denominator = as_column(divisor).cast(_EXACT_DECIMAL_TYPE)
    half_hundredths = integer_divide(numerator * 200, denominator)
    return (
        integer_divide(
            half_hundredths + F.signum(half_hundredths).cast("bigint"), F.lit(2)
        )
        / 100
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``percent`` rounded to two decimals, using exact arithmetic."""
    return rounded_divide(as_column(part) * 100, total)


def ratio_zero_as_one(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, treating a zero divisor as 1, so growth from a zero baseline equals the dividend."""
    divisor = as_column(divisor)
    return as_column(dividend) / F.when(divisor == 0, 1).otherwise(divisor)


def count_pairs(count: Column) -> Column:
    """Return the number of unordered pairs: ``count`` choose 2."""
    return integer_divide(count * (count - 1), F.lit(2))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over a group's rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0))
