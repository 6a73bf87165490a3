"""Activity history encoded as one bit per day in a non-negative bigint.

A day's *age* is the number of days before the as-of date, so yesterday has age 1. The as-of date
itself is incomplete and sets no bit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column

MAX_WIDTH = 62


@dataclass(frozen=True)
class BitmapLayout:
    """Mapping from days to bit positions.

    Stores ages 1 to ``lookback``. With ``recent_high``, an age maps to bit ``width - age``, making
    yesterday the most significant bit. Otherwise it maps to bit ``age``.
    """

    width: int
    lookback: int
    recent_high: bool = True

    def __post_init__(self):
        if not 1 <= self.lookback <= self.width <= MAX_WIDTH:
            raise ValueError(f"need 1 <= lookback <= width <= {MAX_WIDTH}, got {self}")

    def _position(self, age):
        return self.width - age if self.recent_high else age

    def mask(self, first_age: int, last_age: int) -> int:
        """Return the bitmask for an inclusive age range."""
        if not 1 <= first_age <= last_age <= self.lookback:
            raise ValueError(
                f"ages {first_age} to {last_age} are not within 1 to {self.lookback}"
            )
        return sum(1 << self._position(age) for age in range(first_age, last_age + 1))

    def day_bit(self, day: ColumnOrName, as_of: ColumnOrName) -> Column:
        """Return the bitmap for a single day, or 0 if out of range. Aggregate with ``bit_or``."""
        age = F.datediff(as_of, day)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), self._position(age))
        return F.when(age.between(1, self.lookback), bit).otherwise(0)

    def encode(self, days: ColumnOrName, as_of: ColumnOrName) -> Column:
        """Encode an array of dates as a bitmap, folding it per row to avoid a calendar join."""
        empty_bitmap = F.lit(0).cast("bigint")
        return F.aggregate(
            days, empty_bitmap, lambda acc, day: acc.bitwiseOR(self.day_bit(day, as_of))
        )

    def days_active(
        self, bitmap: ColumnOrName, first_age: int, last_age: int
    ) -> Column:
        """Count the active days in an inclusive age range."""
        return F.bit_count(as_column(bitmap).bitwiseAND(self.mask(first_age, last_age)))

    def digits(self, bitmap: ColumnOrName) -> Column:
        """Format the bitmap as a zero-padded binary string, most significant bit first."""
        return F.lpad(
            F.bin(bitmap), self.width if self.recent_high else self.width + 1, "0"
        )


def longest_streak(bitmap: ColumnOrName) -> Column:
    """Return the length of the longest run of consecutive active days."""
    return F.length(F.array_max(F.split(F.bin(bitmap), "0")))
