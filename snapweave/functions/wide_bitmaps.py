"""Activity history of any length, encoded as one bit per day in an array of 64-bit words.

As in ``bitmaps``, a day's *age* is the number of days before the as-of date. Yesterday is the most
significant bit of the first word, followed by older days. Advancing by one day is a right shift in
which each word's least significant bit carries into the next word.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column

_BITS = 64


def _bits_to_bigint(bits: int) -> Column:
    """Reinterpret an unsigned 64-bit value as a signed bigint literal."""
    return F.lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("bigint")


@dataclass(frozen=True)
class WideBitmap:
    """A multi-word bitmap layout that stores ages 1 to ``width``."""

    width: int

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("width must be positive")

    @property
    def words(self) -> int:
        return -(-self.width // _BITS)

    def masks(self, first_age: int, last_age: int) -> list[int]:
        """Return one bitmask per word for an inclusive age range."""
        if not 1 <= first_age <= last_age <= self.width:
            raise ValueError(
                f"ages {first_age} to {last_age} are not within 1 to {self.width}"
            )
        bits = (2 ** (last_age - first_age + 1) - 1) << (self.words * _BITS - last_age)
        return [
            (bits >> _BITS * word_index) % 2**_BITS
            for word_index in reversed(range(self.words))
        ]

    def encode(self, day: ColumnOrName, as_of: ColumnOrName) -> Column:
        """Aggregate a group's dates into a bitmap, ignoring duplicate and out-of-range dates."""
        bit_offset = F.datediff(as_of, day) - 1
        bit = F.call_function(
            "shiftrightunsigned", _bits_to_bigint(1 << _BITS - 1), bit_offset % _BITS
        )
        word_index = F.when(
            bit_offset.between(0, self.width - 1), F.floor(bit_offset / _BITS)
        )
        return F.array(
            *(
                F.bit_or(F.when(word_index == i, bit).otherwise(0))
                for i in range(self.words)
            )
        )

    def advanced(self, bitmap: ColumnOrName, was_active: Column) -> Column:
        """Advance one day, recording ``was_active`` for the old as-of date. Null is treated as empty."""
        old_words = F.coalesce(bitmap, F.array_repeat(_bits_to_bigint(0), self.words))
        carry_words = F.array_prepend(
            F.slice(old_words, 1, self.words - 1), was_active.cast("bigint")
        )

        def shift_with_carry(word: Column, carry: Column) -> Column:
            return F.shiftrightunsigned(word, 1).bitwiseOR(
                F.shiftleft(carry, _BITS - 1)
            )

        window_masks = F.array(*map(_bits_to_bigint, self.masks(1, self.width)))
        shifted_words = F.zip_with(old_words, carry_words, shift_with_carry)
        return F.zip_with(
            shifted_words, window_masks, lambda word, mask: word.bitwiseAND(mask)
        )

    def days_active(
        self, bitmap: ColumnOrName, first_age: int, last_age: int
    ) -> Column:
        """Count the active days in an inclusive age range, reading only the words it overlaps."""
        masks = enumerate(self.masks(first_age, last_age))
        masked_words = (
            as_column(bitmap)[i].bitwiseAND(_bits_to_bigint(mask))
            for i, mask in masks
            if mask
        )
        counts = [F.bit_count(word) for word in masked_words]
        # Use a tree reduction: chained additions over many years would be too deep for the planner.
        while len(counts) > 1:
            counts = [
                reduce(operator.add, counts[i : i + 2])
                for i in range(0, len(counts), 2)
            ]
        return counts[0]

    def any_active(self, bitmap: ColumnOrName, first_age: int, last_age: int) -> Column:
        return self.days_active(bitmap, first_age, last_age) > 0

    def all_active(self, bitmap: ColumnOrName, first_age: int, last_age: int) -> Column:
        return self.days_active(bitmap, first_age, last_age) == last_age - first_age + 1

    def digits(self, bitmap: ColumnOrName) -> Column:
        """Format the bitmap as a binary string of length ``width``, starting with yesterday."""
        words = F.transform(bitmap, lambda word: F.lpad(F.bin(word), _BITS, "0"))
        return F.substring(F.array_join(words, ""), 1, self.width)
