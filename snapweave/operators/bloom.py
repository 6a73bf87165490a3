"""A blocked Bloom filter (Putze et al., 2007) stored as a small table, built and probed in the JVM.

Each key hashes to one block (a table row) and sets one bit in each of the block's words. The filter
is built with a ``bit_or`` aggregate and probed with a broadcast join to avoid shuffling the input.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.operators.skew import BROADCAST_ROWS
from snapweave.scratch import MaterializedResult, materialize

_WORDS = 8

# 16 bits per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def _block(keys: Sequence[str], n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_blocks))


def _hash_bits(keys: Sequence[str]) -> list[Column]:
    """Return the key's single-bit mask for each word, derived from six bits of a second hash."""
    rehashed = F.xxhash64(F.xxhash64(*keys))
    one = F.lit(1).cast("bigint")
    shifts = (
        F.shiftright(rehashed, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS)
    )
    return [F.call_function("shiftleft", one, shift) for shift in shifts]


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic key set that allows false positives but no false negatives.

    Its size is capped at ``BROADCAST_ROWS`` blocks (64 MB). The false positive rate rises beyond
    32 million keys, so downstream code must verify matches exactly.
    """

    key_types: tuple[tuple[str, str], ...]
    blocks: int
    table: MaterializedResult

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], capacity: int) -> BloomFilter:
        """Build a filter from the ``keys`` in ``rows``, sized for ``capacity`` distinct keys."""
        n_blocks = min(max(1, math.ceil(capacity / _KEYS_PER_BLOCK)), BROADCAST_ROWS)
        words = F.array(*map(F.bit_or, _hash_bits(keys))).alias("_words")
        table = materialize(
            rows.groupBy(_block(keys, n_blocks).alias("_block")).agg(words)
        )
        return cls(tuple(rows.select(*keys).dtypes), n_blocks, table)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Nulls are treated as regular values."""
        return self._probe(rows, True)

    def strangers(self, rows: DataFrame) -> DataFrame:
        """Return the non-candidate rows, whose key is definitely not in the filter."""
        return self._probe(rows, False)

    def discard(self) -> None:
        self.table.discard()

    def _probe(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        keys = [name for name, _ in self.key_types]
        if tuple(rows.select(*keys).dtypes) != self.key_types:
            raise TypeError(
                f"keys must be {dict(self.key_types)} to hash as those of the filter"
            )
        same_block = _block(keys, self.blocks) == F.col("_block")
        is_set = (
            F.col("_words")[n].bitwiseAND(bit) != 0
            for n, bit in enumerate(_hash_bits(keys))
        )
        might_contain = reduce(operator.and_, is_set).eqNullSafe(True)
        joined = rows.join(F.broadcast(self.table.rows), same_block, "left")
        return joined.where(might_contain == keep_matches).drop("_block", "_words")
