"""Find keys in an incoming batch that already exist in a much larger table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snapweave.operators.bloom import BloomFilter
from snapweave.operators.combine import join_on
from snapweave.scratch import MaterializedResult, materialize


def find_candidate_keys(
    incoming: MaterializedResult, existing: DataFrame, keys: Sequence[str]
) -> MaterializedResult:
    """Return existing keys that may be in the batch: all conflicts, plus about 0.1% of the rest.

    The Bloom filter is built from the incoming keys, so it scales with the batch rather than the
    table. The table's key columns are scanned once and not shuffled.
    """
    incoming_filter = BloomFilter.of(incoming.rows, keys, incoming.count)
    candidates = materialize(incoming_filter.candidates(existing.select(*keys)))
    incoming_filter.discard()
    return candidates


def find_key_conflicts(
    incoming: MaterializedResult, existing: DataFrame, keys: Sequence[str]
) -> MaterializedResult:
    """Return exactly the distinct ``keys`` present in both inputs, using null-safe equality.

    A second Bloom filter, built from the existing candidates, prefilters the batch so that the
    exact join shuffles only candidate keys.
    """
    candidates = find_candidate_keys(incoming, existing, keys)
    if not candidates.count:
        return candidates
    candidate_filter = BloomFilter.of(candidates.rows, keys, candidates.count)
    incoming_candidates = candidate_filter.candidates(incoming.rows.select(*keys))
    join_inputs = incoming_candidates.distinct(), candidates.rows.distinct()
    conflicts = materialize(join_on(*join_inputs, keys, "left_semi", match_nulls=True))
    candidate_filter.discard()
    candidates.discard()
    return conflicts
