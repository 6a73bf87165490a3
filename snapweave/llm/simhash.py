"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each indexed in its own hash table. Two fingerprints within
the maximum Hamming distance are within a much smaller radius in at least one segment. Each
fingerprint therefore probes a small Hamming ball around each of its segments, and the resulting
candidates are verified on all 64 bits.

The search preserves connectivity without comparing all pairs of a large group in one task:
fingerprints are deduplicated first, skewed buckets are split into tiles, and each task emits only
a spanning forest of its verified pairs.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapweave.llm.documents import join_annotations, wrap_rows, document_key
from snapweave.llm.words import map_texts, positions_within_segments, slice_by_size
from snapweave.operators.network.components import connected_components
from snapweave.operators.network.links import symmetrize_links, canonicalize_links
from snapweave.operators.skew import (
    explode_salts,
    repartition_for_fan_out,
    find_skewed_groups,
    lookup_join,
    hash_salt,
    with_salt_counts,
)
from snapweave.scratch import MaterializedResult, discard, materialize
from snapweave.settings import ROWS_PER_PART, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19
_BUCKET_KEYS = ["segment", "value"]

# More segments would produce oversized buckets for any cluster-scale corpus.
_MOST_SEGMENTS = 3

# Approximate number of candidates that can be verified in the time it takes to shuffle one probe.
_CANDIDATES_PER_PROBE = 100


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column.

    A bit is set if it is set in more than half of the shingle hashes. A shingle is
    ``shingle_words`` consecutive words, ASCII-lowercased and hashed with XXH64. A shorter text
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _fingerprint(text, shingle_words)
            for text in texts.cast("binary").to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return map_texts(compute_fingerprints, "bigint")


def _mask(bits: tuple[int, ...] | range) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _segment_layout(max_distance: int, num_segments: int) -> list[tuple[range, int]]:
    """Return the bit range and probe radius of each segment.

    Fingerprints outside the radius in every segment differ in at least ``sum(radius + 1)`` bits,
    so the radii are chosen to make that sum ``max_distance + 1``.
    """
    if not (max_distance >= 0 and 1 <= num_segments <= _BITS):
        raise ValueError(f"need max_distance >= 0 and 1 <= segments <= {_BITS}")
    num_segments = min(num_segments, max_distance + 1)
    boundaries = [
        _BITS * segment // num_segments for segment in range(num_segments + 1)
    ]
    return [
        (range(low, high), (max_distance - segment) // num_segments)
        for segment, (low, high) in enumerate(pairwise(boundaries))
    ]


def choose_segment_count(
    num_fingerprints: int, max_distance: int = MAX_DISTANCE
) -> int:
    """Return the lowest-cost segment count for the given number of distinct fingerprints.

    Fewer, wider segments require more probes, but each probe yields fewer candidates to verify.
    """

    def estimate_cost(num_segments: int) -> float:
        return sum(
            math.comb(len(bits), num_flips)
            * (_CANDIDATES_PER_PROBE + num_fingerprints / 2 ** len(bits))
            for bits, radius in _segment_layout(max_distance, num_segments)
            for num_flips in range(radius + 1)
        )

    return min(range(1, _MOST_SEGMENTS + 1), key=estimate_cost)


def _probe_plan(max_distance: int, num_segments: int) -> Column:
    """Generate a ``(segment, mask, flip)`` row for every bit flip within each segment's radius."""
    probes = [
        f"({segment} AS segment, {_mask(bits)}L AS mask, {_mask(flipped_bits)}L AS flip)"
        for segment, (bits, radius) in enumerate(
            _segment_layout(max_distance, num_segments)
        )
        for num_flips in range(radius + 1)
        for flipped_bits in combinations(bits, num_flips)
    ]
    return F.inline(F.expr(f"array({', '.join(probes)})"))


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge linked components in place. ``roots`` maps each node to its component's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _build_spanning_forest(
    entries: pa.Table, probes: pa.Table, max_distance: int
) -> pa.Table:
    """Join probes to entries on ``slot`` and return a spanning forest of pairs within ``max_distance``."""
    entries = entries.sort_by("slot")
    entry_slots = entries["slot"].to_numpy()
    probe_slots = probes["slot"].to_numpy()
    starts = np.searchsorted(entry_slots, probe_slots, "left")
    match_counts = np.searchsorted(entry_slots, probe_slots, "right") - starts
    all_fingerprints = np.concatenate(
        [entries["fingerprint"].to_numpy(), probes["fingerprint"].to_numpy()]
    )
    fingerprints, node_ids = np.unique(all_fingerprints, return_inverse=True)
    entry_ids = node_ids[: len(entry_slots)]
    probe_ids = node_ids[len(entry_slots) :]
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    for batch in slice_by_size(match_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probe_ids[batch], match_counts[batch])
        right = entry_ids[
            np.repeat(starts[batch], match_counts[batch])
            + positions_within_segments(match_counts[batch])
        ]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        _union_components(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {"node": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def _replicate_to_tiles(
    df: DataFrame, own_side: str, skewed_buckets: dict[str, DataFrame | None]
) -> DataFrame:
    """Salt rows on ``own_side``, replicate them across the other side's salts and assign a ``slot``."""
    for side, skewed_df in skewed_buckets.items():
        salt = hash_salt(["fingerprint"]) if side == own_side else explode_salts()
        df = (
            with_salt_counts(df, _BUCKET_KEYS, skewed_df)
            .withColumn(side, salt)
            .drop("_parts")
        )
    # A hash collision between tiles only adds candidates to verify.
    slot = F.xxhash64(
        *_BUCKET_KEYS, *(F.col(side).cast("bigint") for side in skewed_buckets)
    )
    return df.select("fingerprint", slot).toDF("fingerprint", "slot")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = 3,
    rows_per_tile: int = 2048,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same components as all pairs within ``max_distance``.

    Each ``fingerprint`` must be unique. ``num_segments`` and ``rows_per_tile`` affect only
    performance; see ``choose_segment_count``. Buckets with more than ``rows_per_tile`` entries or
    probes are split.
    """
    segment_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    neighbors = fingerprints.select(
        "fingerprint", _probe_plan(max_distance, num_segments)
    )
    neighbors = neighbors.withColumn("value", segment_value.bitwiseXOR(F.col("flip")))
    # Hamming distance is symmetric, so only values up to the segment's own need to be probed.
    sides = {
        "entry": neighbors.where(F.col("flip") == 0),
        "probe": neighbors.where(F.col("value") <= segment_value),
    }
    skewed_buckets = {
        side: find_skewed_groups(df, _BUCKET_KEYS, rows_per_tile)
        for side, df in sides.items()
    }
    entries, probes = (
        _replicate_to_tiles(df, side, skewed_buckets) for side, df in sides.items()
    )

    spark = fingerprints.sparkSession
    min_shards = math.ceil(entries.union(probes).count() / ROWS_PER_PART.get(spark))
    shard = F.pmod("slot", F.lit(max(min_shards, get_shuffle_partitions(spark))))
    entries, probes = (
        repartition_for_fan_out(df.withColumn("shard", shard), ["shard"]).groupBy(
            "shard"
        )
        for df in (entries, probes)
    )

    def verify_candidates(entry_rows: pa.Table, probe_rows: pa.Table) -> pa.Table:
        return _build_spanning_forest(entry_rows, probe_rows, max_distance)

    return entries.cogroup(probes).applyInArrow(
        verify_candidates, "node bigint, other bigint"
    )


def _assign_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    num_segments: int | None,
) -> MaterializedResult:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (a representative fingerprint)."""
    fingerprint = simhash(shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint)
    )
    distinct = materialize(fingerprints.rows.select("fingerprint").distinct())
    if num_segments is None:
        num_segments = choose_segment_count(distinct.count, max_distance)
    edges = materialize(
        canonicalize_links(
            find_hamming_edges(distinct.rows, max_distance, num_segments)
        )
    )
    components = connected_components(
        symmetrize_links(edges.rows).select("node").distinct(), edges.rows
    )
    components = components.select(F.col("node").alias("fingerprint"), "component_id")
    joined = lookup_join(
        fingerprints.rows, components, ["fingerprint"], "left", sized_by=fingerprints
    )
    group = F.coalesce("component_id", "fingerprint").alias("group")
    members = materialize(joined.select("key", "fingerprint", group))
    discard(fingerprints, distinct, edges)
    return members


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``component_size`` (the component's row count).

    Fingerprints that differ in at most ``max_distance`` bits are linked. ``component_id`` is the
    smallest ``doc_id`` in the connected component, or null if all its ids are null. Null and empty
    texts get no special treatment, so they match each other. All input rows and columns are
    preserved, including duplicate rows; empty input gives empty output. ``num_segments`` affects
    only performance and is chosen from the corpus size by default.
    """
    members = _assign_groups(documents, shingle_words, max_distance, num_segments)
    groups = members.rows.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    # Most groups are singletons, which can be left out of the lookup table.
    duplicate_groups = materialize(groups.where(F.col("component_size") > 1)).rows
    annotations_df = lookup_join(
        members.rows, duplicate_groups, ["group"], "left", sized_by=members
    ).select(
        "key",
        "fingerprint",
        F.coalesce("component_id", "key.doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )
    return join_annotations(
        documents,
        document_key(),
        annotations_df.dropDuplicates(["key"]),
        sized_by=members,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group found by ``near_duplicate_groups``."""
    members = _assign_groups(documents, shingle_words, max_distance, num_segments)
    min_keys = (
        members.rows.groupBy("group").agg(F.min("key").alias("key")).select("key")
    )
    keyed_rows = wrap_rows(documents, document_key())
    representatives = lookup_join(
        keyed_rows, min_keys, ["key"], "left_semi", sized_by=members
    )
    return representatives.dropDuplicates(["key"]).select("row.*")
