"""Exact deduplication by progressive candidate filtering.

Texts are compared ignoring ASCII case. Documents are first grouped by length, and those that share
a length are grouped by a prefix hash. Only those that still collide are lowercased in full and
grouped by SHA-256. All other documents are known to be unique, so their full text is never hashed,
materialized or shuffled.

The candidate keys from the first two steps are applied to the scan as a Bloom filter of bounded
size. A false positive only costs an unnecessary hash.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.llm.documents import ascii_lower, normalized_text
from snapweave.operators.bloom import BloomFilter
from snapweave.operators.skew import lookup_join
from snapweave.scratch import MaterializedResult, discard, materialize

PREFIX_CHARS = 256


class DuplicateCandidateSplit(NamedTuple):
    """Documents split into known-unique rows and duplicate candidates that needed a full hash.

    Both have an ``id`` and a ``row`` struct of all input columns. ``suspects`` adds a ``digest``.
    """

    unique: DataFrame
    suspects: MaterializedResult


def _shared(df: DataFrame, *keys: str) -> MaterializedResult:
    """Materialize the values of ``keys`` that occur more than once, using map-side aggregation."""
    return materialize(
        df.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    )


def split_duplicate_candidates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DuplicateCandidateSplit:
    """Split off documents that share both length and prefix, and hash only their full text."""
    if prefix_chars < 1:
        raise ValueError("prefix_chars must be positive")
    fingerprinted = documents.select(
        F.col("doc_id").alias("id"),
        F.struct("*").alias("row"),
        normalized_text().alias("text"),
    ).withColumns(
        {
            "length": F.octet_length("text"),
            "prefix": F.xxhash64(ascii_lower(F.substring("text", 1, prefix_chars))),
        }
    )
    fingerprints = materialize(fingerprinted.select("length", "prefix"))
    duplicate_lengths = _shared(fingerprints.rows, "length")
    length_matches = lookup_join(
        fingerprints.rows,
        duplicate_lengths.rows,
        ["length"],
        "left_semi",
        sized_by=fingerprints,
    )
    candidate_keys = _shared(length_matches, "length", "prefix")
    bloom_filter = BloomFilter.of(
        candidate_keys.rows, ["length", "prefix"], candidate_keys.count
    )
    discard(fingerprints, duplicate_lengths, candidate_keys)

    digest = F.unhex(F.sha2(ascii_lower(F.col("text")), 256)).alias("digest")
    candidates = materialize(
        bloom_filter.candidates(fingerprinted).select("id", digest, "row")
    )
    return DuplicateCandidateSplit(
        bloom_filter.strangers(fingerprinted).select("id", "row"), candidates
    )


def exact_duplicate_groups(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Add ``keep_id`` (the largest id in the duplicate group), ``group_size`` and a ``kept`` flag.

    Null text is treated as empty, and texts are compared in full regardless of length. All rows and
    their other columns are preserved. Identical rows each count toward the group size and get the
    same result. A null id is kept only if its group has no other id. Empty input gives empty output.
    """
    unique, candidates = split_duplicate_candidates(documents, prefix_chars)
    aggregations = F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    group_stats = materialize(candidates.rows.groupBy("digest").agg(*aggregations))
    annotated = lookup_join(
        candidates.rows, group_stats.rows, ["digest"], sized_by=candidates
    ).drop("digest")
    singletons = unique.withColumns(
        {"keep_id": F.col("id"), "group_size": F.lit(1).cast("bigint")}
    )
    passthrough_cols = documents.drop("keep_id", "group_size", "kept").columns
    return annotated.unionByName(singletons).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def _dedup_sort_key() -> Column:
    """Order duplicates by id, breaking ties by text hash so partitioning cannot affect the result."""
    return F.struct("id", F.xxhash64("row.text"))


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per ``exact_duplicate_groups`` group, with its columns unchanged.

    Identical rows are also deduplicated. Each task shuffles only one row per group.
    """
    unique, candidates = split_duplicate_candidates(documents, prefix_chars)
    deduped = candidates.rows.groupBy("digest").agg(
        F.max_by("row", _dedup_sort_key()).alias("row")
    )
    return deduped.select("row.*").union(unique.select("row.*"))
