"""Exact top-k search by inner product, with columnar branch and bound (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of a query
block and a candidate block is searched in one task. The task stores vectors in a columnar layout
and accumulates scores one block of dimensions at a time. After each block, the top candidates are
scored in full to give a lower bound on the k-th best score. The remainder of a score is at most
the product of the two remaining norms, so candidates that cannot reach the bound are pruned and
the rest are compacted.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.llm.words import positions_within_segments
from snapweave.operators.skew import repartition_for_fan_out

_DIMENSION_BLOCKS = 8

# After each block, this multiple of k top candidates is scored in full to tighten the lower bound.
_SEED_CANDIDATES_PER_RESULT = 3

# Below this limit, score differences fit in a bigint. Otherwise Python integers avoid overflow.
_BIGINT_SAFE_LIMIT = 2**62

# Inflate norms by far more than their rounding error, so upper bounds are never underestimated.
_NORM_SLACK = 1 + 1e-9

_TILE_KEYS = ["query_block", "candidate_block"]


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component.
    """
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class ColumnarVectors(NamedTuple):
    """Vectors in a columnar layout.

    ``values[block]`` holds one block of dimensions for every vector, and ``rest[block]`` holds
    their norms over the dimensions from that block onward.
    """

    ids: np.ndarray
    values: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table, dimensions: int) -> ColumnarVectors:
        lists = vectors["vector"].combine_chunks()
        lengths = pc.list_value_length(lists).to_numpy()
        dims_per_block = max(1, -(-dimensions // _DIMENSION_BLOCKS))
        padded = np.zeros((len(lists), _DIMENSION_BLOCKS * dims_per_block), np.int64)
        padded[
            np.repeat(np.arange(len(lists)), lengths),
            positions_within_segments(lengths),
        ] = lists.flatten()
        values = np.stack(np.hsplit(padded, _DIMENSION_BLOCKS))
        squared_norms = np.square(values, dtype=np.float64).sum(axis=2)
        suffix_norms = (
            np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]) * _NORM_SLACK
        )
        return cls(
            vectors["id"].to_numpy(),
            values,
            np.vstack([suffix_norms, np.zeros(len(lists))]),
        )

    def one(self, index: int) -> ColumnarVectors:
        return ColumnarVectors(
            self.ids[index], self.values[:, index], self.rest[:, index]
        )


class SearchResult(NamedTuple):
    """A query's top ``ids`` and ``scores``. ``survivors`` counts the candidates left before each block."""

    ids: np.ndarray
    scores: np.ndarray
    survivors: list[int]


def branch_and_bound(
    query: ColumnarVectors, candidates: ColumnarVectors, k: int
) -> SearchResult:
    """Return the top ``k`` for one query. Candidates that can still tie the lower bound are kept."""
    active = np.flatnonzero(candidates.ids != query.ids)
    score_bound = query.rest[0] * candidates.rest[0][active].max(initial=0)
    query_values = (
        query.values
        if score_bound < _BIGINT_SAFE_LIMIT
        else query.values.astype(object)
    )
    partial_scores, lower_bounds, active_counts = (
        np.zeros(len(active), query_values.dtype),
        [],
        [],
    )
    for blocks_done in range(1, _DIMENSION_BLOCKS + 1):
        active_counts.append(len(active))
        partial_scores += (
            candidates.values[blocks_done - 1].take(active, axis=0)
            @ query_values[blocks_done - 1]
        )
        if len(active) > k:
            num_seeds = min(len(active), _SEED_CANDIDATES_PER_RESULT * k)
            seeds = np.argpartition(partial_scores, -num_seeds)[-num_seeds:]
            products = (
                candidates.values[blocks_done:, active[seeds]]
                * query_values[blocks_done:, None]
            )
            lower_bounds.append(
                np.sort(partial_scores[seeds] + products.sum(axis=(0, 2)))[-k]
            )
            keep_mask = (
                query.rest[blocks_done] * candidates.rest[blocks_done][active]
                >= max(lower_bounds) - partial_scores
            )
            active, partial_scores = active[keep_mask], partial_scores[keep_mask]
    top_indices = np.lexsort((candidates.ids[active], -partial_scores))[:k]
    if any(
        not -(2**63) <= score < 2**63 for score in partial_scores[top_indices].tolist()
    ):
        raise OverflowError(
            "the inner products of these vectors may not fit in a bigint"
        )
    return SearchResult(
        candidates.ids[active[top_indices]],
        partial_scores[top_indices].astype(np.int64),
        active_counts,
    )


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    sides = (query_rows, candidate_rows)
    results = [np.empty((3, 0), np.int64)]
    if all(side.num_rows for side in sides):
        dimensions = max(
            pc.max(pc.list_value_length(side["vector"])).as_py() for side in sides
        )
        queries, candidates = (ColumnarVectors.of(side, dimensions) for side in sides)
        for query in map(queries.one, range(len(queries.ids))):
            ids, scores, _ = branch_and_bound(query, candidates, k)
            results.append(np.stack([np.full(len(ids), query.ids), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one valid vector per id. Partial aggregation removes duplicates before the shuffle."""
    is_valid = F.col("id").isNotNull() & F.forall("vector", F.isnotnull)
    min_vector = F.min(F.col("vector").cast("array<bigint>")).alias("vector")
    return (
        vectors.where(is_valid)
        .groupBy(F.col("id").cast("bigint").alias("id"))
        .agg(min_vector)
    )


def _count_required_blocks(vectors: DataFrame, values_per_block: int) -> int:
    """Return the number of blocks needed when all vectors are padded to the maximum length."""
    num_vectors, max_length = vectors.agg(
        F.count("vector"), F.max(F.size("vector"))
    ).first()
    return max(
        1,
        math.ceil(
            num_vectors * max(max_length or 0, _DIMENSION_BLOCKS) / values_per_block
        ),
    )


def _replicate_to_tiles(
    vectors: DataFrame, block_col: str, block_counts: dict[str, int]
) -> DataFrame:
    """Hash each vector into ``block_col`` and replicate it for every block of the other side."""
    (other_col,) = block_counts.keys() - {block_col}
    bucketed = _prepare_vectors(vectors).withColumn(
        block_col, F.pmod(F.xxhash64("id"), F.lit(block_counts[block_col]))
    )
    other_block_ids = F.sequence(
        F.lit(0), F.lit(block_counts[other_col] - 1).cast("bigint")
    )
    return repartition_for_fan_out(
        bucketed.withColumn(other_col, F.explode(other_block_ids)), _TILE_KEYS
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, values_per_block: int = 1 << 20
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if fewer.

    Both inputs have an integer ``id`` and an integer ``vector``; other columns are ignored. The
    result has ``query_id``, a 1-based ``rank``, ``id`` and ``score``. Ties go to the smaller id,
    and a query never matches its own id. Each task holds about ``values_per_block`` vector
    components from each side.

    Rows with a null id, vector or component are dropped. Duplicate ids are deduplicated to their
    smallest vector. Shorter vectors are zero-padded. A result that overflows a bigint fails the
    job. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Larger candidate blocks give tighter lower bounds, so fill idle cores by splitting queries.
    candidate_blocks = _count_required_blocks(candidates, values_per_block)
    min_query_blocks = (
        queries.sparkSession.sparkContext.defaultParallelism // candidate_blocks
    )
    query_blocks = max(
        _count_required_blocks(queries, values_per_block), min_query_blocks
    )
    block_counts = dict(zip(_TILE_KEYS, (query_blocks, candidate_blocks)))

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        _replicate_to_tiles(queries, "query_block", block_counts)
        .groupBy(*_TILE_KEYS)
        .cogroup(
            _replicate_to_tiles(candidates, "candidate_block", block_counts).groupBy(
                *_TILE_KEYS
            )
        )
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .where(F.col("rank") <= k)
    )
