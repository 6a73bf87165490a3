"""Exact term-at-a-time BM25 ranking with limited accumulators (Turtle and Flood, 1995).

Index segments are partitioned into shards and queries into blocks, both of bounded size. Each
(shard, block) pair is processed in one task, which receives only the postings for that block's terms.

Query terms are processed rarest first. Each adds its contribution to the *accumulators*, the
partial scores of its documents. Once the remaining terms' combined upper bound falls below the k-th
best partial score, no more accumulators are created. The long posting lists of common terms are
then probed only for the remaining candidates, whose scores stay exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.llm.documents import partition_by_group, normalized_text
from snapweave.llm.lexical_index import LexicalIndex, split_terms
from snapweave.llm.words import map_texts, sizes_to_offsets, release_memory
from snapweave.operators.combine import union_all
from snapweave.operators.skew import lookup_join
from snapweave.scratch import MaterializedResult, materialize

# Maximum number of top-k lists that one task merges for a query.
MERGE_WIDTH = 1024

_FOUND = "shard int, query_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, which makes rankings independent of summation order.

    A term's weight is its inverse document frequency scaled by 1000, and its term frequency factor
    is scaled by 1,000,000. ``k1`` is given in tenths and ``b`` in percent. Divisions round down.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"need k1_tenths >= 0 and b_percent from 0 to 100, got {self}"
            )

    def weight(self, df: Column, n_documents: int) -> Column:
        return F.floor(1000 * F.log(float(2 * n_documents + 2) / (2 * df + 1)))

    def damping(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the length-normalized ``k1`` for each document length, scaled by 1000.

        This is the term frequency at which a term contributes half of its weight.
        """
        unique_lengths, inverse = np.unique(lengths, return_inverse=True)
        # Use Python integers because the product can overflow 64 bits on a large corpus.
        length_ratios = (
            self.b_percent * unique_lengths.astype(object) * n_documents // n_terms
        )
        return (self.k1_tenths * (100 - self.b_percent + length_ratios)).astype(
            np.int64
        )[inverse]

    def share(self, counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + damping)


class PostingList(NamedTuple):
    """The scored postings of one term.

    ``documents`` is in ascending order, ``gains`` holds the term's score contribution to each
    document, and ``bound`` is the maximum contribution.
    """

    documents: np.ndarray
    gains: np.ndarray
    bound: int


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0


def accumulate_scores(
    lists: list[PostingList], n_documents: int, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top-``k`` candidates, their scores, and the number of accumulators created.

    ``lists`` is ordered rarest term first. A document that can still tie for rank k is not pruned.
    """
    remaining = sum(postings.bound for postings in lists)
    accumulators = np.zeros(n_documents, np.int64)
    has_accumulator = np.zeros(n_documents, bool)
    candidates = np.empty(0, np.int64)
    threshold = 0
    i = 0
    while i < len(lists) and remaining >= threshold:
        documents, term_scores, bound = lists[i]
        candidates = np.concatenate(
            [candidates, documents[~has_accumulator[documents]]]
        )
        has_accumulator[documents] = True
        accumulators[documents] += term_scores
        remaining = remaining - bound
        threshold = _kth_largest(accumulators[candidates], k)
        i = i + 1

    n_accumulators = len(candidates)
    scores = accumulators[candidates]
    for documents, term_scores, bound in lists[i:]:
        can_reach_top_k = scores + remaining >= threshold
        candidates = candidates[can_reach_top_k]
        scores = scores[can_reach_top_k]
        indices = np.searchsorted(documents[:-1], candidates)
        scores += term_scores[indices] * (documents[indices] == candidates)
        remaining = remaining - bound
        threshold = _kth_largest(scores, k)
    return candidates, scores, n_accumulators


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _build_posting_lists(
    postings: pa.Table, segments: pa.Table, damping: np.ndarray, bm25: Bm25
) -> dict[str, PostingList]:
    """Build a shard's posting lists, keyed by term and ordered rarest first.

    Documents are numbered consecutively across the shard's segments.
    """
    sort_keys = [
        ("weight", "descending"),
        ("term", "ascending"),
        ("segment", "ascending"),
    ]
    postings = postings.sort_by(sort_keys)
    sizes = postings["df"].to_numpy()
    segment_offsets = sizes_to_offsets(
        pc.list_value_length(segments["counts"]).to_numpy()
    )
    doc_offsets = segment_offsets[
        pc.index_in(postings["segment"], segments["segment"]).to_numpy()
    ]
    documents = _flatten_to_numpy(postings["numbers"]) + np.repeat(doc_offsets, sizes)
    term_scores = bm25.share(_flatten_to_numpy(postings["counts"]), damping[documents])
    term_scores *= np.repeat(postings["weight"].to_numpy(), sizes)

    terms = pc.run_end_encode(postings["term"].combine_chunks())
    ends = sizes_to_offsets(sizes)[terms.run_ends.to_numpy()][:-1]
    bounds = np.maximum.reduceat(term_scores, [0, *ends]).tolist()
    posting_lists = map(
        PostingList, np.split(documents, ends), np.split(term_scores, ends), bounds
    )
    return dict(zip(terms.values.to_pylist(), posting_lists))


def _search_shard(
    rows: pa.Table, k: int, bm25: Bm25, n_documents: int, n_terms: int
) -> pa.Table:
    """Return each query's top ``k`` hits in a shard, given its posting, segment and query rows."""
    postings, segments, queries = (
        rows.filter(rows[name].is_valid()) for name in ("term", "doc_ids", "terms")
    )
    segments = segments.sort_by("segment")
    doc_ids = pc.list_flatten(segments["doc_ids"]).combine_chunks()
    hits = [np.empty((3, 0), np.int64)]
    if len(postings):
        damping = bm25.damping(
            _flatten_to_numpy(segments["counts"]), n_documents, n_terms
        )
        lists = _build_posting_lists(postings, segments, damping, bm25)
        term_ranks = {term: rank for rank, term in enumerate(lists)}
        id_ranks = pc.rank(doc_ids).to_numpy()
        for query_index, terms in enumerate(queries["terms"].to_pylist()):
            matched = sorted(
                (term for term in terms if term in lists), key=term_ranks.get
            )
            documents, scores, _ = accumulate_scores(
                [lists[term] for term in matched], len(doc_ids), k
            )
            top = np.lexsort((id_ranks[documents], -scores))[
                : min(k, np.count_nonzero(scores))
            ]
            hits.append(
                np.stack([np.full(len(top), query_index), documents[top], scores[top]])
            )
    query_indices, doc_indices, hit_scores = np.hstack(hits)
    result = queries.select(["shard", "query_id"]).take(query_indices)
    return result.append_column("doc_id", doc_ids.take(doc_indices)).append_column(
        "score", [hit_scores]
    )


def _extract_query_terms(queries: DataFrame) -> MaterializedResult:
    """Deduplicate queries by ``query_id`` and extract the distinct ``terms`` of each.

    For a duplicate id, the lexicographically smallest non-empty text is used.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        terms = split_terms(texts)
        return pa.ListArray.from_arrays(sizes_to_offsets(terms.counts), terms.values)

    by_id = queries.groupBy(F.col("query_id").cast("bigint").alias("query_id"))
    terms = F.array_distinct(map_texts(tokenize, "array<string>")).alias("terms")
    deduplicated = by_id.agg(
        F.min(F.nullif(normalized_text(), F.lit(""))).alias("text")
    )
    return materialize(
        deduplicated.select("query_id", terms), terms=F.sum(F.size("terms"))
    )


def _compute_term_weights(
    index: LexicalIndex, queries: DataFrame, bm25: Bm25
) -> DataFrame:
    """Compute the IDF ``weight`` of each ``term`` per query ``block``, keeping positive weights."""
    query_terms = materialize(
        queries.select("block", F.explode("terms").alias("term")).distinct()
    )
    weights = materialize(
        lookup_join(
            index.postings.select("segment", "term", "df"), query_terms.rows, ["term"]
        )
        .groupBy("block", "term")
        .agg(bm25.weight(F.sum("df"), index.n_documents).alias("weight"))
        .where(F.col("weight") > 0)
    )
    query_terms.discard()
    return weights.rows


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _merge_top_k(found: DataFrame, lists: int, k: int) -> DataFrame:
    """Tree-merge each query's top ``k`` hits from ``lists`` shards, with fan-in ``MERGE_WIDTH``."""
    n_groups = math.ceil(lists / MERGE_WIDTH)
    sort_keys = F.desc("score"), F.asc_nulls_last("doc_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id", "shard").orderBy(*sort_keys)
    )
    regrouped = found.withColumn("shard", F.col("shard") % n_groups)
    top_hits = regrouped.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_hits if n_groups == 1 else _merge_top_k(top_hits, n_groups, k)


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    shard_terms: int = 1 << 22,
    block_terms: int = 1 << 16,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents for each query, keeping only positive scores.

    ``queries`` needs an integer ``query_id`` and a ``text``, whose distinct terms count once each;
    other columns are ignored. The result has ``query_id``, a 1-based ``rank``, ``doc_id`` and
    ``score``. Ties are broken by ascending ``doc_id``, nulls last. Each task processes about
    ``shard_terms`` document terms and ``block_terms`` query terms; neither affects the result.

    Queries are deduplicated by id, keeping the lexicographically smallest non-empty text, and null
    is treated as its own id. A query with no terms has no hits. The result is empty if the index or
    ``queries`` is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_terms = _extract_query_terms(queries)
    n_blocks = math.ceil((query_terms.figures["terms"] or 1) / block_terms)
    target_shards = queries.sparkSession.sparkContext.defaultParallelism // n_blocks
    n_shards = max(
        math.ceil(index.n_terms / shard_terms), min(target_shards, index.n_segments), 1
    )

    query_blocks = query_terms.rows.withColumn(
        "block", _hash_bucket("query_id", n_blocks)
    )
    postings = lookup_join(
        index.postings, _compute_term_weights(index, query_blocks, bm25), ["term"]
    )
    index_df = union_all(
        [postings, index.segments.withColumn("block", _explode_buckets(n_blocks))]
    )
    task_inputs = union_all(
        [
            index_df.withColumn("shard", _hash_bucket("segment", n_shards)),
            query_blocks.withColumn("shard", _explode_buckets(n_shards)),
        ]
    ).withColumn("group", F.col("shard") * n_blocks + F.col("block"))
    corpus_stats = index.n_documents, index.n_terms

    def search_shard(rows: pa.Table) -> pa.Table:
        hits = _search_shard(rows, k, bm25, *corpus_stats)
        release_memory()
        return hits

    hits = partition_by_group(task_inputs, n_shards * n_blocks).applyInArrow(
        search_shard, _FOUND
    )
    return _merge_top_k(hits, n_shards, k).select("query_id", "rank", "doc_id", "score")
