"""Test BM25 search against brute-force scoring of every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from snapweave.llm import jobs, jobs_sql, lexical_search
from snapweave.llm.lexical_index import build_index, open_index
from snapweave.llm.lexical_search import Bm25, PostingList, accumulate_scores, search
from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.corpus import (
    documents,
    lower,
    edge_case_rows,
    documents_from_texts,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.tables import make_df

QUERY_SCHEMA = "query_id bigint, text string"


def _count_terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))


def _term_scores(
    texts: list[str | None], bm25: Bm25 = Bm25()
) -> dict[str, dict[int, int]]:
    """Return each term's BM25 score contribution for every document that contains it."""
    term_counts = [_count_terms(text) for text in texts]
    n_nonempty = sum(map(bool, term_counts))
    n_terms = sum(terms.total() for terms in term_counts)
    doc_freq = Counter(term for terms in term_counts for term in terms)
    term_scores = {}
    for doc_index, terms in enumerate(term_counts):
        for term, tf in terms.items():
            length_norm = (
                100
                - bm25.b_percent
                + bm25.b_percent * terms.total() * n_nonempty // n_terms
            )
            idf = math.floor(
                1000 * math.log((2 * n_nonempty + 2) / (2 * doc_freq[term] + 1))
            )
            tf_weight = 10**9 * tf // (1000 * tf + bm25.k1_tenths * length_norm)
            term_scores.setdefault(term, {})[doc_index] = idf * tf_weight
    return term_scores


def _expected_top_k(
    rows: list[tuple], queries: list[tuple], k: int, bm25: Bm25
) -> Counter:
    term_scores = _term_scores([row[1] for row in rows], bm25)
    expected = Counter()
    for query_id, text in queries:
        scores = sum(
            (Counter(term_scores.get(term)) for term in _count_terms(text)), Counter()
        )
        hits = [(rows[doc_index][0], score) for doc_index, score in scores.items()]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        expected.update((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))
    return expected


def _posting_list(gains: dict[int, int]) -> PostingList:
    return PostingList(
        np.array(list(gains)), np.array(list(gains.values())), max(gains.values())
    )


@pytest.mark.parametrize(
    ("k", "bm25", "segment_bytes", "sizes"),
    [
        (3, Bm25(), 1 << 20, {}),
        (50, Bm25(12, 75), 2000, {"shard_terms": 9000, "block_terms": 200}),
    ],
)
def test_edge_case_rows_match_brute_force(
    either_spark, monkeypatch, k, bm25, segment_bytes, sizes
):
    monkeypatch.setattr(lexical_search, "MERGE_WIDTH", 2)
    rows = edge_case_rows() + [
        (900 - i, generate_text(5), "xx", "web") for i in range(60)
    ]
    rows += [(None, generate_text(5), None, None)]
    texts = [
        generate_text(5),
        generate_text(0, 12),
        "ONE, one; two_three",
        "école İİ",
        "x" * 70_000,
        "🙂🙂 100",
    ]
    texts += [None, "", "?!", "unheard", generate_text(99, 5000), "a b c"]
    queries = [*enumerate(texts), (None, "spam reserved")]
    duplicate_queries = [(0, None), (1, "~ spam"), queries[2]]

    docs_df = with_conflicting_columns(documents(either_spark, rows), "position")
    index = build_index(docs_df, segment_bytes=segment_bytes)
    queries_df = with_conflicting_columns(
        make_df(either_spark, QUERY_SCHEMA, queries + duplicate_queries),
        "terms",
        "score",
    )
    hits_df = search(index, queries_df, k, bm25, **sizes)
    assert hits_df.columns == ["query_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, hits_df.collect())) == _expected_top_k(
        rows, queries, k, bm25
    )


@pytest.mark.parametrize("seed", range(30))
def test_pruning_keeps_documents_tied_with_kth_score(seed):
    rng = np.random.default_rng(seed)
    score_matrix = rng.integers(0, 4, (8, 40)) * (
        rng.random((8, 40)) < rng.random((8, 1))
    )
    score_matrix[:2] *= 5
    posting_lists = [
        _posting_list({i: row[i] for i in np.flatnonzero(row)})
        for row in score_matrix
        if row.any()
    ]
    candidates, scores, _ = accumulate_scores(posting_lists, 40, k=3)
    totals = score_matrix.sum(axis=0)
    assert (scores == totals[candidates]).all()
    assert set(candidates) >= set(np.flatnonzero(totals >= max(np.sort(totals)[-3], 1)))


def test_common_terms_create_no_accumulators_on_sample(sample_dir):
    texts = [row["text"] for row in read_sample_table(sample_dir, "documents")]
    term_scores = _term_scores(texts)
    n_accumulators = 0
    n_matches = 0
    for query in read_sample_table(sample_dir, "benchmark"):
        postings = sorted(
            (
                term_scores[term]
                for term in _count_terms(query["text"])
                if term in term_scores
            ),
            key=len,
        )
        n_accumulators += accumulate_scores(
            list(map(_posting_list, postings)), len(texts), k=50
        )[2]
        n_matches += len(set().union(*postings))
    assert n_accumulators < 0.75 * n_matches


def test_zero_idf_term_returns_no_hits(spark):
    index = build_index(
        documents_from_texts(spark, ["everywhere"] * 600 + ["everywhere rare"])
    )
    hits_df = search(
        index,
        make_df(spark, QUERY_SCHEMA, [(1, "everywhere"), (2, "everywhere rare")]),
        5,
    )
    assert collect_sorted(hits_df, "query_id", "doc_id") == [(2, 600)]


def test_saved_index_opens_without_source_documents(spark, tmp_path):
    build_index(
        documents_from_texts(spark, ["b a a", None, "a c"]), str(tmp_path / "index")
    )
    index = open_index(spark, str(tmp_path / "index"))
    assert (index.n_documents, index.n_terms) == (2, 5)
    hits_df = search(index, make_df(spark, QUERY_SCHEMA, [(1, "A")]), 5)
    assert collect_sorted(hits_df, "rank", "doc_id") == [(1, 0), (2, 2)]


@pytest.mark.parametrize(
    ("texts", "queries"), [([], ["a"]), ([None, "..."], ["a"]), (["a"], [])]
)
def test_empty_index_or_queries_return_no_hits(spark, texts, queries):
    queries_df = make_df(spark, QUERY_SCHEMA, list(enumerate(queries)))
    assert (
        search(build_index(documents_from_texts(spark, texts)), queries_df, 5).collect()
        == []
    )


def test_job_matches_sql_on_sample(spark, sample_dir):
    result = jobs.benchmark_matches(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.BENCHMARK_MATCHES, sample_dir)
