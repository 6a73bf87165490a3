"""Test branch-and-bound vector search against brute-force integer dot products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from snapweave.llm import jobs, jobs_sql
from snapweave.llm.vector_search import (
    ColumnarVectors,
    branch_and_bound,
    quantize,
    top_k,
)
from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.corpus import read_sample_table, with_conflicting_columns
from tests.tables import make_df

SCHEMA = "id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in sorted(queries):
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        ranked = enumerate(sorted(neg_scores)[:k], 1)
        expected += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in ranked
        ]
    return expected


@pytest.mark.parametrize(
    ("low", "high", "dimensions", "block_values"),
    [(-99, 99, 24, 1 << 22), (-1, 2, 3, 1000), (2**28 - 2, 2**28, 11, 1 << 22)],
    ids=["spread", "ties in many blocks", "beyond doubles"],
)
def test_top_k_matches_brute_force(spark, low, high, dimensions, block_values):
    vectors = np.random.default_rng(0).integers(low, high, (1500, dimensions))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = top_k(
        make_df(spark, SCHEMA, rows[::10]),
        make_df(spark, SCHEMA, rows),
        5,
        block_values,
    )
    assert collect_sorted(result_df) == brute_force_top_k(rows[::10], rows, 5)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (-5, [1, 2]),
        (0, []),
        (1, [0, 0, 0]),
        (2, [-3, 1, 7, *[1] * 500]),
        (3, [1, 2]),
    ]
    ignored_rows = [(None, [9]), (7, None), (8, [9, None]), (3, [1, 2]), (3, [5, 5])]
    vectors_df = with_conflicting_columns(
        make_df(spark, SCHEMA, ignored_rows + valid_rows), "score", "query_block"
    )
    vectors_df = vectors_df.join(
        spark.range(3).selectExpr("id", "id AS joined"), "id", "left"
    )
    assert collect_sorted(top_k(vectors_df, vectors_df, 5)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = make_df(spark, SCHEMA, [(1, [1])])
    empty_df = make_df(spark, SCHEMA, [])
    assert all(
        top_k(*inputs, 5).isEmpty()
        for inputs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )


def test_rejects_scores_that_overflow_bigint(spark):
    vectors_df = make_df(spark, SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="may not fit"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_accepts_large_norm_vectors_when_top_scores_fit_bigint(spark):
    rows = [
        (0, [256 * 10**7, 0]),
        (1, [255, 3]),
        (2, [-4, 1]),
        (3, [1, 2**50]),
        (4, [-(2**50), 0]),
    ]
    result_df = top_k(make_df(spark, SCHEMA, rows[:1]), make_df(spark, SCHEMA, rows), 3)
    assert collect_sorted(result_df) == brute_force_top_k(rows[:1], rows, 3)


def test_sample_candidates_are_pruned_before_final_blocks(large_sample_dir):
    rows = read_sample_table(large_sample_dir, "embeddings")
    vectors = [[math.floor(256 * x) for x in row["embedding"]] for row in rows]
    columns = ColumnarVectors.of(
        pa.table({"id": range(len(rows)), "vector": vectors}), 64
    )
    results = [
        branch_and_bound(columns.one(n), columns, 5) for n in range(0, len(rows), 50)
    ]
    unpruned_fractions = np.mean(
        [result.survivors for result in results], axis=0
    ) / len(rows)
    assert unpruned_fractions[-2] < 0.3 and unpruned_fractions[-1] < 0.05
    assert unpruned_fractions.mean() < 0.8


def test_quantize_floors_values_and_nulls_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = make_df(spark, "n int, vector array<float>", list(enumerate(vectors)))
    result = collect_sorted(vectors_df.select("n", quantize(F.col("vector"), 256)))
    assert [vector for _, vector in result] == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]


def test_sample_results_match_reference_sql(spark, large_sample_dir):
    result_df = jobs.nearest_embeddings(spark, large_sample_dir)
    assert_matches_sql(result_df, jobs_sql.NEAREST_EMBEDDINGS, large_sample_dir)
