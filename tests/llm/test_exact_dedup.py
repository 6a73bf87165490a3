"""Tests for exact deduplication, checked against a dictionary keyed by full text."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from snapweave.llm import jobs, jobs_sql
from snapweave.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    split_duplicate_candidates,
)
from tests.compare import assert_matches_sql, collect_sorted, count_shuffles
from tests.llm.corpus import (
    documents,
    lower,
    edge_case_rows,
    documents_from_texts,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def _ids_by_text(rows: list[tuple]) -> dict[str, list[int | None]]:
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[lower(text)].append(doc_id)
    return ids


def _largest(ids: list[int | None]) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("prefix_chars", [1, 256])
def test_groups_duplicates_in_edge_case_rows(either_spark, prefix_chars):
    rows = [*edge_case_rows(), (None, generate_text(4), None, None)]
    rows += [(1000 + i, generate_text(5).title(), "xx", "web") for i in range(40)]
    input_df = with_conflicting_columns(
        documents(either_spark, rows), "kept", "id", "digest", "length", "_block"
    )
    result = collect_records(
        exact_duplicate_groups(input_df.repartition(3), prefix_chars)
    )

    ids_by_text = _ids_by_text(rows)
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        r[:2] for r in rows
    )
    for row in result:
        duplicate_ids = ids_by_text[lower(row["text"])]
        assert (row["keep_id"], row["group_size"]) == (
            _largest(duplicate_ids),
            len(duplicate_ids),
        )
        assert row["kept"] is (row["doc_id"] == _largest(duplicate_ids))
        assert (row["id"], row["digest"], row["_block"]) == ("id", "digest", "_block")


def test_keeps_one_row_per_duplicate_group(either_spark):
    rows = edge_case_rows()
    input_df = with_conflicting_columns(documents(either_spark, rows))
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = Counter(
        (text, _largest(ids)) for text, ids in _ids_by_text(rows).items()
    )
    assert (
        Counter(
            (lower(row["text"]), row["doc_id"])
            for row in collect_records(deduplicated_df)
        )
        == expected
    )


def test_matching_is_case_insensitive_for_ascii_only(spark):
    long_prefix = "a" * 3_000_000
    texts = [
        "Word",
        "wORD",
        "word ",
        "É",
        "é",
        None,
        "",
        f"{long_prefix}X",
        f"{long_prefix}x",
        f"{long_prefix}y",
    ]
    groups = collect_sorted(
        exact_duplicate_groups(documents_from_texts(spark, texts)), "doc_id", "keep_id"
    )
    assert [keep_id for _, keep_id in groups] == [1, 1, 2, 3, 4, 6, 6, 8, 8, 9]


def test_duplicate_candidates_require_matching_length_and_prefix(spark):
    unique_length_texts = ["same start, longer"]
    unique_prefix_texts = ["other one, 1"]
    candidate_texts = ["same start 1", "SAME START 1", "same start 2"]
    input_df = documents_from_texts(
        spark, unique_length_texts + unique_prefix_texts + candidate_texts
    )
    split = split_duplicate_candidates(input_df, prefix_chars=4)
    assert collect_sorted(split.unique, "id") == [(0,), (1,)]
    assert collect_sorted(split.suspects.rows, "id") == [(2,), (3,), (4,)]
    assert count_shuffles(split.unique) == 0


def test_empty_input_returns_empty_result(spark):
    empty_df = documents(spark, [])
    groups_df = exact_duplicate_groups(empty_df)
    assert groups_df.columns == [*empty_df.columns, "keep_id", "group_size", "kept"]
    assert groups_df.count() == drop_exact_duplicates(empty_df).count() == 0


def test_job_matches_reference_sql_on_sample_data(spark, sample_dir):
    result_df = jobs.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, jobs_sql.EXACT_DUPLICATES, sample_dir)
