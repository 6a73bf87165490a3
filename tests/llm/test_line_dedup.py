"""Test line deduplication against a first-occurrence lookup, and the line index lifecycle."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from snapweave.llm import jobs, jobs_sql
from snapweave.llm.line_dedup import LineIndex, dedup_batch, dedup_lines, hash_lines
from tests.compare import assert_matches_sql, plan_of, collect_sorted, count_shuffles
from tests.llm import corpus


def expected_texts(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return corpus.lower(line.strip(" \t\n\v\f\r"))

    ranked_docs = [(math.inf if row[0] is None else row[0], *row[:2]) for row in rows]
    min_rank = {}
    for rank, _, text in ranked_docs:
        for line in (text or "").split("\n"):
            min_rank[normalize(line)] = min(rank, min_rank.get(normalize(line), rank))
    expected = Counter()
    for rank, doc_id, text in ranked_docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank[normalize(line)] == rank
        ]
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


@pytest.mark.parametrize(("session", "batches"), [("spark", 1), ("strained_spark", 5)])
def test_edge_case_rows_match_reference(request, session, batches):
    rows = corpus.edge_case_rows()
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(request.getfixturevalue(session), rows), "n_lines"
    )
    assert expected_texts(rows) == Counter(
        (row["doc_id"], row["text"], row["n_lines"], len(row["dropped_lines"]))
        for row in corpus.collect_records(dedup_lines(docs_df, batches))
    )


def test_handles_high_frequency_lines_and_large_documents(spark):
    long_text = "\n".join(f"line number {n}" for n in range(100_000))
    texts = [
        long_text,
        f"{long_text}\nthe last line",
        *(["the same footer\n123456789"] * 2000),
    ]
    result = dedup_lines(corpus.documents_from_texts(spark, texts), batches=2)
    deduped_texts = [text for _, text in collect_sorted(result, "doc_id", "text")]
    assert deduped_texts == [
        long_text,
        "the last line",
        texts[2],
        *["123456789"] * 1999,
    ]


def test_empty_input(spark):
    assert dedup_lines(corpus.documents(spark, [])).isEmpty()


def test_job_matches_sql_on_sample(spark, sample_dir):
    result = jobs.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.DEDUPLICATED_LINES, sample_dir)


def test_index_supports_compaction_reopening_and_replay(spark, tmp_path):
    path = tmp_path / "line's index"

    def make_batch(batch_id: int):
        return corpus.documents_from_texts(
            spark, [f"delivery number {batch_id}\ndelivery number {batch_id + 1}"]
        )

    def process_batch(batch_id: int) -> str:
        index = LineIndex(spark, str(path), fan_in=2)
        return dedup_batch(make_batch(batch_id), index, batch_id).first()["text"]

    assert process_batch(0) == "delivery number 0\ndelivery number 1"
    # Simulate a directory left by an interrupted write.
    (path / "level0_batches1_1_buckets4_0").mkdir()
    assert [process_batch(batch_id) for batch_id in (1, 2, 1)] == [
        f"delivery number {n}" for n in (2, 3, 2)
    ]
    with pytest.raises(ValueError, match="batch 3 must be added"):
        process_batch(4)

    index = LineIndex(spark, str(path), fan_in=2)
    assert [(run.level, run.first, run.last) for run in index.runs] == [
        (1, 0, 1),
        (0, 2, 2),
    ]
    lines_df = hash_lines(make_batch(3))
    assert plan_of(index.unseen(lines_df)).count("SortMergeJoin LeftAnti") == 2
    baseline_df = LineIndex(spark, str(tmp_path / "new")).unseen(lines_df)
    assert count_shuffles(index.unseen(lines_df)) == count_shuffles(baseline_df)
