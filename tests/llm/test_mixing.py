"""Test per-source targets against a reference allocation, and the resampling that meets them."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from snapweave.llm import jobs
from snapweave.llm.mixing import mix_documents, plan_mix, with_cycling_weights
from tests.compare import plan_of, collect_sorted, count_shuffles
from tests.llm import corpus
from tests.tables import make_df

RESULT_COLUMNS = (
    "rate",
    "copy",
    "copies",
    "weight",
    "size",
    "source_size",
    "target",
    "taken",
)


def expected_plan(rows: list[tuple]) -> dict[str | None, tuple]:
    """Return the input and target word counts for each source."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(corpus.words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in allocations if allocations[name] > 2 * sizes[name]
            ]
        ):
            return {
                name: (sizes[name], pytest.approx(target))
                for name, target in (targets | allocations).items()
            }
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


@pytest.mark.parametrize(
    ("scale", "targets"),
    [(0, [0] * 5), (0.55, [20, 180, 460, 0, 0]), (9, [20, 180, 2000, 0, 0])],
)
def test_redistributes_excess_from_capped_sources(spark, scale, targets):
    rows = [
        ("a", 10, 5.0),
        ("b", 90, 1.0),
        ("c", 1000, 1.0),
        ("d", 0, 3.0),
        ("e", 100, None),
    ]
    plan = plan_mix(
        make_df(spark, "source string, source_size int, weight double", rows), scale, 2
    )
    assert [
        target for _, target in collect_sorted(plan, "source", "target")
    ] == pytest.approx(targets)


def test_assigns_weights_round_robin_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources_df = session.range(1000).select(
        F.format_string("%03d", "id").alias("source")
    )
    weighted_rows = collect_sorted(with_cycling_weights(sources_df, [3, 1, 2]))
    assert weighted_rows == [(f"{n:03}", [3, 1, 2][n % 3]) for n in range(1000)]


def test_edge_case_rows_match_expected_plan_and_sampling_rates(either_spark):
    rows = corpus.edge_case_rows()
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(either_spark, rows), *RESULT_COLUMNS
    )
    plan = jobs.build_mix_plan(docs_df)
    assert {row[0]: row[1:3] for row in collect_sorted(plan)} == expected_plan(rows)
    mixed_rows = corpus.collect_records(mix_documents(docs_df, plan, keep_unused=True))
    for (doc_id, text, _, _), input_count in Counter(rows).items():
        doc_rows = [
            row for row in mixed_rows if (row["doc_id"], row["text"]) == (doc_id, text)
        ]
        n_copies = sum(row["copy"] is not None for row in doc_rows) / input_count
        assert n_copies in (
            math.floor(doc_rows[0]["rate"]),
            math.ceil(doc_rows[0]["rate"]),
        )


def test_report_counts_duplicate_rows(spark, tmp_path):
    rows = corpus.edge_case_rows()
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), *RESULT_COLUMNS
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = jobs.source_mix(spark, str(tmp_path))
    assert count_shuffles(report_df) == 0
    report_rows = report_df.collect()
    expected_sizes = Counter(
        (doc_id, len(corpus.words(text))) for doc_id, text, _, _ in rows
    )
    assert Counter(row[:2] for row in report_rows) == expected_sizes
    mixed_rows = corpus.collect_records(
        mix_documents(docs_df, jobs.build_mix_plan(docs_df))
    )
    n_words = sum(len(corpus.words(row["text"])) for row in mixed_rows)
    assert sum(row.taken for row in report_rows) == n_words


def test_large_mix_meets_targets_without_shuffles_or_python_udfs(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "string(least(id % 6, 3)) AS source",
    )
    plan = jobs.build_mix_plan(docs_df)
    mixed_df = mix_documents(docs_df, plan)
    word_counts_df = mixed_df.groupBy("source", "target").agg(
        F.sum(F.col("doc_id") % 7)
    )
    assert all(
        n_words == pytest.approx(target, rel=0.02)
        for _, target, n_words in collect_sorted(word_counts_df)
    )
    assert count_shuffles(mixed_df) == 0
    assert not re.search("Python|Pandas|Arrow|RDD", plan_of(mixed_df))

    def checksum(df) -> int:
        return df.agg(F.bit_xor(F.xxhash64("doc_id", "copy"))).first()[0]

    assert checksum(mixed_df) == checksum(mix_documents(docs_df.repartition(3), plan))
    assert checksum(mixed_df) != checksum(mix_documents(docs_df, plan, seed=1))


def test_empty_input(spark):
    empty_df = corpus.documents(spark, [])
    assert mix_documents(empty_df, jobs.build_mix_plan(empty_df)).isEmpty()


def test_report_matches_expected_plan_on_sample(spark, sample_dir):
    rows = [
        tuple(row.values())[:4]
        for row in corpus.read_sample_table(sample_dir, "documents")
    ]
    plan = expected_plan(rows)
    report_rows = collect_sorted(jobs.source_mix(spark, sample_dir))
    assert [row[:4] for row in report_rows] == [
        (doc_id, len(corpus.words(text)), *plan[source])
        for doc_id, text, _, source in sorted(rows)
    ]
    assert all(
        sampled_size in (0, size, 2 * size)
        for _, size, _, _, sampled_size in report_rows
    )
    total_size = sum(size for size, _ in plan.values())
    assert sum(row[-1] for row in report_rows) == pytest.approx(
        1.5 * total_size, rel=0.05
    )
