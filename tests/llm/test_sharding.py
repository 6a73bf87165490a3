"""Tests for weighted shard assignment, rebalancing, slot numbering and file round trips."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapweave.llm import jobs, sharding
from snapweave.llm.sharding import assign_shards, rendezvous_shard, write_shards
from snapweave.settings import BYTES_PER_FILE, ROWS_PER_PART
from tests.compare import plan_of, collect_sorted
from tests.llm import corpus

NUM_KEYS = 60_000


def assert_contiguous_slots(assignments: Iterable[tuple[int, int]]) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def _shard_transition_fractions(
    spark, old_weights: list[float], new_weights: list[float]
) -> dict[tuple, float]:
    """Return the fraction of keys for each (old shard, new shard) pair."""
    shard_cols = rendezvous_shard("id", old_weights).alias("old"), rendezvous_shard(
        "id", new_weights
    ).alias("new")
    counts_df = spark.range(NUM_KEYS).select(*shard_cols).groupBy("old", "new").count()
    return {
        (old, new): count / NUM_KEYS for old, new, count in collect_sorted(counts_df)
    }


def _uniform(doc_id: int, *shard: int) -> float:
    """Hash to a uniform value in (0, 1), using Spark's xxhash64 of a bigint and then an int."""
    digest = xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    for shard_id in shard:
        digest = xxh64_intdigest(shard_id.to_bytes(4, "little"), digest)
    return ((digest >> 12) + 0.5) / 2**52


def test_shards_and_slots_match_reference_rendezvous_hashing(either_spark):
    weights = [1, 2.5, 0, 1]
    ids_by_shard = defaultdict(list)
    for doc_id in sorted(range(200), key=_uniform):
        scores = [
            weight / -math.log(_uniform(doc_id, n)) for n, weight in enumerate(weights)
        ]
        ids_by_shard[scores.index(max(scores))].append(doc_id)
    sharded_df = assign_shards(
        corpus.documents_from_texts(either_spark, ["text"] * 200), weights
    )
    expected = [
        (shard, *entry)
        for shard, ids in ids_by_shard.items()
        for entry in enumerate(ids)
    ]
    assert collect_sorted(sharded_df, "shard", "slot", "doc_id") == sorted(expected)


def test_partition_size_is_bounded_in_bytes(spark):
    session = spark.newSession()
    session.conf.set(BYTES_PER_FILE.name, 20_000)
    sharded_df = assign_shards(
        corpus.documents_from_texts(session, ["x" * 1000] * 600), [1, 1]
    )
    assert (
        max(
            Counter(
                sharded_df.select(F.spark_partition_id(), "slot").toArrow()[0]
            ).values()
        )
        < 40
    )


def test_adding_shard_moves_only_its_weighted_share_of_keys(spark):
    expected = {(0, 0): 1 / 5, (1, 1): 3 / 5, (0, 2): 1 / 20, (1, 2): 3 / 20}
    assert _shard_transition_fractions(spark, [1, 3], [1, 3, 1]) == pytest.approx(
        expected, abs=0.01
    )


def test_removing_shard_reassigns_only_its_keys(spark):
    expected = {(1, 1): 1 / 3, (2, 2): 1 / 3, (0, 1): 1 / 6, (0, 2): 1 / 6}
    assert _shard_transition_fractions(spark, [1, 1, 1], [0, 1, 1]) == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_edge_case_rows_round_trip_through_files(either_spark, tmp_path):
    rows = corpus.edge_case_rows() + [
        (None, f"no id {n % 15}", None, None) for n in range(30)
    ]
    edge_case_df = corpus.with_conflicting_columns(
        corpus.documents(either_spark, rows), "shard", "slot", "stripe"
    )
    stored = corpus.collect_records(
        write_shards(edge_case_df, str(tmp_path / "shards"), [1, 2, 1])
    )
    assert Counter(tuple(row.values())[:4] for row in stored) == Counter(rows)
    assert len({(row["doc_id"], row["shard"]) for row in stored}) == len(
        {row[0] for row in rows}
    )
    assert_contiguous_slots((row["shard"], row["slot"]) for row in stored)


def test_slots_do_not_depend_on_partition_size(spark, strained_spark):
    texts = [str(i) for i in range(300)]
    baseline, striped = (
        collect_sorted(
            assign_shards(corpus.documents_from_texts(session, texts), [1, 1])
        )
        for session in (spark, strained_spark)
    )
    assert baseline == striped


def test_skips_broadcast_when_stripe_count_exceeds_threshold(
    strained_spark, monkeypatch
):
    documents_df = corpus.documents_from_texts(
        strained_spark, [str(i) for i in range(300)]
    )
    expected = collect_sorted(assign_shards(documents_df, [1, 1]))
    monkeypatch.setattr(sharding, "BROADCAST_ROWS", 10)
    sharded_df = assign_shards(documents_df, [1, 1])
    assert "Broadcast" not in plan_of(sharded_df)
    assert collect_sorted(sharded_df) == expected


@pytest.mark.parametrize(
    ("key", "doc_id", "text"),
    [("source", "id", "id"), ("doc_id", "bigint(NULL)", "id"), ("doc_id", "1", "1")],
    ids=["one key", "no ids", "one row over and over"],
)
def test_skewed_shard_is_numbered_across_multiple_partitions(spark, key, doc_id, text):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(ROWS_PER_PART.name, 1000)
    columns = f"{doc_id} AS doc_id", f"string({text}) AS text", "'hot' AS source"
    documents_df = session.range(0, 20_000, numPartitions=50).selectExpr(*columns)
    sharded_df = assign_shards(documents_df, [1] * 8, key)
    rows = collect_sorted(sharded_df.select("shard", "slot", F.spark_partition_id()))
    assert_contiguous_slots(row[:2] for row in rows)
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 5


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(
        corpus.documents(spark, []), str(tmp_path / "shards"), [1]
    ).isEmpty()


def test_shard_report_on_sample_data(spark, sample_dir):
    report = jobs.document_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in report) == sorted(
        (
            row["doc_id"],
            len(row["text"].encode()) + 16,
            zlib.crc32(row["text"].encode()),
        )
        for row in corpus.read_sample_table(sample_dir, "documents")
    )
    assert {row.shard for row in report} == set(range(40))
    assert {row.grown_shard for row in report if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots((row.shard, row.slot) for row in report)
