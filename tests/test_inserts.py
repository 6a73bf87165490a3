"""Tests for the Bloom filter, key conflict detection and conflict-checked inserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapweave.operators import key_clashes
from snapweave.operators.bloom import BloomFilter
from snapweave.plans.games.graph_inserts import GUARDED_EDGES, graph_guarded_insert
from snapweave.scratch import materialize
from snapweave.sources.inserts import insert_if_no_conflicts
from snapweave.sources.warehouse import ConstraintViolation, TableSpec, Warehouse
from tests.compare import (
    assert_matches_sql,
    expected_sql,
    collect_sorted,
    count_shuffles,
    sql_rows,
)
from tests.tables import get_file_mtimes, make_df

ITEMS = TableSpec(
    "items",
    "id int, tag string, kind string",
    partition_by=("kind",),
    key=("id", "tag", "kind"),
    nullable_key=("tag",),
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members = spark.range(0, 200_000, 10)
    all_ids = spark.range(200_000)
    bloom = BloomFilter.of(members, ["id"], 20_000)
    candidates = bloom.candidates(all_ids)
    assert count_shuffles(candidates) == 0
    assert candidates.where(F.col("id") % 10 == 0).count() == 20_000
    assert (
        20_000
        <= candidates.count()
        == 200_000 - bloom.strangers(all_ids).count()
        < 20_400
    )
    with pytest.raises(TypeError, match="to hash"):
        bloom.candidates(all_ids.select(F.col("id").cast("int")))


def test_existing_key_scan_returns_only_candidates(strained_spark):
    incoming = materialize(strained_spark.range(99_990, 105_000))
    existing = strained_spark.range(100_000)
    assert 10 <= key_clashes.find_candidate_keys(incoming, existing, ["id"]).count < 300


@pytest.mark.parametrize("most_blocks", [1, 1000])
def test_key_conflicts_match_intersection_regardless_of_filter_saturation(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr("snapweave.operators.bloom.BROADCAST_ROWS", most_blocks)
    tag = F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("tag")
    incoming = spark.range(0, 30_000, 7).select("id", tag)
    existing = spark.range(0, 60_000, 3).select((F.col("id") % 20_002).alias("id"), tag)
    conflicts = key_clashes.find_key_conflicts(
        materialize(incoming), existing, ["id", "tag"]
    )
    assert conflicts.count > 0
    assert collect_sorted(conflicts.rows) == collect_sorted(
        incoming.intersect(existing)
    )


def test_insert_accepts_or_rejects_entire_batch(spark, warehouse):
    table = Warehouse(spark, warehouse).table(ITEMS)

    def insert(*rows: tuple, key=()):
        return insert_if_no_conflicts(table, make_df(spark, ITEMS.schema, rows), key)

    table.publish(make_df(spark, ITEMS.schema, [(1, None, "a"), (2, "x", "a")]))
    assert insert((3, "x", "a"), (1, None, "b")).accepted
    mtimes_before = get_file_mtimes(warehouse)
    rejected = insert((1, None, "a"), (3, "x", "a"), (4, "x", "a"))
    assert collect_sorted(rejected.outcomes(), "id", "already_stored", "inserted") == [
        (1, True, False),
        (3, True, False),
        (4, False, False),
    ]
    assert collect_sorted(insert((2, "y", "c"), key=["id"]).clashes.rows) == [(2,)]
    with pytest.raises(ConstraintViolation, match="repeated key"):
        insert((5, "x", "a"), (6, "x", "a"), (5, "x", "a"))
    assert get_file_mtimes(warehouse) == mtimes_before
    assert collect_sorted(table.read(), "id", "kind") == [
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "a"),
    ]


def test_graph_guarded_insert_resets_to_baseline_games_on_rerun(
    spark, awkward_dir, warehouse
):
    graph_guarded_insert(spark, awkward_dir, warehouse=warehouse)
    rerun_result = graph_guarded_insert(spark, awkward_dir, warehouse=warehouse)
    assert_matches_sql(rerun_result, expected_sql(graph_guarded_insert), awkward_dir)
    player_games = sql_rows(
        "SELECT DISTINCT player_id, game_id FROM game_details", awkward_dir
    )
    assert Warehouse(spark, warehouse).table(GUARDED_EDGES).read(
        "plays_in"
    ).count() == len(player_games)
