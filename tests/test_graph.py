"""Tests for the property graph on a small example and graph algorithms on difficult topologies."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations, product

import numpy as np
import pytest

from snapweave.operators.network.absorption import reach_probabilities
from snapweave.operators.network.communities import label_propagation
from snapweave.operators.network.components import connected_components
from snapweave.operators.network.distances import shortest_distances
from snapweave.operators.network.triangles import triangle_counts
from snapweave.plans.games.embeddings import player_graph_embeddings, similar_players
from snapweave.plans.games.graph_model import pair_edges, player_vertices
from snapweave.plans.games.graph_queries import graph_team_scoring_rates
from snapweave.scratch import materialize
from snapweave.sources.raw import SCHEMAS
from tests.brute_force import area_under_curve, build_player_graph, propagate_labels
from tests.compare import collect_sorted, sql_rows
from tests.tables import make_df, write_tables

GAME_DETAILS = [
    (game, team, f"T{team}", player, f"Player {player}", None, minutes, pts, None)
    for game, player, team, pts, minutes in [
        (1, 1, 10, 10, "30:30"),
        (1, 1, 10, 10, "30:30"),
        (1, 2, 10, 5, "10"),
        (1, 3, 20, None, None),
        (2, 1, 10, 15, "19:30"),
        (2, 3, 20, 8, "0:00"),
    ]
]


def test_properties_are_json_with_nulls_and_lists(spark):
    details = make_df(spark, SCHEMAS["game_details"], GAME_DETAILS)
    assert collect_sorted(player_vertices(details))[0] == (
        "1",
        "player",
        '{"player_name":"Player 1","number_of_games":3,"total_points":35,"teams":[10]}',
    )
    columns = ["subject_identifier", "object_identifier", "edge_type", "properties"]
    assert collect_sorted(pair_edges(details), *columns) == [
        (
            "2",
            "1",
            "shares_team_with",
            '{"num_games":1,"subject_points":5,"object_points":10}',
        ),
        (
            "3",
            "1",
            "plays_against",
            '{"num_games":2,"subject_points":8,"object_points":25}',
        ),
        (
            "3",
            "2",
            "plays_against",
            '{"num_games":1,"subject_points":null,"object_points":5}',
        ),
    ]


def test_scoring_rates(spark, tmp_path):
    teams = [(team, None, "Owls", "Easton", None, None) for team in (10, 10, 20)]
    source_dir = write_tables(tmp_path, game_details=GAME_DETAILS, teams=teams)
    rates = graph_team_scoring_rates(spark, source_dir)
    columns = ["player_id", "avg_points_per_game", "avg_points_per_min"]
    assert collect_sorted(rates, *columns) == [(1, 12, 0.5), (2, 5, 0.5), (3, 4, None)]


def test_connected_components_on_long_chain(spark):
    nodes = spark.range(302).toDF("node")
    edges = spark.range(300).selectExpr("id AS node", "id + 1 AS other")
    assert collect_sorted(connected_components(nodes, edges)) == [
        *((node, 0, 301) for node in range(301)),
        (301, 301, 1),
    ]


@pytest.mark.parametrize("passes", [1, 3])
def test_label_propagation_on_large_overlapping_groups(strained_spark, passes):
    rng = random.Random(passes)
    groups = [
        rng.sample(range(start, start + 9), rng.choice([2, 3, 4, 4, 5, 6]))
        for start in range(0, 300, 2)
    ]
    groups += groups[::3]
    edge_weights = defaultdict(Counter)
    for members in groups:
        for src, dst in permutations(members, 2):
            edge_weights[src][dst] += 1
    rows = [(node, group) for group, members in enumerate(groups) for node in members]
    labels = label_propagation(
        make_df(strained_spark, "node int, team int", rows), "team", passes
    )
    assert {row[0]: row[1:] for row in collect_sorted(labels)} == propagate_labels(
        edge_weights, passes
    )


def test_label_propagation_on_clique_with_billions_of_edges(spark):
    members = spark.range(100_000).selectExpr("id AS node", "0 AS film")
    communities = label_propagation(members, "film", passes=1).drop("node").distinct()
    assert collect_sorted(communities) == [(0, 100_000)]


def test_triangle_counts_on_large_overlapping_groups_with_changing_names(
    strained_spark,
):
    rng = random.Random(1)
    rows = [
        (node, rng.choice("abcd"), team)
        for team in range(0, 200, 3)
        for node in rng.sample(range(team, team + 12), rng.choice([2, 3, 3, 5, 9]))
    ]
    adjacency = {node: set() for node in range(212)}
    for (src, src_name, src_team), (dst, dst_name, dst_team) in permutations(rows, 2):
        if src_team == dst_team and src_name != dst_name:
            adjacency[src].add(dst)
    members = make_df(strained_spark, "node bigint, name string, team int", rows)
    counts = triangle_counts(strained_spark.range(212).toDF("node"), members, ["team"])
    assert collect_sorted(counts, "node", "degree", "triangles") == [
        (
            node,
            len(neighbours),
            sum(b in adjacency[a] for a, b in combinations(neighbours, 2)),
        )
        for node, neighbours in adjacency.items()
    ]


def test_triangle_counts_on_clique_with_billions_of_edges(spark):
    members = spark.range(100_000).selectExpr(
        "id AS node", "string(id) AS name", "0 AS team"
    )
    counts = (
        triangle_counts(members.select("node"), members, ["team"])
        .drop("node")
        .distinct()
    )
    assert collect_sorted(counts) == [(99_999, 99_999 * 99_998 // 2, 1.0)]


def test_reach_probabilities_with_bot_cycle_rare_path_and_dead_end(spark):
    transitions = [
        ("ping", "pong", 10**9),
        ("pong", "ping", 10**9),
        ("pong", "a", 1),
        ("pong", None, 1),
    ]
    transitions += [
        ("a", "b", 1),
        ("a", None, 999),
        ("b", "goal", 1),
        ("b", None, 999),
        ("b", "b", 5),
    ]
    transitions += [
        ("dead", "end", 500),
        ("end", "dead", 499),
        ("end", None, 1),
        ("goal", "dead", 1),
    ]
    df = make_df(spark, "step string, next_step string, n_moves bigint", transitions)
    probabilities = dict(
        collect_sorted(reach_probabilities(df, "goal"), "step", "probability")
    )
    expected = {
        "goal": 1,
        "b": 1e-3,
        "a": 1e-6,
        "pong": 5e-7,
        "ping": 5e-7,
        "dead": 0,
        "end": 0,
    }
    assert probabilities == pytest.approx(expected, rel=1e-3, abs=0)


def test_reach_probabilities_on_long_chain(spark):
    pages = [f"page {number}" for number in range(250)]
    transitions = [
        (page, next_page, 99) for page, next_page in pairwise([*pages, "goal"])
    ]
    transitions += [(page, None, 1) for page in [*pages, "goal"]]
    df = make_df(spark, "step string, next_step string, n_moves bigint", transitions)
    probabilities = dict(
        collect_sorted(reach_probabilities(df, "goal"), "step", "probability")
    )
    expected = {
        page: 0.99**distance for distance, page in enumerate(["goal", *reversed(pages)])
    }
    assert probabilities == pytest.approx(expected, rel=1e-3)


def _collect_reach_probabilities(spark, walk: list[str | None]) -> dict[str, float]:
    transitions = [
        (*edge, count) for edge, count in Counter(pairwise(walk)).items() if edge[0]
    ]
    df = make_df(spark, "step string, next_step string, n_moves bigint", transitions)
    return dict(collect_sorted(reach_probabilities(df, "goal"), "step", "probability"))


def test_reach_probabilities_on_random_walk_over_thousands_of_pages(spark):
    walk = random.Random(0).choices(
        [f"page {number}" for number in range(2000)], k=20_000
    )
    expected = dict.fromkeys([*walk, "goal"], 1)
    assert _collect_reach_probabilities(spark, [*walk, "goal", None]) == pytest.approx(
        expected, rel=1e-3
    )


def test_reach_probabilities_on_bidirectional_chain(spark):
    pages = [str(number) for number in range(1, 300)]
    probabilities = _collect_reach_probabilities(
        spark, [*pages, "goal", *reversed(pages), None]
    )
    expected = {"goal": 1} | {page: int(page) / 300 for page in pages}
    assert probabilities == pytest.approx(expected, rel=1e-3)


def test_reach_probabilities_keep_relative_accuracy_below_machine_epsilon(spark):
    layers = [
        ["goal"] * 3,
        *([f"{depth}{suffix}" for suffix in "abc"] for depth in range(1, 8)),
    ]
    transitions = [(page, None, 29_997) for layer in layers[1:] for page in layer]
    for dst_layer, layer in pairwise(layers):
        transitions += [
            (*edge, count) for edge, count in Counter(product(layer, dst_layer)).items()
        ]
    df = make_df(spark, "step string, next_step string, n_moves bigint", transitions)
    probabilities = dict(
        collect_sorted(reach_probabilities(df, "goal"), "step", "probability")
    )
    assert probabilities == pytest.approx(
        {page: 1e-4 ** int(page[0]) for page in probabilities}, 1e-3, abs=0
    )


def test_shortest_distances_on_chain_attached_to_large_clique(spark):
    clique = spark.range(50_000).selectExpr("id AS node", "-1 AS film")
    chain = spark.range(40).selectExpr(
        "49999 + (id + 1) div 2 AS node", "id div 2 AS film"
    )
    source = spark.range(1).toDF("node")
    distances = shortest_distances(materialize(clique.union(chain)), "film", source)
    assert collect_sorted(distances.groupBy("distance", "via").count()) == [
        (0, None, 1),
        (1, 0, 49_999),
        *((step + 2, 49_999 + step, 1) for step in range(20)),
    ]


def test_similar_players_returns_nearest_stored_embeddings(
    spark, sample_dir, empty_dir, warehouse
):
    embeddings = player_graph_embeddings(spark, sample_dir, warehouse=warehouse)
    vectors = dict(collect_sorted(embeddings, "player_id", "embedding"))
    result = similar_players(spark, empty_dir, warehouse=warehouse).collect()
    query_vector = vectors.pop(result[0].similar_to)
    nearest = sorted(
        vectors, key=lambda player: (-np.dot(vectors[player], query_vector), player)
    )[:10]
    assert [(row.player_id, row.similarity) for row in result] == [
        (player, pytest.approx(np.dot(vectors[player], query_vector)))
        for player in nearest
    ]


def test_embeddings_predict_links_in_held_out_games(spark, sample_dir, tmp_path):
    tables = {
        "game_details": sql_rows("FROM game_details WHERE game_id % 3 > 0", sample_dir),
        "games": sql_rows("FROM games", sample_dir),
    }
    training_dir = write_tables(tmp_path, **tables)
    vectors = dict(
        collect_sorted(
            player_graph_embeddings(spark, training_dir), "player_id", "embedding"
        )
    )
    training_graph = build_player_graph(training_dir)
    full_graph = build_player_graph(sample_dir)
    candidate_pairs = [
        (a, b) for a, b in combinations(vectors, 2) if b not in training_graph[a]
    ]
    similarity = np.array([np.dot(vectors[a], vectors[b]) for a, b in candidate_pairs])
    is_held_out_edge = np.array([b in full_graph[a] for a, b in candidate_pairs])
    assert (
        area_under_curve(similarity[is_held_out_edge], similarity[~is_held_out_edge])
        > 0.8
    )
