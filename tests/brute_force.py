"""Single-machine reference checks for jobs whose expected results cannot be expressed in SQL.

Each check takes the job's result as a list of dictionaries, and the source directory.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
from pytest import approx

from snapweave.plans.films.costars_sql import ACTOR_COSTAR_EDGES
from snapweave.plans.games.inputs_sql import PLAYER_PAIRS
from snapweave.plans.web.devices_sql import ALL_GRAINS, HITS_WITH_DEVICE
from snapweave.plans.web.growth_sql import ROLLING_ACTIVE_USERS
from snapweave.plans.web.inputs_sql import (
    HITS_CTE,
    EVENT_PAIRS_CTE,
    expand_aggregation_levels,
)
from tests.compare import sql_rows


def _index_by_key(result: list[dict], key_length: int = 1) -> dict:
    rows = [tuple(row.values()) for row in result]
    rows_by_key = {
        row[0] if key_length == 1 else row[:key_length]: row[key_length:]
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _network(nodes_sql: str, edges_sql: str, source_dir: str) -> dict[object, Counter]:
    """Build a weighted, undirected graph as an adjacency map."""
    graph = {node: Counter() for (node,) in sql_rows(nodes_sql, source_dir)}
    for src, dst, weight, *_ in sql_rows(edges_sql, source_dir):
        graph[src][dst] += weight
        graph[dst][src] += weight
    return graph


def _build_costar_graph(source_dir: str) -> dict[str, Counter]:
    return _network(
        "SELECT DISTINCT actorid FROM actor_films", ACTOR_COSTAR_EDGES, source_dir
    )


def build_player_graph(source_dir: str, condition: str = "true") -> dict[int, Counter]:
    edges_sql = f"""
        WITH {PLAYER_PAIRS} SELECT a.player_id AS one, b.player_id AS other, count(*)
        FROM meetings WHERE {condition} GROUP BY ALL
    """
    return _network(
        "SELECT DISTINCT player_id FROM game_details", edges_sql, source_dir
    )


def _shortest_distances(graph: dict, source: object) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node].keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def costar_distance(result: list[dict], source_dir: str) -> None:
    graph = _build_costar_graph(source_dir)
    expected = {}
    ranking_sql = "SELECT actorid FROM actor_films GROUP BY 1 ORDER BY count(DISTINCT filmid) DESC, 1"
    for (source,) in sql_rows(ranking_sql, source_dir)[:1]:
        distances = _shortest_distances(graph, source)
        for actor, neighbours in graph.items():
            predecessors = [
                node
                for node in neighbours
                if actor in distances and distances[node] < distances[actor]
            ]
            expected[actor] = (
                source,
                distances.get(actor),
                min(predecessors, default=None),
            )
    assert _index_by_key(result) == expected


def propagate_labels(graph: dict[object, Counter], passes: int) -> dict:
    """Run label propagation and return each node's label and community size."""
    labels = {node: node for node in graph}
    for _ in range(passes):
        next_labels = {}
        for node, neighbours in graph.items():
            votes = Counter([labels[node]])
            for neighbour, weight in neighbours.items():
                votes[labels[neighbour]] += weight
            next_labels[node] = min((-count, label) for label, count in votes.items())[
                1
            ]
        labels = next_labels
    community_sizes = Counter(labels.values())
    return {node: (label, community_sizes[label]) for node, label in labels.items()}


def costar_communities(result: list[dict], source_dir: str) -> None:
    assert _index_by_key(result) == propagate_labels(
        _build_costar_graph(source_dir), passes=10
    )


def teammate_components(result: list[dict], source_dir: str) -> None:
    graph = build_player_graph(source_dir, "edge_type = 'shares_team_with'")
    expected = {}
    for player in sorted(graph):
        if player not in expected:
            component = _shortest_distances(graph, player)
            expected |= dict.fromkeys(component, (player, len(component)))
    assert _index_by_key(result) == expected


def player_pagerank(result: list[dict], source_dir: str) -> None:
    graph = build_player_graph(source_dir)
    num_nodes = len(graph)
    weights = np.array([[graph[u][v] for v in graph] for u in graph]).reshape(
        num_nodes, num_nodes
    )
    degrees = weights.sum(axis=1)
    uniform = np.ones(num_nodes) / max(num_nodes, 1)
    transitions = np.where(
        degrees[:, None] > 0, weights / np.maximum(degrees, 1)[:, None], uniform
    )
    ranks = np.linalg.solve(np.eye(num_nodes) - 0.85 * transitions.T, 0.15 * uniform)
    expected = {p: (d, approx(r, rel=1e-3)) for p, d, r in zip(graph, degrees, ranks)}
    assert _index_by_key(result) == expected


def page_signup_probability(result: list[dict], source_dir: str) -> None:
    paths_sql = f"""
        WITH {EVENT_PAIRS_CTE} SELECT list(url ORDER BY event_time, url)
        FROM visits WHERE url IS NOT NULL GROUP BY user_id, day
    """
    outgoing = defaultdict(Counter)
    incoming = defaultdict(Counter)
    for (path,) in sql_rows(paths_sql, source_dir):
        for page, next_page in pairwise([*path, None]):
            outgoing[page][next_page] += 1
            incoming[next_page][page] += 1
    index = {page: i for i, page in enumerate(_shortest_distances(incoming, "/signup"))}
    coefficients = np.eye(len(index))
    for page in index.keys() - {"/signup"}:
        for next_page in outgoing[page].keys() & index.keys():
            coefficients[index[page], index[next_page]] -= (
                outgoing[page][next_page] / outgoing[page].total()
            )
    probabilities = dict(
        zip(index, np.linalg.solve(coefficients, np.eye(1, len(index))[0]))
    )
    assert _index_by_key(result) == {
        page: (
            counts.total(),
            approx(counts[None] / counts.total()),
            approx(probabilities.get(page, 0), 1e-3, abs=0),
        )
        for page, counts in outgoing.items()
    }


def _approx_user_count(users: int):
    return approx(users, rel=0.05, abs=2 if users else 0)


def approx_rolling_active_users(result: list[dict], source_dir: str) -> None:
    exact_rows = sql_rows(ROLLING_ACTIVE_USERS, source_dir)
    assert _index_by_key(result) == {
        day: tuple(map(_approx_user_count, counts)) for day, *counts, _ in exact_rows
    }


def approx_dashboard_users(result: list[dict], source_dir: str) -> None:
    exact_sql = f"""
        SELECT aggregation_level, os_type, device_type, browser_type,
            count(*), count(DISTINCT user_id)
        FROM {expand_aggregation_levels(HITS_WITH_DEVICE, ALL_GRAINS)} GROUP BY ALL
    """
    expected = {
        row[:4]: (row[4], _approx_user_count(row[5]))
        for row in sql_rows(exact_sql, source_dir)
    }
    assert _index_by_key(result, 4) == expected


def approx_weekly_retention(result: list[dict], source_dir: str) -> None:
    users_by_week = defaultdict(set)
    for user, day in sql_rows(
        f"WITH {HITS_CTE} SELECT DISTINCT user_id, day FROM hits", source_dir
    ):
        users_by_week[day - timedelta(days=day.weekday())].add(user)
    expected = {}
    for base_week, later_week in combinations(sorted(users_by_week), 2):
        tolerance = max(
            2, 0.04 * len(users_by_week[base_week] | users_by_week[later_week])
        )
        returning_users = approx(
            len(users_by_week[base_week] & users_by_week[later_week]), abs=tolerance
        )
        expected[base_week, later_week] = (
            _approx_user_count(len(users_by_week[base_week])),
            returning_users,
        )
    assert _index_by_key(result, 2) == expected
    assert all(0 <= row["returning_users"] <= row["base_users"] for row in result)


def approx_time_to_signup(result: list[dict], source_dir: str) -> None:
    sorted_durations_sql = f"""
        WITH {EVENT_PAIRS_CTE}
        SELECT url, list_sort(list(wait)) FROM (
            SELECT url, (epoch_us(min(dest_time)) - epoch_us(event_time)) / 1e6 AS wait
            FROM pairs WHERE dest_url = '/signup' GROUP BY user_id, url, event_time
        ) GROUP BY url
    """
    durations = dict(sql_rows(sorted_durations_sql, source_dir))
    estimates = _index_by_key(result)
    assert estimates.keys() == durations.keys()
    for url, (count, *quantiles) in estimates.items():
        assert count == len(durations[url])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count))
            assert (
                durations[url][min_rank - 1] <= estimate <= durations[url][max_rank - 1]
            )


def approx_hot_keys(result: list[dict], source_dir: str) -> None:
    columns = ("user_id", "device_id", "url")
    hits = sql_rows(f"SELECT {', '.join(columns)} FROM web_events", source_dir)
    counts = Counter(
        (name, str(value))
        for row in hits
        for name, value in zip(columns, row)
        if value is not None
    )
    estimates = _index_by_key(result, 2)
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(hits)
    } <= estimates.keys()
    for key, (estimate,) in estimates.items():
        assert counts[key] >= 0.008 * len(hits)
        assert abs(estimate - counts[key]) <= 0.002 * len(hits)


def _assert_deterministic_columns(
    result: list[dict], sql: str, source_dir: str
) -> None:
    """Assert that all columns except the last (the model output) match the SQL result."""
    assert Counter(tuple(row.values())[:-1] for row in result) == Counter(
        sql_rows(sql, source_dir)
    )


def area_under_curve(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    rank_bounds = [
        np.searchsorted(np.sort(negatives), positives, side)
        for side in ("left", "right")
    ]
    return float(np.mean(rank_bounds) / len(negatives))


def _assert_predictive(result: list[dict], min_area: float, max_bias: float) -> None:
    labels, scores = (
        np.array([list(row.values())[i] for row in result]) for i in (-2, -1)
    )
    assert all(0 <= score <= 1 for score in scores)
    if min(labels.sum(), len(labels) - labels.sum()) >= 100:
        assert area_under_curve(scores[labels], scores[~labels]) >= min_area
        assert abs(scores.mean() - labels.mean()) <= max_bias


def churn_prediction(result: list[dict], source_dir: str) -> None:
    labels_sql = f"""
        WITH {HITS_CTE} SELECT user_id, NOT bool_or(day BETWEEN '2023-01-25' AND '2023-01-31')
        FROM hits GROUP BY user_id HAVING bool_or(day BETWEEN '2022-12-26' AND '2023-01-24')
    """
    _assert_deterministic_columns(result, labels_sql, source_dir)
    _assert_predictive(result, min_area=0.80, max_bias=0.08)


def signup_propensity(result: list[dict], source_dir: str) -> None:
    labels_sql = f"""
        WITH {HITS_CTE} SELECT user_id, day, min(event_time),
            coalesce(max(event_time) FILTER (url = '/signup') > min(event_time), false)
        FROM hits WHERE day >= '2023-01-18' GROUP BY ALL
    """
    _assert_deterministic_columns(result, labels_sql, source_dir)
    _assert_predictive(result, min_area=0.68, max_bias=0.04)


def next_season_points_forecast(result: list[dict], source_dir: str) -> None:
    points_sql = """
        SELECT player_name, arg_max(pts, season) FILTER (season < 2022) AS last_pts,
            max(pts) FILTER (season = 2022)
        FROM player_seasons GROUP BY player_name HAVING last_pts IS NOT NULL
    """
    _assert_deterministic_columns(result, points_sql, source_dir)
    assert all(0 <= row["predicted_pts"] < math.inf for row in result)
    holdout_rows = [
        tuple(row.values())[1:] for row in result if row["actual_pts"] is not None
    ]
    if len(holdout_rows) >= 100:
        baseline, actual, predicted = np.array(holdout_rows).T
        rmse_ratio = np.linalg.norm(predicted - actual) / np.linalg.norm(
            baseline - actual
        )
        assert rmse_ratio <= (0.93 if len(holdout_rows) >= 1000 else 1.05)


def user_activity_segments(result: list[dict], source_dir: str) -> None:
    bit_exprs = ", ".join(
        f"max((day = '2023-01-{day:02}')::INT)" for day in range(30, 0, -1)
    )
    activity_sql = f"WITH {HITS_CTE} SELECT user_id, concat({bit_exprs}) AS bits FROM hits GROUP BY 1"
    _assert_deterministic_columns(
        result, f"FROM ({activity_sql}) WHERE contains(bits, '1')", source_dir
    )
    segment_by_bits = {row["bits"]: row["segment"] for row in result}
    assert all(row["segment"] == segment_by_bits[row["bits"]] for row in result)
    assert all(0 <= row["segment"] < 6 for row in result)
    if len(result) >= 500:
        features = np.array([list(map(int, row["bits"])) for row in result])
        segments = np.array([row["segment"] for row in result])
        assert set(segments) == set(range(6))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(6)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(features)), segments]
        assert (
            assigned_sq_distances.sum()
            <= 0.75 * ((features - features.mean(axis=0)) ** 2).sum()
        )
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95


def player_graph_embeddings(result: list[dict], source_dir: str) -> None:
    players_sql = "SELECT player_id, max(player_name) FROM game_details GROUP BY 1"
    players = sql_rows(players_sql, source_dir)
    assert Counter((row["player_id"], row["player_name"]) for row in result) == Counter(
        players
    )
    assert all(np.linalg.norm(row["embedding"]) == approx(1) for row in result)


def similar_players(result: list[dict], source_dir: str) -> None:
    ranking_sql = (
        "SELECT player_id FROM game_details GROUP BY 1 ORDER BY sum(pts) DESC, 1"
    )
    players = [player for (player,) in sql_rows(ranking_sql, source_dir)]
    assert len({row["player_id"] for row in result} & set(players[1:])) == len(
        players[1:11]
    )
    assert all(row["similar_to"] == players[0] for row in result)
    assert all(
        row["similarity"] >= next_row["similarity"]
        for row, next_row in pairwise(result)
    )
