"""Analytical queries over the graph's vertices and edges.

If ``warehouse`` is given, the queries read the graph that ``graph_build`` stored there. Otherwise,
the required vertex and edge types are derived from the raw tables at query time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.combine import union_all
from snapweave.operators.graph import (
    check_edge_targets,
    graph_edge_profile,
    graph_edge_rates,
    graph_max_edge_property,
    unpack_properties,
    with_vertex,
)
from snapweave.plans.games import graph_model as model
from snapweave.plans.games.graph_model import GAME, PLAYER, TEAM
from snapweave.sources.warehouse import TableSpec, Warehouse


@dataclass(frozen=True)
class Graph:
    """Reads vertices and edges by type from the warehouse, or derives them from the raw tables."""

    spark: SparkSession
    source_dir: str
    warehouse: str | None = None

    def vertices(self, *types: str) -> DataFrame:
        return self._rows(model.VERTICES, types)

    def edges(self, *types: str) -> DataFrame:
        return self._rows(model.EDGES, types)

    def _rows(self, spec: TableSpec, types: tuple[str, ...]) -> DataFrame:
        if self.warehouse is None:
            return union_all(
                model.derive(self.spark, self.source_dir, spec, types, lists=False)
            )
        return Warehouse(self.spark, self.warehouse).table(spec).read(*types)


def graph_player_max_points(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rank players by maximum points in a single game, grouping players with the same name."""
    graph = Graph(spark, source_dir, warehouse)
    players = graph.vertices(PLAYER.type)
    games_played = graph.edges(model.PLAYS_IN)
    return (
        graph_max_edge_property(players, games_played, "player_name", "pts", "int")
        .withColumnRenamed("pts", "max_points")
        .orderBy(F.desc_nulls_first("max_points"))
    )


def graph_pair_profile(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compare a player's career average to the points scored with or against another player.

    Each pair appears once per edge type, with the higher player ID as the subject.
    """
    graph = Graph(spark, source_dir, warehouse)
    players = graph.vertices(PLAYER.type)
    pairs = graph.edges(*model.PAIR_TYPES)
    profile = graph_edge_profile(
        players, pairs, "player_name", "total_points", "number_of_games"
    )
    return unpack_properties(profile, model.PAIR_PROPERTIES).select(
        "subject_identifier",
        "object_identifier",
        "edge_type",
        F.col("subject_label").alias("player_name"),
        F.col("subject_points").alias("own_points"),
        F.col("subject_average").alias("career_game_point_avg"),
        F.col("object_points").alias("other_players_points"),
        F.col("num_games").alias("number_of_games"),
    )


def graph_team_scoring_rates(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute points per game (truncated) and points per minute for each player and known team."""
    graph = Graph(spark, source_dir, warehouse)
    teams = graph.vertices(TEAM.type)
    player_teams = graph.edges(model.PLAYS_FOR)
    total_props = "total_points", "games_played_for_team", "_total_seconds"
    player_teams = graph_edge_rates(teams, player_teams, "nickname", *total_props)
    player_teams = with_vertex(
        player_teams, "subject", graph.vertices(PLAYER.type), "player_name string"
    )
    return player_teams.select(
        F.col("subject_identifier").cast("bigint").alias("player_id"),
        F.col("object_identifier").cast("bigint").alias("team_id"),
        "player_name",
        F.col("object_label").alias("team"),
        F.col("per_count").alias("avg_points_per_game"),
        F.col("per_minute").alias("avg_points_per_min"),
    )


def graph_integrity_check(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find game and team vertices that are referenced but missing, or have no incoming edges."""
    graph = Graph(spark, source_dir, warehouse)
    edges = graph.edges(model.PLAYS_IN, model.PLAYS_FOR)
    return check_edge_targets(graph.vertices(GAME.type, TEAM.type), edges)


JOBS = (
    graph_player_max_points,
    graph_pair_profile,
    graph_team_scoring_rates,
    graph_integrity_check,
)
