"""Property graph model: the vertex and edge types and how each is built from the raw tables."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.text import join_with_commas, duration_seconds
from snapweave.operators.graph import (
    Endpoint,
    edges_cooccurrence,
    edges_membership,
    edges_participation,
    vertices_from_dimension,
    vertices_from_facts,
    vertices_from_rows,
)
from snapweave.plans.games.inputs import winning_team
from snapweave.sources.raw import read_source
from snapweave.sources.warehouse import TableSpec, graph_table_specs

PLAYER = Endpoint("player", "player_id")
GAME = Endpoint("game", "game_id")
TEAM = Endpoint("team", "team_id")

# Allowed vertex and edge labels.
VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team_with", "plays_in", "plays_for")
PLAYS_AGAINST, SHARES_TEAM_WITH, PLAYS_IN, PLAYS_FOR = EDGE_TYPES
PAIR_TYPES = (PLAYS_AGAINST, SHARES_TEAM_WITH)

# Schemas for parsing the JSON properties of each vertex and edge type.
GAME_PROPERTIES = "pts_home int, pts_away int, winning_team bigint"
PLAYER_PROPERTIES = "player_name string, number_of_games bigint, total_points bigint, teams array<bigint>"
TEAM_PROPERTIES = (
    "abbreviation string, nickname string, city string, arena string, year_founded int"
)
PLAYS_IN_PROPERTIES = (
    "start_position string, pts int, team_id bigint, team_abbreviation string"
)
PAIR_TOTALS = ("num_games", "subject_points", "object_points")
PAIR_PROPERTIES = ", ".join(f"{name} bigint" for name in PAIR_TOTALS)
PLAYS_FOR_PROPERTIES = """
    total_points bigint, total_assists bigint, games_played_for_team bigint,
    total_min_played_for_team double, list_of_games string, _total_seconds decimal(38,9)
"""

VERTICES, EDGES = graph_table_specs("", VERTEX_TYPES, EDGE_TYPES)


def game_vertices(games: DataFrame) -> DataFrame:
    """Build game vertices with the score and winning team."""
    return vertices_from_rows(
        games,
        GAME,
        pts_home="pts_home",
        pts_away="pts_away",
        winning_team=winning_team(),
    )


def player_vertices(details: DataFrame, lists: bool = True) -> DataFrame:
    """Build player vertices with career totals. Unlike edge totals, these count duplicate rows."""
    return vertices_from_facts(
        details,
        PLAYER,
        player_name=F.max("player_name"),
        number_of_games=F.count("*"),
        total_points=F.sum("pts"),
        teams=F.when(F.lit(lists), F.sort_array(F.collect_set("team_id"))),
    )


def team_vertices(teams: DataFrame) -> DataFrame:
    """Build team vertices, prefixing ``nickname`` with the city."""
    return vertices_from_dimension(
        teams,
        TEAM,
        abbreviation="abbreviation",
        nickname=F.concat("city", F.lit(" "), "nickname"),
        city="city",
        arena="arena",
        year_founded="yearfounded",
    )


def plays_in_edges(details: DataFrame) -> DataFrame:
    """Build player-to-game edges with box-score fields as properties."""
    properties = {
        name: name for name in ("start_position", "pts", "team_id", "team_abbreviation")
    }
    return edges_participation(details, PLAYER, PLAYS_IN, GAME, **properties)


def pair_edges(details: DataFrame) -> DataFrame:
    """Build teammate and opponent edges between differently named players in the same game.

    A pair can have one edge of each type. If either team abbreviation is null, the players are
    treated as opponents.
    """
    is_same_team = F.col("a.team_abbreviation") == F.col("b.team_abbreviation")
    return edges_cooccurrence(
        details,
        context="game_id",
        vertex=PLAYER,
        fields=["player_name", "team_abbreviation", "pts"],
        edge_type=F.when(is_same_team, SHARES_TEAM_WITH).otherwise(PLAYS_AGAINST),
        where=F.col("a.player_name") != F.col("b.player_name"),
        num_games=F.count("*"),
        subject_points=F.sum("a.pts"),
        object_points=F.sum("b.pts"),
    )


def plays_for_edges(details: DataFrame, lists: bool = True) -> DataFrame:
    """Build player-to-team edges with totals. ``_total_seconds`` holds the exact playing time."""
    total_seconds = F.sum(duration_seconds("min_played"))
    return edges_membership(
        details,
        PLAYER,
        PLAYS_FOR,
        TEAM,
        context="game_id",
        games_played_for_team=F.count("*"),
        total_points=F.sum("pts"),
        total_assists=F.sum("ast"),
        list_of_games=F.when(
            F.lit(lists), join_with_commas(F.sort_array(F.collect_list("game_id")))
        ),
        total_min_played_for_team=total_seconds.cast("double") / 60,
        _total_seconds=total_seconds,
    )


def derive(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    kinds: Collection[str],
    lists: bool = True,
) -> list[DataFrame]:
    """Build the requested ``VERTICES`` or ``EDGES`` types from the raw tables.

    Each type appears in only one of the returned DataFrames. If ``lists`` is false, the team and
    game list properties are null and their aggregations are skipped.
    """
    builders = [
        ({GAME.type}, "games", game_vertices),
        ({PLAYER.type}, "game_details", partial(player_vertices, lists=lists)),
        ({TEAM.type}, "teams", team_vertices),
        ({PLAYS_IN}, "game_details", plays_in_edges),
        (set(PAIR_TYPES), "game_details", pair_edges),
        ({PLAYS_FOR}, "game_details", partial(plays_for_edges, lists=lists)),
    ]
    # Filter out only known types, so that unexpected ones still reach label validation.
    type_col = F.col(spec.partition_by[0])
    return [
        build(read_source(spark, source_dir, source)).where(
            ~type_col.isin(*types.difference(kinds))
        )
        for types, source, build in builders
        if types.intersection(kinds)
    ]
