"""Network analysis of players who appeared in the same games.

As with the graph's pair edges, players are linked only if their names are non-null and different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.combine import union_all
from snapweave.operators.network.components import connected_components
from snapweave.operators.network.pagerank import pagerank
from snapweave.operators.network.triangles import triangle_counts
from snapweave.operators.skew import lookup_join
from snapweave.plans.games.inputs import read_box_scores
from snapweave.scratch import materialize
from snapweave.sources.raw import read_source

_GAME_TEAM_KEY = ["game_id", "team_abbreviation"]


def _players(spark: SparkSession, source_dir: str) -> DataFrame:
    details = read_source(spark, source_dir, "game_details")
    return details.select(F.col("player_id").alias("node")).distinct()


def _read_team_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each player's team per game, materialized because every job scans it several times."""
    box_scores = read_box_scores(spark, source_dir).where(
        F.col("player_name").isNotNull()
    )
    return materialize(
        box_scores.select(
            F.col("player_id").alias("node"), "player_name", *_GAME_TEAM_KEY
        )
    ).rows


def teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    rosters = _read_team_memberships(spark, source_dir).where(
        F.col("team_abbreviation").isNotNull()
    )
    # A roster with at least two distinct names is connected, so one edge per player is enough.
    names_differ = F.min("player_name") != F.max("player_name")
    hubs = (
        rosters.groupBy(*_GAME_TEAM_KEY)
        .agg(F.min("node").alias("other"), names_differ.alias("connected"))
        .where("connected")
        .select(*_GAME_TEAM_KEY, "other")
    )
    edges = lookup_join(rosters, hubs, _GAME_TEAM_KEY).select("node", "other")
    components = connected_components(_players(spark, source_dir), edges)
    return components.withColumnRenamed("node", "player_id")


def teammate_triangles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each player's triangle count and clustering coefficient in the teammate graph."""
    rosters = _read_team_memberships(spark, source_dir).where(
        F.col("team_abbreviation").isNotNull()
    )
    memberships = rosters.withColumnRenamed("player_name", "name")
    counts = triangle_counts(_players(spark, source_dir), memberships, _GAME_TEAM_KEY)
    return counts.withColumnRenamed("node", "player_id")


def player_pagerank(
    spark: SparkSession,
    source_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute player PageRank, weighting edges by games shared as teammates or opponents."""
    appearances = _read_team_memberships(spark, source_dir).drop("team_abbreviation")
    game_name_key = ["game_id", "player_name"]
    duplicate_names = (
        appearances.groupBy(*game_name_key).count().where(F.col("count") > 1)
    )
    # Each game links all of its players; negative-weight groups cancel the same-name edges.
    game_memberships = appearances.withColumns(
        {"player_name": F.lit(""), "weight": F.lit(1)}
    )
    same_name_players = lookup_join(
        appearances, duplicate_names, game_name_key, "left_semi"
    )
    memberships = union_all(
        [game_memberships, same_name_players.withColumn("weight", F.lit(-1))]
    )
    players = _players(spark, source_dir)
    ranks = pagerank(
        players, memberships, [*game_name_key, "weight"], damping, tolerance
    )
    return ranks.withColumnsRenamed({"node": "player_id", "degree": "weighted_degree"})


JOBS = (teammate_components, teammate_triangles, player_pagerank)
