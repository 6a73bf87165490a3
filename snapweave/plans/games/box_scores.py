"""Data modelling patterns applied to game-grain box scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.arrays import array_sum, last_item
from snapweave.operators.combine import union_all
from snapweave.operators.cumulative import CumulativeModel, cumulative_backfill
from snapweave.operators.dashboard import dashboard_grouping_sets
from snapweave.operators.dedupe import dedupe_with_conflicts
from snapweave.operators.streaks import sliced_runs
from snapweave.plans.games.inputs import (
    BOX_SCORE_KEY,
    read_box_scores_with_games,
    winning_team,
)
from snapweave.plans.players.careers import LATEST_SEASON, SCORING
from snapweave.sources.raw import read_source

_CAREER = CumulativeModel(
    keys=("player_id",),
    fact_period="season",
    period="current_season",
    history="seasons",
    entry=("gp", "points", "avg_pts"),
    score="avg_pts",
    tier="scoring_class",
    tiers=SCORING,
    idle="years_since_last_season",
)


def box_score_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate box scores by game and player, with counts of rows and distinct versions."""
    deduped = dedupe_with_conflicts(
        read_source(spark, source_dir, "game_details"), BOX_SCORE_KEY
    )
    return deduped.select(
        *BOX_SCORE_KEY, *(name for name in deduped.columns if name not in BOX_SCORE_KEY)
    )


def box_score_cumulative(
    spark: SparkSession, source_dir: str, *, last_season: int = LATEST_SEASON
) -> DataFrame:
    """Aggregate games played into a career snapshot and scoring class per player and season."""
    season_stats = (
        read_box_scores_with_games(spark, source_dir)
        .where(F.col("pts").isNotNull())
        .groupBy("player_id", "season")
        .agg(F.count("*").alias("gp"), F.sum("pts").alias("points"))
        .withColumn("avg_pts", F.col("points") / F.col("gp"))
    )

    def get_current_season_stat(field: str) -> Column:
        return F.when(F.col("is_active"), last_item(_CAREER.history)[field])

    return cumulative_backfill(season_stats, _CAREER, last_season).select(
        "player_id",
        "current_season",
        get_current_season_stat("gp").otherwise(0).alias("gp"),
        "is_active",
        get_current_season_stat("avg_pts").alias("avg_pts"),
        "scoring_class",
        "years_since_last_season",
        array_sum("seasons.gp").alias("career_games"),
        array_sum("seasons.points").alias("career_points"),
    )


def box_score_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate games, wins and points by player and team, by player and season, and by team.

    Each input has one row per player-game or team-game, so no distinct count is needed.
    """
    player_games = read_box_scores_with_games(spark, source_dir).withColumn(
        "won", F.col("team_id") == winning_team()
    )
    team_games = player_games.groupBy("team_id", "game_id", "won").agg(
        F.sum("pts").alias("pts")
    )
    inputs = [
        (player_games, [("player_id", "team_id"), ("player_id", "season")]),
        (team_games, [("team_id",)]),
    ]
    measures = {
        "n_games": F.count("*"),
        "n_wins": F.count_if("won"),
        "total_points": F.sum("pts"),
    }
    return union_all(
        dashboard_grouping_sets(df, grouping_sets, ungrouped=None, **measures)
        for df, grouping_sets in inputs
    )


def player_team_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's stints of consecutive games with one team, excluding undated games."""
    return sliced_runs(
        read_box_scores_with_games(spark, source_dir).where(
            F.col("game_date").isNotNull()
        ),
        keys=["player_id"],
        order_by=["game_date", "game_id"],
        tracked=["team_id"],
        sized_by=read_source(spark, source_dir, "game_details"),
        start_date=(F.min, "game_date"),
        end_date=(F.max, "game_date"),
        n_games=(F.sum, F.lit(1)),
        total_points=(F.sum, "pts"),
    )


JOBS = (box_score_dedupe, box_score_cumulative, box_score_dashboard, player_team_stints)
