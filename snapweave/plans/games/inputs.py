"""Box-score and game readers shared by the jobs in this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.dedupe import dedupe_by_key
from snapweave.operators.skew import lookup_join
from snapweave.sources.raw import read_source

BOX_SCORE_KEY = ["game_id", "player_id"]


def winning_team() -> Column:
    """Return the home team ID if it is flagged as the winner, otherwise the visitor team ID."""
    home_won = F.col("home_team_wins") == 1
    return F.when(home_won, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))


def read_box_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read box scores deduplicated by game and player, keeping the row that sorts first."""
    return dedupe_by_key(read_source(spark, source_dir, "game_details"), BOX_SCORE_KEY)


def read_box_scores_with_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join ``read_box_scores`` to games. Game columns are null for unmatched rows."""
    games = read_source(spark, source_dir, "games")
    raw_details = read_source(spark, source_dir, "game_details")
    return lookup_join(
        read_box_scores(spark, source_dir),
        games,
        ["game_id"],
        "left",
        sized_by=raw_details,
    )
