"""Forecast next season's points per game from a player's career history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.operators.learning import predict_value
from snapweave.plans.players.careers import LATEST_SEASON, read_seasons

# Scoring rises and then declines with experience. Assume the curve is flat after this many seasons.
_VETERAN_SEASONS = 12


def _career_features(season: int) -> dict[str, Column]:
    """Build features to predict the next season played (``season`` for a player's last row)."""
    career_window = Window.partitionBy("player_name").orderBy("season")
    pts = F.col("pts")
    experience = F.least(F.row_number().over(career_window), F.lit(_VETERAN_SEASONS))
    previous_pts = F.coalesce(F.lag("pts").over(career_window), pts)
    seasons_missed = (
        F.coalesce(F.lead("season").over(career_window), F.lit(season))
        - F.col("season")
        - 1
    )
    return {
        "recent_pts": pts,
        "previous_pts": previous_pts,
        "earlier_pts": F.coalesce(F.lag("pts", 2).over(career_window), previous_pts),
        "career_pts": F.avg("pts").over(career_window),
        "experience": experience,
        "experience_squared": experience * experience,
        "pts_by_experience": pts * experience,
        "pts_by_experience_squared": pts * experience * experience,
        "pts_by_time_away": pts * F.log1p(seasons_missed),
    }


def next_season_points_forecast(
    spark: SparkSession, source_dir: str, *, season: int = LATEST_SEASON
) -> DataFrame:
    """Forecast each player's points in ``season`` from prior seasons, alongside the actual value.

    Each prior season is a training example labeled with the next one's points, except the last,
    which is used for prediction. Non-finite points are excluded; a player with no finite values is
    forecast to score 0.
    """
    seasons = read_seasons(spark, source_dir)
    features = _career_features(season)
    next_pts = F.lead("pts").over(Window.partitionBy("player_name").orderBy("season"))
    pts = F.col("pts")
    is_prior_season = F.col("season") < season
    examples = seasons.where(is_prior_season & (F.abs(pts) < float("inf"))).select(
        "player_name", next_pts.alias("next_pts"), *alias_columns(features)
    )
    forecasts = predict_value(
        examples, "next_pts", list(features), baseline="recent_pts"
    )
    players = seasons.groupBy("player_name").agg(
        F.max_by(pts, F.when(is_prior_season & pts.isNotNull(), F.col("season"))).alias(
            "last_pts"
        ),
        F.max(F.when(F.col("season") == season, pts)).alias("actual_pts"),
    )
    predicted_pts = F.greatest("prediction", F.lit(0.0)).alias("predicted_pts")
    return (
        players.where(F.col("last_pts").isNotNull())
        .join(forecasts, "player_name", "left")
        .select("player_name", "last_pts", "actual_pts", predicted_pts)
    )


JOBS = (next_season_points_forecast,)
