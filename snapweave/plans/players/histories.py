"""SCD Type 2 player histories: one for scoring class and activity, one for attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.cumulative import cumulative_snapshot, cumulative_change_points
from snapweave.operators.scd import (
    ScdModel,
    scd2_apply,
    scd2_backfill,
    scd2_census,
    scd2_changes,
    scd2_incremental,
    scd2_overlay,
)
from snapweave.operators.streaks import change_streaks
from snapweave.plans.players.careers import (
    CAREER,
    LATEST_SEASON,
    PLAYERS,
    SCORING,
    read_seasons,
)
from snapweave.scratch import materialize
from snapweave.sources.snapshots import SnapshotTable
from snapweave.sources.warehouse import TableSpec, Warehouse

CLASS_HISTORY = ScdModel(
    keys=("player_name",),
    tracked=("is_active", "scoring_class"),
    period="current_season",
    start="start_season",
    end="end_season",
    as_of="current_season",
    gapless=True,
)

ATTRIBUTE_HISTORY = ScdModel(
    keys=("player_name",),
    tracked=("height", "college", "country"),
    period="season",
    start="start_season",
    end="end_season",
    as_of="current_season",
)

PLAYERS_SCD = TableSpec(
    "players_scd",
    """
    player_name string, streak_identifier bigint, is_active boolean, scoring_class string,
    start_season int, end_season int, current_season int
    """,
    partition_by=("current_season",),
    key=("player_name", "start_season", "current_season"),
    labels={"scoring_class": SCORING.labels},
)

PLAYER_ATTRIBUTES_SCD = TableSpec(
    "player_attributes_scd",
    """
    player_name string, streak_identifier bigint, height string, college string, country string,
    start_season int, end_season int, current_season int
    """,
    partition_by=("current_season",),
    key=("player_name", "start_season", "current_season"),
)


def class_history(seasons: DataFrame, as_of: int) -> DataFrame:
    """Rebuild the SCD2 history of activity and scoring class from season rows."""
    return scd2_backfill(
        cumulative_change_points(seasons, CAREER, as_of), CLASS_HISTORY, as_of
    )


def players_scd_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON - 1,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the ``players_scd`` partition for ``season`` from all seasons up to it.

    Snapshots are read from the ``players`` table if it contains all of them.
    """
    tables = Warehouse(spark, warehouse)
    history = tables.table(PLAYERS_SCD)
    if (snapshots := SnapshotTable(tables, PLAYERS).history_through(season)) is None:
        snapshots = cumulative_change_points(
            read_seasons(spark, source_dir), CAREER, season
        )
    history.publish(scd2_backfill(snapshots, CLASS_HISTORY, season), season)
    return history.read(season)


def players_scd_incremental(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge a season's snapshot into a new ``players_scd`` partition, keeping the previous one.

    The snapshot is read from the ``players`` table if it contains the season.
    """
    seasons = read_seasons(spark, source_dir)
    tables = Warehouse(spark, warehouse)
    history = tables.table(PLAYERS_SCD)
    players = tables.table(PLAYERS)
    history.start(season - 1, lambda: class_history(seasons, season - 1))
    snapshot = players.read_or(
        season, lambda: cumulative_snapshot(seasons, CAREER, season)
    )
    merged = scd2_incremental(history.read(season - 1), snapshot, CLASS_HISTORY, season)
    history.publish(merged, season)
    return history.read(season)


def players_scd_late_restate(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON - 1,
    built_on: date = date(2022, 7, 31),
    warehouse: str | None = None,
) -> DataFrame:
    """Restate a ``players_scd`` partition to include season rows loaded after ``built_on``.

    Only players with late-arriving rows are rebuilt. Returns the inserts, updates and deletes that
    were applied, so a rerun returns no rows.
    """
    seasons = read_seasons(spark, source_dir).where(F.col("season") <= season)
    is_late = F.col("loaded_on") > built_on
    history = Warehouse(spark, warehouse).table(PLAYERS_SCD)
    history.start(season, lambda: class_history(seasons.where(~is_late), season))

    stored = history.read(season)
    affected_players = seasons.where(is_late).select("player_name")
    outdated = stored.join(affected_players, "player_name", "left_semi")
    rebuilt = class_history(
        seasons.join(affected_players, "player_name", "left_semi"), season
    )
    changes = materialize(scd2_changes(outdated, rebuilt, CLASS_HISTORY))
    if changes.count:
        history.publish(scd2_apply(stored, changes.rows, CLASS_HISTORY), season)
    streak_cols = ["end_season", "streak_identifier", *CLASS_HISTORY.tracked]
    return changes.rows.select("player_name", "start_season", "action", *streak_cols)


def players_scd_census(
    spark: SparkSession, source_dir: str, *, last_season: int = LATEST_SEASON
) -> DataFrame:
    """Count players by season and state, with their average number of seasons in that state."""
    state_counts = scd2_census(
        class_history(read_seasons(spark, source_dir), last_season), CLASS_HISTORY
    )
    return state_counts.select(
        F.col("period").alias("season"),
        "scoring_class",
        "is_active",
        F.col("n_runs").alias("n_players"),
        "n_entered",
        F.col("avg_length").alias("avg_seasons_in_state"),
    )


def player_attribute_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the seasons in which a player's height, college or country changed."""
    model = ATTRIBUTE_HISTORY
    seasons = read_seasons(spark, source_dir).select(
        *model.keys, model.period, *model.tracked
    )
    return change_streaks(seasons, model.keys, [model.period], model.tracked)


def player_attributes_scd_merge(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge one season's rows into ``player_attributes_scd``; absent players keep their history."""
    seasons = read_seasons(spark, source_dir)
    history = Warehouse(spark, warehouse).table(PLAYER_ATTRIBUTES_SCD)
    history.start(
        season - 1, lambda: scd2_backfill(seasons, ATTRIBUTE_HISTORY, season - 1)
    )
    merged = scd2_incremental(
        history.read(season - 1), seasons, ATTRIBUTE_HISTORY, season
    )
    history.publish(merged, season)
    return history.read(season)


def player_histories_join(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Join each player's attribute and scoring class SCD2 histories into a single timeline.

    Each history is read from its table if that table contains the season.
    """
    seasons = read_seasons(spark, source_dir)
    tables = Warehouse(spark, warehouse)
    states = tables.table(PLAYERS_SCD).read_or(
        season, lambda: class_history(seasons, season)
    )
    attributes = tables.table(PLAYER_ATTRIBUTES_SCD).read_or(
        season, lambda: scd2_backfill(seasons, ATTRIBUTE_HISTORY, season)
    )
    return scd2_overlay(
        state=(states, CLASS_HISTORY), attribute=(attributes, ATTRIBUTE_HISTORY)
    )


JOBS = (
    players_scd_backfill,
    players_scd_incremental,
    players_scd_late_restate,
    players_scd_census,
    player_attribute_streaks,
    player_attributes_scd_merge,
    player_histories_join,
)
