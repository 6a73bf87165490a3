"""Loads for the cumulative ``players`` table and queries over its nested season histories.

If ``warehouse`` is given, the queries read the stored snapshot and avoid an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.arrays import first_item, last_item
from snapweave.functions.text import join_with_commas
from snapweave.functions.tiers import Tiers
from snapweave.operators.cumulative import (
    CumulativeModel,
    cumulative_backfill,
    cumulative_snapshot,
    history_first_latest,
    history_growth_ratio,
    history_unnest,
)
from snapweave.operators.scd import state_transitions
from snapweave.operators.sizing import repartition_by_size, estimated_rows
from snapweave.plans.cumulative_tables import HISTORY_OPERATORS, Loader
from snapweave.sources.raw import read_source
from snapweave.sources.snapshots import SnapshotTable
from snapweave.sources.warehouse import TableSpec, Warehouse

LATEST_SEASON = 2022

# Scoring classes by points per game.
SCORING = Tiers({"star": 20, "good": 15, "average": 10}, otherwise="bad", if_null="bad")

CAREER = CumulativeModel(
    keys=("player_name",),
    fact_period="season",
    period="current_season",
    attributes=(
        "height",
        "college",
        "country",
        "draft_year",
        "draft_round",
        "draft_number",
    ),
    history="season_stats",
    entry=("season", "gp", "pts", "reb", "ast"),
    score="pts",
    tier="scoring_class",
    tiers=SCORING,
    idle="years_since_last_season",
)

PLAYERS = TableSpec(
    "players",
    """
    player_name string, current_season int, height string, college string, country string,
    draft_year string, draft_round string, draft_number string,
    scoring_class string, is_active boolean, years_since_last_season int,
    season_stats array<struct<season: int, gp: int, pts: double, reb: double, ast: double>>
    """,
    partition_by=("current_season",),
    key=("player_name", "current_season"),
    labels={"scoring_class": SCORING.labels},
)


def read_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read one row per player and season. Duplicates are identical, so any one can be kept."""
    seasons = read_source(spark, source_dir, "player_seasons")
    key = ["player_name", "season"]
    return repartition_by_size(seasons, key, estimated_rows(seasons)).dropDuplicates(
        key
    )


def players_loader(warehouse: Warehouse, seasons: DataFrame) -> Loader:
    """Create the loader for the ``players`` table."""
    return Loader(SnapshotTable(warehouse, PLAYERS), seasons, HISTORY_OPERATORS, CAREER)


def _flatten_history(
    players: DataFrame, first: list[str], latest: list[str]
) -> DataFrame:
    """Flatten the history to a season list and the given fields of its first and latest entries."""
    history = F.col(CAREER.history)
    return players.select(
        "*",
        join_with_commas(history["season"]).alias("history_seasons"),
        *(first_item(history)[name].alias(f"first_{name}") for name in first),
        *(last_item(history)[name].alias(f"latest_{name}") for name in latest),
    ).drop(CAREER.history)


def players_cumulative_load(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally load one season into the ``players`` table and return its snapshot.

    Active players get a new history entry and scoring class; inactive players are carried forward.
    """
    loader = players_loader(
        Warehouse(spark, warehouse), read_seasons(spark, source_dir)
    )
    return _flatten_history(
        loader.load(season), first=[], latest=["gp", "pts", "reb", "ast"]
    )


def players_cumulative_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    first_season: int | None = None,
    last_season: int = LATEST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill every season of the ``players`` table in one pass and return the table."""
    loader = players_loader(
        Warehouse(spark, warehouse), read_seasons(spark, source_dir)
    )
    return _flatten_history(
        loader.backfill(first_season, last_season), first=["pts"], latest=["pts"]
    )


def _get_snapshot(
    spark: SparkSession, source_dir: str, season: int, warehouse: str | None
) -> DataFrame:
    """Read a ``players`` snapshot, or compute it from the raw seasons if no warehouse is given."""
    if warehouse is None:
        return cumulative_snapshot(read_seasons(spark, source_dir), CAREER, season)
    return Warehouse(spark, warehouse).table(PLAYERS).read(season)


def star_growth(snapshot: DataFrame) -> DataFrame:
    """Compute the ratio of latest-season to first-season points for each ``star`` player."""
    return history_growth_ratio(
        snapshot.where(F.col(CAREER.tier) == "star"), CAREER, "pts"
    )


def first_and_latest(snapshot: DataFrame) -> DataFrame:
    """Return each player's first-season points and latest-season stats."""
    return history_first_latest(snapshot, CAREER, "pts")


def flat_history(snapshot: DataFrame) -> DataFrame:
    """Explode each player's history into one numbered row per season."""
    histories = snapshot.select("player_name", CAREER.history)
    return history_unnest(histories, CAREER, "history_position")


def star_scoring_growth(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = 2001,
    warehouse: str | None = None,
) -> DataFrame:
    """Rank a season's ``star`` players by the ratio of latest-season to first-season points."""
    growth = star_growth(_get_snapshot(spark, source_dir, season, warehouse))
    return growth.orderBy(F.desc_nulls_first("growth_ratio"))


def player_first_latest_season(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = 2000,
    name_like: str = "%or%",
    warehouse: str | None = None,
) -> DataFrame:
    """Return first-season points and latest-season stats for names matching a ``LIKE`` pattern."""
    snapshot = _get_snapshot(spark, source_dir, season, warehouse)
    return first_and_latest(snapshot.where(F.col("player_name").like(name_like)))


def player_history_unnest(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Explode the nested histories of one snapshot into numbered season rows."""
    return flat_history(_get_snapshot(spark, source_dir, season, warehouse))


def scoring_class_transitions(
    spark: SparkSession, source_dir: str, *, last_season: int = LATEST_SEASON
) -> DataFrame:
    """Count season-over-season player transitions between scoring classes and ``idle``."""
    snapshots = cumulative_backfill(
        read_seasons(spark, source_dir), CAREER, last_season
    )
    state = F.when(F.col("is_active"), F.col("scoring_class")).otherwise("idle")
    transitions = state_transitions(snapshots, CAREER.keys, CAREER.period, state)
    return transitions.withColumnsRenamed(
        {CAREER.period: "season", "n_moves": "n_players"}
    )


JOBS = (
    players_cumulative_load,
    players_cumulative_backfill,
    star_scoring_growth,
    player_first_latest_season,
    player_history_unnest,
    scoring_class_transitions,
)
