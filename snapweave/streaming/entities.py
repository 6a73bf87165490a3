"""Actor histories and player-to-team edges from streams of credits and box scores.

A late row can invalidate an earlier result, for example by splitting an SCD interval. The data
needed to recompute an entity is therefore kept under its key in Spark's state store. Each
micro-batch reads and rewrites only the entities it affects, and never rescans earlier input.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.arrays import array_sum
from snapweave.functions.ordering import nulls_last
from snapweave.functions.text import join_with_commas
from snapweave.operators.cumulative import cumulative_change_points, mean_score
from snapweave.operators.scd import scd2_backfill
from snapweave.plans.films.actors import (
    CLASS_HISTORY,
    CREDIT_KEY,
    FILMOGRAPHY,
    LATEST_YEAR,
    QUALITY,
)
from snapweave.sources.warehouse import TableSpec
from snapweave.streaming.runner import BATCHES, StreamRunner
from snapweave.streaming.sinks import AppendOnlyTable, UpsertTable

# All revisions of each actor-year aggregate. The one with the most credits is the latest.
ACTOR_YEARS = TableSpec(
    "actor_years",
    "actorid string, release_year int, n_credits bigint, rating double, batch int",
    partition_by=("batch",),
)

CURRENT_ACTORS_SCD = TableSpec(
    "current_actors_scd",
    """
    actorid string, streak_identifier bigint, quality_class string, is_active boolean,
    start_year int, end_year int, current_year int, version int
    """,
    partition_by=("version",),
    key=("actorid", "start_year", "version"),
    labels={"quality_class": QUALITY.labels},
)

CURRENT_PLAYS_FOR = TableSpec(
    "current_plays_for",
    """
    player_id bigint, team_id bigint, games_played_for_team bigint, total_points bigint,
    total_assists bigint, list_of_games string, version int
    """,
    partition_by=("version",),
    key=("player_id", "team_id", "version"),
)

_YEARLY_RATINGS_MODEL = replace(
    FILMOGRAPHY, attributes=(), entry=("rating",), entry_order=()
)


def _deduplicate_sorted_by_key(array_col: str, key: str) -> Column:
    """Keep the first struct per ``key`` in a sorted array. ``key`` must be the first field."""
    return F.filter(
        array_col, lambda item, i: ~item[key].eqNullSafe(F.get(array_col, i - 1)[key])
    )


def _get_latest_actor_years(revisions: DataFrame) -> DataFrame:
    """Collect each actor's latest ``ACTOR_YEARS`` revisions into ``years`` (batch or streaming)."""
    revision = F.struct("release_year", -F.col("n_credits"), "rating")
    return (
        revisions.groupBy("actorid")
        .agg(F.sort_array(F.collect_set(revision)).alias("years"))
        .withColumn("years", _deduplicate_sorted_by_key("years", "release_year"))
    )


def stream_actors_scd(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = LATEST_YEAR,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 actor history through ``year``. Credits may arrive in any order.

    One stream aggregates credits by actor and year, and a second collects those aggregates per
    actor. This avoids collecting an actor's individual credits, however many there are.
    """
    totals_runner = StreamRunner(spark, "actor_years", warehouse)
    tables = totals_runner.tables
    revisions = AppendOnlyTable(tables.table(ACTOR_YEARS))
    totals = (
        totals_runner.read(source_dir, "actor_films", batches, arrival="filmid")
        .where(F.col("release_year").isNotNull())
        .dropDuplicates(CREDIT_KEY)
        .groupBy("actorid", "release_year")
        .agg(F.count("*").alias("n_credits"), mean_score("rating").alias("rating"))
    )
    totals_runner.run(totals, revisions.append)

    def build_history(actors: DataFrame) -> DataFrame:
        years = actors.select("actorid", F.inline("years"))
        return scd2_backfill(
            cumulative_change_points(years, _YEARLY_RATINGS_MODEL, year),
            CLASS_HISTORY,
            year,
        )

    history_runner = StreamRunner(spark, "actor_runs", tables.folder.path)
    history = UpsertTable(tables.table(CURRENT_ACTORS_SCD), ["actorid"])
    changed_actors = _get_latest_actor_years(
        history_runner.follow(tables.table(ACTOR_YEARS))
    )
    history_runner.run(
        changed_actors,
        lambda actors, batch_id: history.upsert(build_history(actors), batch_id),
    )
    history.roll_forward(
        "current_year",
        year,
        lambda _: build_history(_get_latest_actor_years(revisions.read())),
    )
    return history.read().where(F.col("current_year") == year).drop("current_year")


def stream_plays_for_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert player-to-team totals from a stream of box scores.

    If rows for a game conflict, the one that sorts first is used, even if it arrives late. An
    edge's state holds its distinct box score rows, so it grows with ``list_of_games``.
    """
    runner = StreamRunner(spark, "plays_for_lines", warehouse)
    box_scores = runner.read(source_dir, "game_details", batches, arrival="game_id")
    edge_key = ["player_id", "team_id"]
    sortable_row = nulls_last(
        *(name for name in box_scores.columns if name not in edge_key)
    )
    totals = (
        box_scores.groupBy(*edge_key)
        .agg(F.sort_array(F.collect_set(sortable_row)).alias("lines"))
        .withColumn("lines", _deduplicate_sorted_by_key("lines", "game_id"))
        .select(
            *edge_key,
            F.size("lines").cast("bigint").alias("games_played_for_team"),
            array_sum("lines.pts").alias("total_points"),
            array_sum("lines.ast").alias("total_assists"),
            join_with_commas("lines.game_id").alias("list_of_games"),
        )
    )
    table = UpsertTable(runner.tables.table(CURRENT_PLAYS_FOR), edge_key)
    runner.run(totals, table.upsert)
    return table.read()


JOBS = (stream_actors_scd, stream_plays_for_upsert)
