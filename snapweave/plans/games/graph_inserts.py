"""Append a season to a stored graph, enforcing primary key constraints on insert."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.combine import union_all
from snapweave.operators.skew import lookup_join
from snapweave.parallel import run_concurrently
from snapweave.plans.games import graph_model as model
from snapweave.plans.players.careers import LATEST_SEASON
from snapweave.sources.inserts import insert_if_no_conflicts
from snapweave.sources.raw import read_source
from snapweave.sources.warehouse import Table, Warehouse, graph_table_specs

# Each run resets these tables, so they are separate from the ones the graph queries read.
GUARDED_VERTICES, GUARDED_EDGES = graph_table_specs(
    "guarded_", model.VERTEX_TYPES, model.EDGE_TYPES
)

_FramesByType = dict[str, DataFrame]


def _vertices(games: DataFrame, details: DataFrame) -> _FramesByType:
    return {
        model.GAME.type: model.game_vertices(games),
        model.PLAYER.type: model.player_vertices(details),
    }


def _edges(details: DataFrame) -> _FramesByType:
    return {
        model.PLAYS_IN: model.plays_in_edges(details),
        model.PLAYS_FOR: model.plays_for_edges(details),
    }


def _load_and_insert_new(
    table: Table, old: _FramesByType, new: _FramesByType
) -> DataFrame:
    table.publish_parts(old.values(), *old)
    outcomes = union_all(
        [insert_if_no_conflicts(table, df).outcomes() for df in new.values()]
    )
    column_mapping = {
        table.spec.partition_by[0]: "kind",
        "identifier": "subject_identifier",
    }
    return outcomes.withColumnsRenamed(column_mapping)


def graph_guarded_insert(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Try to insert a season into the graph of all other games, and return each row's outcome.

    Each vertex or edge type is inserted as one batch, which is rejected entirely if any key already
    exists. Games and appearances are always new. A returning player's vertex or team edge conflicts
    with an existing key, which is why aggregates need an upsert rather than an insert.
    """
    games = read_source(spark, source_dir, "games")
    details = read_source(spark, source_dir, "game_details")
    is_new = F.col("season").eqNullSafe(season)
    old_details, new_details = (
        lookup_join(details, games.where(is_new).select("game_id"), ["game_id"], how)
        for how in ("left_anti", "left_semi")
    )
    vertices = _vertices(games.where(~is_new), old_details), _vertices(
        games.where(is_new), new_details
    )
    edges = _edges(old_details), _edges(new_details)
    tables = Warehouse(spark, warehouse)
    outcomes = run_concurrently(
        spark,
        partial(_load_and_insert_new, tables.table(GUARDED_VERTICES), *vertices),
        partial(_load_and_insert_new, tables.table(GUARDED_EDGES), *edges),
    )
    return union_all(outcomes).select(
        "kind", "subject_identifier", "object_identifier", "already_stored", "inserted"
    )


JOBS = (graph_guarded_insert,)
