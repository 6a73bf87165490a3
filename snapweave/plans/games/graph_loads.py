"""Property graph loads. Each vertex or edge type is a partition, overwritten independently."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.text import join_with_commas
from snapweave.operators.combine import union_all
from snapweave.operators.graph import unpack_properties
from snapweave.operators.skew import lookup_join
from snapweave.plans.games import graph_model as model
from snapweave.plans.games.pair_edges import PairEdges
from snapweave.plans.players.careers import LATEST_SEASON
from snapweave.sources.raw import read_source
from snapweave.sources.warehouse import Table, TableSpec, Warehouse


def _publish_types(
    tables: Warehouse, source_dir: str, spec: TableSpec, type_names: Sequence[str]
) -> None:
    """Build and publish the given vertex or edge types.

    The two player-pair edge types are always written together, with a record of the games included.
    """
    table = tables.table(spec)
    load_context = nullcontext()
    if set(type_names) & set(model.PAIR_TYPES):
        type_names = sorted({*type_names, *model.PAIR_TYPES})
        load_context = PairEdges(tables).loading(
            read_source(table.spark, source_dir, "game_details")
        )
    with load_context:
        table.publish_parts(
            model.derive(table.spark, source_dir, spec, type_names), *type_names
        )


def store_missing(
    tables: Warehouse,
    source_dir: str,
    spec: TableSpec,
    type_names: Sequence[str],
    rebuild: bool = False,
) -> Table:
    """Load the ``type_names`` that are missing or incomplete, or all of them if ``rebuild`` is set."""
    table = tables.table(spec)
    incomplete = model.PAIR_TYPES if PairEdges(tables).needs_load() else ()
    if pending := [
        name
        for name in type_names
        if rebuild or name in incomplete or not table.has(name)
    ]:
        _publish_types(tables, source_dir, spec, pending)
    return table


def _load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None,
    spec: TableSpec,
    type_names: Sequence[str],
) -> DataFrame:
    tables = Warehouse(spark, warehouse)
    _publish_types(tables, source_dir, spec, type_names)
    return tables.table(spec).read(*type_names)


def graph_vertices_load(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store the game, player and team vertices, and return them with typed properties."""
    vertices = _load(spark, source_dir, warehouse, model.VERTICES, model.VERTEX_TYPES)
    property_schema = ", ".join(
        [model.GAME_PROPERTIES, model.PLAYER_PROPERTIES, model.TEAM_PROPERTIES]
    )
    return unpack_properties(vertices, property_schema).withColumn(
        "teams", join_with_commas("teams")
    )


def graph_plays_in_load(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store the player-to-game edges, and return them with typed properties."""
    edges = _load(spark, source_dir, warehouse, model.EDGES, [model.PLAYS_IN])
    return unpack_properties(edges, model.PLAYS_IN_PROPERTIES)


def graph_player_pairs_load(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store the teammate and opponent edges, and return them with typed properties."""
    edges = _load(spark, source_dir, warehouse, model.EDGES, model.PAIR_TYPES)
    return unpack_properties(edges, model.PAIR_PROPERTIES)


def graph_plays_for_load(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store the player-to-team edges, and return them with typed properties."""
    edges = _load(spark, source_dir, warehouse, model.EDGES, [model.PLAYS_FOR])
    return unpack_properties(edges, model.PLAYS_FOR_PROPERTIES).drop("_total_seconds")


def graph_build(
    spark: SparkSession,
    source_dir: str,
    *,
    rebuild: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Store the full graph, vertices first, and return the row count per vertex and edge type.

    Types that are already stored are skipped unless ``rebuild`` is set, so an interrupted build
    resumes where it stopped.
    """
    tables = Warehouse(spark, warehouse)
    counts = []
    for spec, type_names in [
        (model.VERTICES, model.VERTEX_TYPES),
        (model.EDGES, model.EDGE_TYPES),
    ]:
        table = store_missing(tables, source_dir, spec, type_names, rebuild)
        by_type = table.read().groupBy(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.partition_by[0]).alias("kind"),
        )
        counts.append(by_type.agg(F.count("*").alias("n_rows")))
    return union_all(counts)


def graph_pairs_season_merge(
    spark: SparkSession,
    source_dir: str,
    *,
    season: int = LATEST_SEASON,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert a season's games into the stored pair edges, and return each edge's merge action.

    Games that were already merged are skipped. If the graph has no pair edges, they are first
    bootstrapped from all other source games, including those missing from the ``games`` table.
    """
    details = read_source(spark, source_dir, "game_details")
    games = read_source(spark, source_dir, "games")
    season_game_ids = games.where(F.col("season") == season).select("game_id")
    pair_edges = PairEdges(Warehouse(spark, warehouse))
    if not pair_edges.is_loaded():
        pair_edges.load(lookup_join(details, season_game_ids, ["game_id"], "left_anti"))
    merged = pair_edges.merge(
        lookup_join(details, season_game_ids, ["game_id"], "left_semi"), season
    )
    return unpack_properties(merged, model.PAIR_PROPERTIES).select(
        "subject_identifier",
        "object_identifier",
        "edge_type",
        *model.PAIR_TOTALS,
        "action",
    )


JOBS = (
    graph_vertices_load,
    graph_plays_in_load,
    graph_player_pairs_load,
    graph_plays_for_load,
    graph_build,
    graph_pairs_season_merge,
)
