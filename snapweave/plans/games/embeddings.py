"""Player embeddings that capture similarity in teammates, opponents and careers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.arrays import dot
from snapweave.functions.tiers import classify_tier
from snapweave.operators.dedupe import dedupe_by_key
from snapweave.operators.network.embeddings import embed_nodes
from snapweave.operators.skew import lookup_join
from snapweave.plans.games.inputs import read_box_scores_with_games
from snapweave.plans.players.careers import SCORING
from snapweave.sources.raw import read_source
from snapweave.sources.warehouse import TableSpec, Warehouse

EMBEDDINGS = TableSpec(
    "player_embeddings",
    """
    player_id bigint, player_name string, team_id bigint, team string, embedding array<double>,
    total_points bigint, model string
    """,
    partition_by=("model",),
    key=("player_id", "model"),
)

# The embeddings table's only partition, overwritten by each training run.
_CURRENT = "current"


def _player_contexts(box_scores: DataFrame) -> DataFrame:
    """Build player-context pairs (squad, team and role), with weights summed across games.

    A squad is a team in one season. Playing for it and playing against it map to the same context,
    which connects the teams in a league. The former has a lower per-game weight because it recurs
    in every game.
    """
    is_home = F.col("team_id") == F.col("home_team_id")
    opponent = F.when(is_home, F.col("visitor_team_id")).when(
        ~is_home, F.col("home_team_id")
    )
    context_specs = [
        ("squad", ["team_id", "season"], F.lit(0.3)),
        ("squad", [opponent, "season"], F.when(opponent.isNotNull(), 1.0)),
        ("team", ["team_id"], F.lit(0.1)),
        ("role", ["start_position", classify_tier("pts", SCORING)], F.lit(0.1)),
    ]
    contexts = (
        F.struct(
            F.xxhash64(F.lit(context_type), *columns).alias("context"),
            weight.alias("weight"),
        )
        for context_type, columns, weight in context_specs
    )
    return (
        box_scores.select(
            F.col("player_id").alias("node"), F.inline(F.array(*contexts))
        )
        .where(F.col("weight").isNotNull())
        .groupBy("node", "context")
        .agg(F.sum("weight").alias("weight"))
    )


def _read_player_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each player's name, total points and most frequent team by box-score row count."""
    player_aggs = F.max("player_name").alias("player_name"), F.sum("pts").alias("pts")
    players = (
        read_source(spark, source_dir, "game_details")
        .groupBy("player_id", "team_id")
        .agg(*player_aggs, F.count("*").alias("rows"))
        .groupBy("player_id")
        .agg(
            *player_aggs,
            F.min(F.struct(-F.col("rows"), "team_id"))["team_id"].alias("team_id"),
        )
        .withColumnRenamed("pts", "total_points")
    )
    teams = dedupe_by_key(read_source(spark, source_dir, "teams"), ["team_id"])
    team_names = teams.select(
        "team_id", F.concat("city", F.lit(" "), "nickname").alias("team")
    )
    return lookup_join(players, team_names, ["team_id"], "left")


def player_graph_embeddings(
    spark: SparkSession,
    source_dir: str,
    *,
    dimensions: int = 64,
    hops: int = 2,
    warehouse: str | None = None,
) -> DataFrame:
    """Train and store unit-length player embeddings, whose dot product is cosine similarity."""
    embeddings = embed_nodes(
        _player_contexts(read_box_scores_with_games(spark, source_dir)),
        dimensions,
        hops,
    )
    players = _read_player_metadata(spark, source_dir).withColumn(
        "model", F.lit(_CURRENT)
    )
    table = Warehouse(spark, warehouse).table(EMBEDDINGS)
    table.publish(
        players.join(embeddings.toDF("player_id", "embedding"), "player_id"), _CURRENT
    )
    return table.read(_CURRENT).drop("model", "total_points")


def similar_players(
    spark: SparkSession,
    source_dir: str,
    *,
    player_id: int | None = None,
    top: int = 10,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the nearest neighbours of ``player_id`` (default: the top scorer) by cosine similarity.

    Uses the stored embeddings, training them first only if none exist.
    """
    tables = Warehouse(spark, warehouse)
    if not tables.table(EMBEDDINGS).has(_CURRENT):
        player_graph_embeddings(spark, source_dir, warehouse=tables.folder.path)
    players = tables.table(EMBEDDINGS).read(_CURRENT)
    if player_id is None:
        target_row = players.orderBy(
            F.desc_nulls_last("total_points"), "player_id"
        ).first()
    elif (target_row := players.where(F.col("player_id") == player_id).first()) is None:
        raise ValueError(f"player {player_id} has no box score")
    target_id = F.lit(target_row["player_id"] if target_row else None).cast("bigint")
    target_embedding = F.lit(target_row["embedding"] if target_row else None).cast(
        "array<double>"
    )
    return (
        players.where(F.col("player_id") != target_id)
        .select(
            target_id.alias("similar_to"),
            "player_id",
            "player_name",
            "team",
            dot("embedding", target_embedding).alias("similarity"),
        )
        .orderBy(F.desc("similarity"), "player_id")
        .limit(top)
    )


JOBS = (player_graph_embeddings, similar_players)
