"""Graph analysis of actors who appear in the same films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.network.communities import label_propagation
from snapweave.operators.network.distances import shortest_distances
from snapweave.operators.pairs import tiled_pairs
from snapweave.plans.films.actors import read_credits
from snapweave.scratch import materialize
from snapweave.sources.raw import read_source


def _read_cast_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    credits = read_source(spark, source_dir, "actor_films")
    return credits.select(F.col("actorid").alias("node"), "filmid").distinct()


def actor_costar_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one edge per co-star pair, with the shared film count, year range and mean rating."""
    credits = read_credits(spark, source_dir).select(
        "filmid", "actorid", "release_year", "rating"
    )
    raw_credits = read_source(spark, source_dir, "actor_films")
    return (
        tiled_pairs(credits, ["filmid"], "actorid", sized_by=raw_credits)
        .groupBy(
            F.col("a.actorid").alias("subject_identifier"),
            F.col("b.actorid").alias("object_identifier"),
        )
        .agg(
            F.count("*").alias("num_films"),
            F.min("a.release_year").alias("first_year"),
            F.max("a.release_year").alias("last_year"),
            F.avg("a.rating").alias("avg_rating"),
        )
    )


def costar_distance(
    spark: SparkSession, source_dir: str, *, actorid: str | None = None
) -> DataFrame:
    """Compute degrees of separation from ``actorid``, by default the actor with the most films.

    ``via_actorid`` is the next hop on a shortest path to the source actor. Both it and ``distance``
    are null for unreachable actors.
    """
    memberships = materialize(_read_cast_memberships(spark, source_dir))
    actors = memberships.rows.groupBy("node").count()
    if actorid is None:
        most_prolific = actors.orderBy(F.desc("count"), "node").first()
        actorid = most_prolific["node"] if most_prolific else None
    source_id = F.lit(actorid).cast("string")
    distances = shortest_distances(
        memberships, "filmid", actors.where(F.col("node") == source_id)
    )
    return actors.join(distances, "node", "left").select(
        F.col("node").alias("actorid"),
        source_id.alias("source_actorid"),
        "distance",
        F.col("via").alias("via_actorid"),
    )


def costar_communities(
    spark: SparkSession, source_dir: str, *, passes: int = 10
) -> DataFrame:
    """Detect communities of frequent co-stars using label propagation over shared films."""
    communities = label_propagation(
        _read_cast_memberships(spark, source_dir), "filmid", passes
    )
    return communities.withColumnRenamed("node", "actorid")


JOBS = (actor_costar_edges, costar_distance, costar_communities)
