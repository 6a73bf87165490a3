"""Triangle counts and local clustering coefficients.

Two members of a group are linked if they differ in ``name``. Links in small groups are enumerated,
and their triangles are found by degree ordering (Suri and Vassilvitskii, WWW 2011). Large groups
have too many links for that, so the largest of a node's large groups becomes its *primary group*
(the ``home`` column). Links within a primary group are *implicit*: they are never enumerated, and
the triangles that use them are counted in closed form.

The counting helpers return partial ``degree`` or ``triangles`` counts per ``node``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.functions.numbers import count_pairs, integer_divide
from snapweave.operators.combine import union_all
from snapweave.operators.network.links import symmetrize_links, canonicalize_links
from snapweave.operators.pairs import tiled_pairs
from snapweave.operators.skew import repartition_for_fan_out, lookup_join
from snapweave.scratch import materialize
from snapweave.settings import ROWS_PER_TILE


def _links_within_groups(memberships: DataFrame, group: Sequence[str]) -> DataFrame:
    return (
        tiled_pairs(memberships, group, "node")
        .where(F.col("a.name") != F.col("b.name"))
        .select(F.col("a.node").alias("node"), F.col("b.node").alias("other"))
    )


def _count_explicit_triangles(symmetric_links: DataFrame) -> list[DataFrame]:
    """Count degrees and triangles from links given in both directions.

    Each node's adjacency list holds only its higher-degree neighbors, which bounds its length by
    the square root of twice the link count. Each triangle is found once, by intersecting two lists.
    """
    degrees = materialize(
        symmetric_links.groupBy("node").agg(F.count("*").alias("degree"))
    ).rows
    with_degrees = lookup_join(symmetric_links, degrees, ["node"])
    with_degrees = lookup_join(
        with_degrees,
        degrees.toDF("other", "other_degree"),
        ["other"],
        sized_by=symmetric_links,
    )
    degree = F.col("degree")
    other_degree = F.col("other_degree")
    other_ranks_higher = (degree < other_degree) | (
        (degree == other_degree) & (F.col("node") < F.col("other"))
    )
    neighbor_lists = (
        with_degrees.where(other_ranks_higher)
        .groupBy("node")
        .agg(F.collect_list("other").alias("above"))
    )
    adjacency = materialize(neighbor_lists).rows

    oriented_links = repartition_for_fan_out(adjacency, ["node"]).withColumn(
        "other", F.explode("above")
    )
    common_neighbors = lookup_join(
        oriented_links, adjacency.toDF("other", "other_above"), ["other"]
    ).select("node", "other", F.array_intersect("above", "other_above").alias("tips"))
    # Both endpoints belong to all of the link's triangles; each common neighbor belongs to one.
    partial_counts = common_neighbors.select(
        F.size("tips").alias("found"),
        F.posexplode(F.concat(F.array("node", "other"), "tips")).alias(
            "place", "corner"
        ),
    ).select(
        F.col("corner").alias("node"),
        F.when(F.col("place") < 2, F.col("found")).otherwise(1).alias("triangles"),
    )
    return [degrees, partial_counts]


def _count_triangles_with_one_implicit_link(
    links_to_primary: DataFrame,
) -> list[DataFrame]:
    """Count triangles formed by explicit links to two differently named members of a primary group."""
    name_counts = links_to_primary.groupBy("node", "home", "name").count()
    group_counts = name_counts.groupBy("node", "home").agg(
        F.sum("count").alias("reached"),
        F.sum(count_pairs(F.col("count"))).alias("unlinked"),
    )
    combined_counts = lookup_join(name_counts, group_counts, ["node", "home"])
    links_with_counts = lookup_join(
        links_to_primary, combined_counts, ["node", "home", "name"]
    )
    neighbor_count = F.col("reached")
    return [
        group_counts.select(
            "node", (count_pairs(neighbor_count) - F.col("unlinked")).alias("triangles")
        ),
        links_with_counts.select(
            F.col("other").alias("node"),
            (neighbor_count - F.col("count")).alias("triangles"),
        ),
    ]


def _count_triangles_in_primary_groups(
    primary_groups: DataFrame, links_to_primary: DataFrame
) -> DataFrame:
    """Count each node's implicit links and its triangles with two or three implicit links."""
    # Nodes with the same name in their primary group can still be linked through another group
    # in which their names differ.
    same_name_link_counts = (
        links_to_primary.join(primary_groups, ["node", "home", "name"])
        .groupBy("node")
        .count()
    )
    members = primary_groups.join(
        same_name_link_counts.toDF("node", "namesake_links"), "node", "left"
    )
    members = members.fillna({"namesake_links": 0})
    unlinked_pairs = count_pairs(F.count("*")) - integer_divide(
        F.sum("namesake_links"), F.lit(2)
    )
    name_counts = members.groupBy("home", "name").agg(
        F.count("*").alias("n"), unlinked_pairs.alias("unlinked")
    )
    group_counts = name_counts.groupBy("home").agg(
        F.sum("n").alias("all_n"), F.sum("unlinked").alias("all_unlinked")
    )
    implicit_degree = F.col("all_n") - F.col("n")
    links_among_neighbors = count_pairs(implicit_degree) - (
        F.col("all_unlinked") - F.col("unlinked")
    )
    return lookup_join(
        members, lookup_join(name_counts, group_counts, ["home"]), ["home", "name"]
    ).select(
        "node",
        implicit_degree.alias("degree"),
        (links_among_neighbors + F.col("namesake_links") * implicit_degree).alias(
            "triangles"
        ),
    )


def _count_triangles_with_large_groups(
    memberships: DataFrame, large_groups: DataFrame, group: Sequence[str]
) -> list[DataFrame]:
    large_group_members = lookup_join(memberships, large_groups, group).withColumn(
        "home", F.struct(*group)
    )
    largest_per_node = large_group_members.groupBy("node").agg(
        F.max(F.struct("count", "home", "name")).alias("top")
    )
    primary_groups = materialize(
        largest_per_node.select("node", "top.home", "top.name")
    ).rows

    # A node's links in large groups other than its primary group must still be enumerated.
    secondary_members = large_group_members.join(
        primary_groups, ["node", "home"], "left_anti"
    ).select("home", "node", "name")
    secondary_links = lookup_join(
        repartition_for_fan_out(large_group_members, ["node"]),
        secondary_members.toDF("home", "other", "other_name"),
        ["home"],
        where=F.col("name") != F.col("other_name"),
    )
    small_group_links = _links_within_groups(
        lookup_join(memberships, large_groups, group, "left_anti"), group
    )
    symmetric_links = symmetrize_links(
        materialize(
            canonicalize_links(union_all([small_group_links, secondary_links]))
        ).rows
    )

    with_groups = lookup_join(
        symmetric_links,
        primary_groups.toDF("node", "own_home", "own_name"),
        ["node"],
        "left",
    )
    with_groups = lookup_join(
        with_groups, primary_groups.toDF("other", "home", "name"), ["other"], "left"
    )
    is_implicit = (F.col("own_home") == F.col("home")) & (
        F.col("own_name") != F.col("name")
    )
    explicit_links = materialize(
        with_groups.where(~is_implicit.eqNullSafe(True)).drop("own_home", "own_name")
    ).rows
    links_to_primary = explicit_links.where(F.col("home").isNotNull())
    return [
        *_count_explicit_triangles(explicit_links.select("node", "other")),
        *_count_triangles_with_one_implicit_link(links_to_primary),
        _count_triangles_in_primary_groups(primary_groups, links_to_primary),
    ]


def triangle_counts(
    nodes: DataFrame, memberships: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Compute ``degree``, ``triangles`` and the ``clustering`` coefficient for each ``node``.

    ``memberships`` must have ``node``, a non-null ``name`` and the ``group`` columns. It is scanned
    several times, so it should be materialized.
    """
    group_sizes = memberships.groupBy(*group).count()
    large_groups = group_sizes.where(
        F.col("count") > ROWS_PER_TILE.get(memberships.sparkSession)
    )
    if large_groups.isEmpty():
        links = materialize(_links_within_groups(memberships, group).distinct()).rows
        partial_counts = _count_explicit_triangles(symmetrize_links(links))
    else:
        partial_counts = _count_triangles_with_large_groups(
            memberships, large_groups, group
        )

    degree = F.col("degree")
    clustering = F.when(degree > 1, F.col("triangles") / count_pairs(degree)).otherwise(
        0.0
    )
    return (
        union_all([nodes, *partial_counts])
        .groupBy("node")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("degree", "triangles")
            )
        )
        .withColumn("clustering", clustering)
    )
