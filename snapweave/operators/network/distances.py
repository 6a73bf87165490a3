"""Shortest-path distances using breadth-first search (BFS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.operators.skew import RepeatedJoin, lookup_join
from snapweave.scratch import MaterializedResult, read_scratch_tables, materialize


def _expand_frontier(
    levels: list[MaterializedResult], by_node: RepeatedJoin, by_group: RepeatedJoin
) -> MaterializedResult:
    frontier = levels[-1].rows.select("node")
    frontier_groups = (
        by_node.join(frontier).groupBy(*by_group.keys).agg(F.min("node").alias("via"))
    )
    neighbors = (
        by_group.join(frontier_groups)
        .groupBy("node")
        .agg(F.lit(len(levels)).alias("distance"), F.min("via").alias("via"))
    )
    # Links are undirected, so any previously visited neighbor is in one of the last two levels.
    return materialize(
        neighbors.join(read_scratch_tables(levels[-2:]), "node", "left_anti")
    )


def shortest_distances(
    memberships: MaterializedResult, group: str, sources: DataFrame
) -> DataFrame:
    """Return the ``distance`` in hops to each ``node`` reachable from ``sources``, at any depth.

    ``via`` is the smallest neighbor ID that is one hop closer to a source, or null for a source.

    Each time half of the remaining nodes have been visited, their memberships are pruned, which
    also removes exhausted groups. The long tail of the search then scans only the unexplored graph.
    """
    active_memberships = memberships
    null_node = F.lit(None).cast(active_memberships.rows.schema["node"].dataType)
    levels = [
        materialize(
            sources.select("node", F.lit(0).alias("distance"), null_node.alias("via"))
        )
    ]
    remaining_count = active_memberships.rows.select("node").distinct().count()
    pruned_levels = 0
    while levels[-1].count:
        visited_count = 0
        with RepeatedJoin(active_memberships, ["node"]) as by_node, RepeatedJoin(
            active_memberships, [group]
        ) as by_group:
            while levels[-1].count and 2 * visited_count <= remaining_count:
                visited_count += levels[-1].count
                levels.append(_expand_frontier(levels, by_node, by_group))
        previous_memberships = active_memberships
        if levels[-1].count:
            visited = read_scratch_tables(levels[pruned_levels:-1])
            unexplored = lookup_join(
                active_memberships.rows,
                visited,
                ["node"],
                "left_anti",
                sized_by=active_memberships,
            )
            active_memberships = materialize(unexplored)
            remaining_count = max(remaining_count - visited_count, 0)
            pruned_levels = len(levels) - 1
        if previous_memberships is not memberships:
            previous_memberships.discard()
    return read_scratch_tables(levels)
