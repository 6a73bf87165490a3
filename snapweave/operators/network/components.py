"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.operators.network.links import symmetrize_links, canonicalize_links
from snapweave.operators.skew import lookup_join
from snapweave.scratch import MaterializedResult, discard, materialize

# Reusing an ordering lets merged nodes keep absorbing neighbours, so dense graphs contract quickly.
# Reseeding periodically stops a poor ordering from slowing convergence on sparse graphs.
_PASSES_PER_ORDERING = 3


def _select_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader``: the lowest-hashing node among itself and its neighbours."""

    def build_sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("id")
        )

    min_key = F.min(F.least(build_sort_key("node"), build_sort_key("other")))
    return symmetrize_links(links).groupBy("node").agg(min_key["id"].alias("leader"))


def _replace_with_representatives(
    df: DataFrame, column: str, leaders: DataFrame, sized_by: MaterializedResult
) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = lookup_join(df, lookup, [column], "left", sized_by=sized_by)
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` (minimum node id) and ``component_size`` for each distinct ``node``.

    ``links`` are undirected ``(node, other)`` rows. Each iteration merges every node into its
    leader's leader and continues with the contracted graph. Each new ordering is expected to remove
    a constant fraction of the nodes, so the iteration count is logarithmic even for a long chain.
    """
    graph = materialize(canonicalize_links(links))
    levels: list[MaterializedResult] = []
    while graph.count:
        parents = materialize(
            _select_representatives(
                graph.rows, seed=len(levels) // _PASSES_PER_ORDERING
            )
        )
        leaders = materialize(
            _replace_with_representatives(
                parents.rows, "leader", parents.rows, sized_by=parents
            )
        )
        levels.append(leaders)
        contracted = graph.rows
        for endpoint in ("node", "other"):
            contracted = _replace_with_representatives(
                contracted, endpoint, leaders.rows, sized_by=graph
            )
        previous = graph
        graph = materialize(canonicalize_links(contracted))
        discard(parents, previous)

    roots = nodes.withColumn("leader", F.col("node"))
    if levels:
        resolved = levels[-1].rows
        for level in reversed(levels[:-1]):
            resolved = _replace_with_representatives(
                level.rows, "leader", resolved, sized_by=level
            )
        roots = nodes.join(resolved, "node", "left")
        roots = roots.withColumn("leader", F.coalesce("leader", "node"))
    assignments = materialize(roots)
    discard(graph, *levels)
    components = assignments.rows.groupBy("leader").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(
        assignments.rows, components, ["leader"], sized_by=assignments
    ).drop("leader")
