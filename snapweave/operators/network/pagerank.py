"""PageRank on an undirected, weighted network.

With degrees D, link weights W and damping d, the ranks are proportional to D z, where
(D - d W) z = 1; an unlinked node gets the value 1. The matrix is symmetric and positive definite,
so conjugate gradients solve it in a fraction of the passes that power iteration takes. The variant
is that of Chronopoulos and Gear (1989), which needs one job per pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.operators.skew import RepeatedJoin
from snapweave.scratch import MaterializedResult, materialize


class _LinkMatrixOperator:
    """Multiplies by the link weights without listing the links."""

    def __init__(
        self, by_node: RepeatedJoin, by_group: RepeatedJoin, group: Sequence[str]
    ):
        self._by_node = by_node
        self._by_group = by_group
        self._group = group

    def with_inflow(self, state: DataFrame, values: DataFrame) -> DataFrame:
        """Add ``inflow``: the weighted sum of the linked nodes' ``value``."""
        totals = (
            self._by_node.join(values)
            .groupBy(*self._group)
            .agg(F.sum("value").alias("all"))
        )
        sums = (
            self._by_group.join(totals)
            .groupBy("node")
            .agg(
                F.sum(F.col("weight") * F.col("all")).alias("all"),
                F.sum("weight").alias("own"),
            )
        )
        inflow = F.coalesce(F.col("all") - F.col("own") * F.col("value"), F.lit(0))
        return (
            state.join(sums, "node", "left")
            .withColumn("inflow", inflow)
            .drop("all", "own")
        )


def _save_with_residual(
    network: _LinkMatrixOperator, state: DataFrame, damping: float
) -> MaterializedResult:
    """Store the state with its scaled residual ``value`` and that times the matrix, ``image``."""
    degree = F.col("degree")
    residual = F.col("residual")
    value = F.col("value")
    state = state.withColumn("value", residual / F.greatest(degree, F.lit(1)))
    state = network.with_inflow(state, state.select("node", "value"))
    return materialize(
        state.withColumn("image", degree * value - damping * F.col("inflow")).drop(
            "inflow"
        ),
        energy=F.sum(residual * value),
        curvature=F.sum(F.col("image") * value),
        worst=F.max(F.abs(residual)),
        mass=F.sum("rank"),
    )


def _update_solver_state(state: DataFrame, step: float, momentum: float) -> DataFrame:
    return state.withColumns(
        {
            "direction": F.col("value") + momentum * F.col("direction"),
            "direction_image": F.col("image") + momentum * F.col("direction_image"),
        }
    ).withColumns(
        {
            "rank": F.col("rank") + step * F.col("degree") * F.col("direction"),
            "residual": F.col("residual") - step * F.col("direction_image"),
        }
    )


def pagerank(
    nodes: DataFrame,
    memberships: DataFrame,
    group: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """``degree`` and ``pagerank`` of each distinct ``node``, each rank within ``tolerance``.

    A group has an integer ``weight``, and two nodes are linked by the sum over the groups they
    share. A negative group can thus cancel links, as long as no sum falls below zero. The rank
    of unlinked nodes is shared among all.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("need 0 <= damping < 1 and a positive tolerance")
    # A residual of at most e leaves every value, and so their sum, within a share e of the truth.
    allowed_residual = tolerance / (2 + tolerance)
    members = materialize(memberships)
    with RepeatedJoin(members, ["node"]) as by_node, RepeatedJoin(
        members, group
    ) as by_group:
        network = _LinkMatrixOperator(by_node, by_group, group)
        ones = nodes.withColumn("value", F.lit(1))
        linked = (F.col("inflow") > 0).cast("double")
        start = network.with_inflow(ones, ones).select(
            "node",
            F.col("inflow").alias("degree"),
            (1 - linked).alias("rank"),
            linked.alias("residual"),
            F.lit(0.0).alias("direction"),
            F.lit(0.0).alias("direction_image"),
        )
        state = _save_with_residual(network, materialize(start).rows, damping)
        step, momentum = 1.0, 0.0
        while state.count and state.figures["worst"] > allowed_residual:
            energy = state.figures["energy"]
            step = energy / (state.figures["curvature"] - momentum * energy / step)
            finished = state
            state = _save_with_residual(
                network, _update_solver_state(state.rows, step, momentum), damping
            )
            momentum = state.figures["energy"] / energy
            finished.discard()
    members.discard()
    share = F.col("rank") / (state.figures["mass"] or 1.0)
    return state.rows.select("node", "degree", share.alias("pagerank"))
