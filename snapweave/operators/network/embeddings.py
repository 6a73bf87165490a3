"""Node embeddings using fast random projection (Chen, Sultan, Tian, Chen and Skiena, CIKM 2019).

Each context is initialized with a random vector. Propagation then alternates between setting each
node to the weighted sum of its contexts and each context to the weighted sum of its nodes. Nodes
with similar neighborhoods get similar embeddings, even if they share no context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.functions.arrays import dot
from snapweave.operators.skew import RepeatedJoin
from snapweave.scratch import read_scratch_tables, materialize


def _initialize_vectors(memberships: DataFrame, dimensions: int) -> DataFrame:
    """Return the initial node vectors. Context signs come from hash bits, so are deterministic."""
    bit_positions = [divmod(dimension, 64) for dimension in range(dimensions)]
    hash_words = {
        f"word_{word}": F.xxhash64(F.lit(word), "context")
        for word, bit in bit_positions
        if bit == 0
    }
    signs = [f"bit_get(word_{word}, {bit}) - 0.5D" for word, bit in bit_positions]
    return _normalized_weighted_sums(memberships.withColumns(hash_words), "node", signs)


def _normalized_weighted_sums(
    df: DataFrame, key: str, component_exprs: list[str]
) -> DataFrame:
    """Return the L2-normalized weighted sum of the ``component_exprs`` vectors for each ``key``."""
    sums_sql = ", ".join(f"sum(weight * ({expr}))" for expr in component_exprs)
    normalized = F.zip_with(
        "vector",
        F.array_repeat(F.sqrt(dot("vector", "vector")), len(component_exprs)),
        lambda component, norm: F.when(norm > 0, component / norm).otherwise(0.0),
    )
    summed = df.groupBy(key).agg(F.expr(f"array({sums_sql})").alias("vector"))
    return summed.select(key, normalized.alias("vector"))


def embed_nodes(
    memberships: DataFrame, dimensions: int = 64, hops: int = 2
) -> DataFrame:
    """Compute a unit ``vector`` for each ``node`` from ``(node, context, weight)`` rows.

    The result combines the vectors from each of the ``hops`` with equal weight.
    """
    if dimensions < 1 or hops < 1:
        raise ValueError("dimensions and hops must be positive")
    members = materialize(memberships)
    component_exprs = [f"vector[{i}]" for i in range(dimensions)]
    layers = [materialize(_initialize_vectors(members.rows, dimensions))]
    with RepeatedJoin(members, ["node"]) as by_node, RepeatedJoin(
        members, ["context"]
    ) as by_context:
        while len(layers) < hops:
            context_vectors = _normalized_weighted_sums(
                by_node.join(layers[-1].rows), "context", component_exprs
            )
            layers.append(
                materialize(
                    _normalized_weighted_sums(
                        by_context.join(context_vectors), "node", component_exprs
                    )
                )
            )
    members.discard()
    return _normalized_weighted_sums(
        read_scratch_tables(layers).withColumn("weight", F.lit(1.0)),
        "node",
        component_exprs,
    )
