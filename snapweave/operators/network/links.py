"""Helpers for undirected links, represented as ``(node, other)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each ``(node, other)`` link in both directions."""
    directions = [("node", "other"), ("other", "node")]
    link_structs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in directions
    )
    return links.select(F.inline(F.array(*link_structs)))


def canonicalize_links(links: DataFrame) -> DataFrame:
    """Drop self-loops, order each link so that ``node < other``, and deduplicate."""
    return (
        links.where(F.col("node") != F.col("other"))
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
        .distinct()
    )
