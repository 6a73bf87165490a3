"""Community detection by synchronous label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapweave.operators.combine import union_all
from snapweave.operators.skew import RepeatedJoin, lookup_join
from snapweave.scratch import MaterializedResult, materialize
from snapweave.settings import ROWS_PER_TILE


@dataclass(frozen=True)
class _LargeGroupVotes:
    """Vote aggregation for groups too large to replicate their vote counts to every member.

    Nodes in the same set of large groups share a ``crowd`` key and one set of vote counts. A label
    that a node receives only from those groups can win only if it ranks first in those counts, or
    second behind the node's own label. Each node therefore gets just the top two as candidates,
    and looks up the shared counts for its other candidates.
    """

    group: str
    of_node: DataFrame
    groups: DataFrame

    @classmethod
    def find(cls, memberships: DataFrame, group: str) -> _LargeGroupVotes:
        # Identify each set of groups by a 128-bit hash to avoid collecting the set.
        hash_parts = (
            F.bit_xor(F.xxhash64(F.lit(seed), group)).cast("string") for seed in (1, 2)
        )
        node_crowds = materialize(
            memberships.groupBy("node").agg(
                F.concat_ws(":", *hash_parts).alias("crowd")
            )
        )
        groups = (
            lookup_join(memberships, node_crowds.rows, ["node"])
            .select("crowd", group)
            .distinct()
        )
        return cls(group, node_crowds.rows, materialize(groups).rows)

    def tally(self, group_votes: DataFrame) -> DataFrame:
        joined = lookup_join(group_votes, self.groups, [self.group])
        return joined.groupBy("crowd", "label").agg(F.sum("votes").alias("crowd_votes"))

    def candidates(self, vote_counts: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("crowd").orderBy(
            F.desc("crowd_votes"), "label"
        )
        top_labels = vote_counts.withColumn(
            "place", F.row_number().over(rank_window)
        ).where(F.col("place") <= 2)
        node_candidates = lookup_join(self.of_node, top_labels, ["crowd"])
        return node_candidates.select("node", "label", F.lit(0).alias("votes"))


def _sum_votes(vote_dfs: list[DataFrame]) -> DataFrame:
    return (
        union_all(vote_dfs)
        .groupBy("node", "label")
        .agg(F.sum("votes").alias("votes"), F.max("n_groups").alias("n_groups"))
    )


def _select_top_labels(totals: DataFrame) -> MaterializedResult:
    label = F.min(F.struct(-F.col("votes"), "label"))["label"].alias("label")
    return materialize(
        totals.groupBy("node").agg(label, F.max("n_groups").alias("n_groups"))
    )


def _select_top_labels_with_large_groups(
    vote_dfs: list[DataFrame],
    group_votes: DataFrame,
    large_group_votes: _LargeGroupVotes,
) -> MaterializedResult:
    vote_counts = materialize(large_group_votes.tally(group_votes))
    totals = materialize(
        _sum_votes([*vote_dfs, large_group_votes.candidates(vote_counts.rows)])
    )
    keyed = lookup_join(totals.rows, large_group_votes.of_node, ["node"], "left")
    joined = lookup_join(keyed, vote_counts.rows, ["crowd", "label"], "left")
    top_labels = _select_top_labels(
        joined.withColumn("votes", F.col("votes") + F.zeroifnull("crowd_votes"))
    )
    vote_counts.discard()
    totals.discard()
    return top_labels


def _propagate_labels_once(
    labels: DataFrame,
    by_node: RepeatedJoin,
    by_group: RepeatedJoin,
    large_group_votes: _LargeGroupVotes | None,
) -> MaterializedResult:
    """Run one iteration and return each node's next ``label``, preserving ``n_groups``."""
    member_labels = by_node.join(labels.select("node", "label"))
    group_votes = member_labels.groupBy(*by_group.keys, "label").agg(
        F.count("*").alias("votes")
    )
    # Group counts include a node's own label once per group; adjust it to a single vote in total.
    vote_dfs = [
        by_group.join(group_votes),
        labels.withColumn("votes", 1 - F.col("n_groups")),
    ]
    if large_group_votes is None:
        return _select_top_labels(_sum_votes(vote_dfs))
    return _select_top_labels_with_large_groups(
        vote_dfs, group_votes, large_group_votes
    )


def label_propagation(memberships: DataFrame, group: str, passes: int) -> DataFrame:
    """Return each node's ``community`` and ``community_size`` after exactly ``passes`` iterations.

    Each node starts with its own id as its label. In each iteration, all nodes simultaneously
    adopt the label with the most votes, breaking ties by the smallest label. Every other member of
    a node's groups has one vote per shared group, and the node itself has one vote.
    """
    members = materialize(memberships)
    sizes = members.rows.groupBy(group).count()
    large_groups = sizes.where(
        F.col("count") > ROWS_PER_TILE.get(memberships.sparkSession)
    ).select(group)
    large_group_votes = None
    small_group_members = members
    if not large_groups.isEmpty():
        large_group_votes = _LargeGroupVotes.find(
            lookup_join(members.rows, large_groups, [group], "left_semi"), group
        )
        small_group_members = materialize(
            lookup_join(members.rows, large_groups, [group], "left_anti")
        )

    nodes = members.rows.groupBy("node").agg(F.count("*").alias("n_groups"))
    labels = materialize(nodes.withColumn("label", F.col("node")))
    with RepeatedJoin(members, ["node"]) as by_node, RepeatedJoin(
        small_group_members, [group]
    ) as by_group:
        for _ in range(passes):
            previous, labels = labels, _propagate_labels_once(
                labels.rows, by_node, by_group, large_group_votes
            )
            previous.discard()

    communities = labels.rows.select("node", F.col("label").alias("community"))
    sizes = communities.groupBy("community").agg(F.count("*").alias("community_size"))
    return lookup_join(communities, sizes, ["community"])
