"""Full loads and incremental merges of the stored teammate and opponent edges.

Additive merges are idempotent only if we track which games the totals include. Each change is
therefore a numbered *step* that records all games included as of that step, writes the edges, and
commits with a ``served`` marker. A merge stages its result first so it can resume if interrupted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.operators.graph import merge_additive_edges
from snapweave.operators.skew import lookup_join
from snapweave.plans.games import graph_model as model
from snapweave.scratch import materialize
from snapweave.sources.warehouse import MissingPartition, TableSpec, Warehouse

PAIR_EDGE_GAMES = TableSpec(
    "pair_edge_games", "game_id bigint, step int", partition_by=("step",)
)

PAIR_EDGE_MERGES = replace(
    model.EDGES,
    name="pair_edge_merges",
    schema=f"{model.EDGES.schema}, action string, step int",
    partition_by=("step",),
    key=(*model.EDGES.key, "step"),
)


class PairEdges:
    """Manages the pair edges in a warehouse's ``edges`` table and tracks the processed games."""

    def __init__(self, warehouse: Warehouse):
        self._edges = warehouse.table(model.EDGES)
        self._games = warehouse.table(PAIR_EDGE_GAMES)
        self._merges = warehouse.table(PAIR_EDGE_MERGES)

    def is_loaded(self) -> bool:
        return bool(self._steps("served"))

    def needs_load(self) -> bool:
        """Return True if no full load has run or the latest one was interrupted."""
        return max(self._steps("load"), default=None) not in self._steps("served")

    @contextmanager
    def loading(self, box_scores: DataFrame) -> Iterator[None]:
        """Track a full load. The body must publish the pair edges of exactly ``box_scores``."""
        step = self._begin(box_scores, "load")
        yield
        self._games.mark(f"served_{step}")

    def load(self, box_scores: DataFrame) -> None:
        with self.loading(box_scores):
            self._edges.publish(model.pair_edges(box_scores), *model.PAIR_TYPES)

    def merge(self, box_scores: DataFrame, season: int) -> DataFrame:
        """Merge unprocessed games from ``box_scores``; return all pair edges with an ``action``.

        Replaying the latest merge returns the same result.
        """
        latest_step = self._settle()
        step_type = f"season{season}"
        processed_games = self._games.read(latest_step).select("game_id")
        new_box_scores = materialize(
            lookup_join(box_scores, processed_games, ["game_id"], "left_anti")
        )
        stored_edges = self._edges.read(*model.PAIR_TYPES)
        if new_box_scores.count:
            latest_step = self._begin(
                processed_games.union(new_box_scores.rows.select("game_id")), step_type
            )
            new_edges = materialize(model.pair_edges(new_box_scores.rows))
            n_edges = stored_edges.count() + new_edges.count
            merged = merge_additive_edges(
                stored_edges, new_edges.rows, model.PAIR_TOTALS, n_edges
            )
            self._merges.publish(
                merged.withColumn("step", F.lit(latest_step)), latest_step
            )
            new_edges.discard()
            self._serve(latest_step)
        new_box_scores.discard()
        if latest_step in self._steps(step_type):
            return self._merges.read(latest_step)
        return stored_edges.withColumn("action", F.lit("unchanged"))

    def _steps(self, marker: str) -> list[int]:
        steps = sorted(map(int, self._games.partitions()))
        return [step for step in steps if self._games.is_marked(f"{marker}_{step}")]

    def _begin(self, df: DataFrame, step_type: str) -> int:
        step = max(map(int, self._games.partitions()), default=0) + 1
        games = df.select("game_id").distinct()
        self._games.publish(games.withColumn("step", F.lit(step)), step)
        self._games.mark(f"{step_type}_{step}")
        return step

    def _serve(self, step: int) -> None:
        self._edges.publish(
            self._merges.read(step), *model.PAIR_TYPES, known_unique=True
        )
        self._games.mark(f"served_{step}")

    def _settle(self) -> int:
        """Complete any interrupted merge and return the current step of the stored edges."""
        step = max([*self._steps("load"), *map(int, self._merges.partitions())])
        if step not in self._steps("served"):
            if not self._merges.has(step):
                raise MissingPartition(
                    "a load of the pair edges was stopped; run it again first"
                )
            self._serve(step)
        return step
