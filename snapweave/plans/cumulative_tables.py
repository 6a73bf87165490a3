"""Loaders that build cumulative warehouse tables from their source facts."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapweave.operators import activity, cumulative, growth
from snapweave.operators.combine import Buckets
from snapweave.operators.periods import Period, in_tiles, shift_period
from snapweave.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class SnapshotOperators:
    """Equivalent ways to build snapshots: full rebuild, incremental step and optional backfill."""

    snapshot: Callable[..., DataFrame]
    step: Callable[..., DataFrame]
    backfill: Callable[..., DataFrame] | None = None


HISTORY_OPERATORS = SnapshotOperators(
    cumulative.cumulative_snapshot,
    cumulative.cumulative_step,
    cumulative.cumulative_backfill,
)
DATE_LIST_OPERATORS = SnapshotOperators(
    activity.datelist_snapshot, activity.datelist_step, activity.datelist_backfill
)
LIFECYCLE_OPERATORS = SnapshotOperators(
    growth.lifecycle_snapshot, growth.lifecycle_step, growth.lifecycle_backfill
)


@dataclass(frozen=True)
class Loader:
    """Loads ``table`` from ``facts`` using the operators in ``recipe``, configured by ``model``."""

    table: SnapshotTable
    facts: DataFrame
    recipe: SnapshotOperators
    model: object

    def start(self, period: Period) -> None:
        """Bootstrap an empty table with one snapshot, built from all facts through ``period``."""
        self.table.start(
            period, lambda: self.recipe.snapshot(self.facts, self.model, period)
        )

    def advance(self, period: Period) -> None:
        """Write a snapshot incrementally from the previous snapshot and this period's facts."""

        def build_next_snapshot(previous: DataFrame, buckets: Buckets) -> DataFrame:
            return self.recipe.step(previous, self.facts, self.model, period, buckets)

        self.table.advance(period, build_next_snapshot)

    def load(self, period: Period) -> DataFrame:
        """Load and return a snapshot, bootstrapping the previous period if the table is empty."""
        self.start(shift_period(period, -1))
        self.advance(period)
        return self.table.read(period)

    def backfill(self, first_period: Period | None, last_period: Period) -> DataFrame:
        """Overwrite a range of snapshots in one pass, and return the full table."""
        self.table.backfill(self._snapshots, first_period, last_period)
        return self.table.read()

    def complete(self, last_period: Period) -> None:
        """Backfill all missing snapshots through ``last_period`` in one pass."""
        self.table.complete(self._snapshots, last_period)

    def fill(self, periods: Collection[Period]) -> None:
        """Backfill any missing snapshots for ``periods`` in one pass."""
        self.table.fill(self._snapshots, periods)

    def _snapshots(self, first_period: Period | None, last_period: Period) -> DataFrame:
        return self.recipe.backfill(
            self.facts, self.model, last_period, first_period, in_tiles
        )
