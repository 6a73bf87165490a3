"""Periodic snapshot tables, with period tracking, backfills and incremental updates.

A snapshot contains every entity's full history and is much larger than one period's facts, so it
is bucketed and sorted by entity. An incremental update reads one bucket per task, shuffles only
the facts, and writes the result with the same bucketing.

Each partition records its bucket count in a marker that is removed when the partition is
overwritten. A partition written by a backfill, repair or purge is therefore shuffled once, by the
next incremental update.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from snapweave.operators.combine import Buckets
from snapweave.operators.periods import Period, period_range, shift_period
from snapweave.settings import BYTES_PER_FILE, get_shuffle_partitions
from snapweave.sources.declarations import declared
from snapweave.sources.warehouse import Table, TableSpec, Warehouse

# Builds a period's snapshot from the previous one, with the given bucketing and unique keys.
Step = Callable[[DataFrame, Buckets], DataFrame]

# Builds all snapshots in an inclusive period range. A start of None means the full history.
Backfill = Callable[[Period | None, Period], DataFrame]

MIN_BUCKETS = 4

_BUCKETS_MARKER_PREFIX = "_buckets_"
_ORIGIN_MARKER_PREFIX = "origin_"

# Spark appends the bucket ID to the name of each bucketed file.
_BUCKET_FILE_PATTERN = re.compile(r"part-.*_\d+\..*")


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


class SnapshotTable(Table):
    """A table partitioned by day or by an integer period, and bucketed by its first key column."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse.folder / spec.name, spec)
        is_daily = self.schema[self._partition_column].dataType == DateType()
        self._parse = date.fromisoformat if is_daily else int

    def periods(self) -> list[Period]:
        """Return the stored periods in ascending order."""
        return sorted(map(self._parse, self.partitions()))

    def origin(self) -> Period | None:
        """Return the first period of history, or None until a full-history load records it."""
        return min(map(self._parse, self.marks(_ORIGIN_MARKER_PREFIX)), default=None)

    def is_begun(self) -> bool:
        return self.origin() is not None or super().is_begun()

    def history_through(self, last: Period) -> DataFrame | None:
        """Return all snapshots from the origin through ``last``, or None unless all are stored."""
        if (origin := self.origin()) is None:
            return None
        required = period_range(origin, last)
        return self.read_any(required) if set(required) <= set(self.periods()) else None

    def backfill(self, build: Backfill, first: Period | None, last: Period) -> None:
        """Overwrite the snapshots for a range of periods.

        Snapshots are many times larger than their facts, so they are written without a shuffle.
        """
        written_periods = self.publish(
            build(first, last), regroup=False, known_unique=True
        )
        if first is None:
            self._settle(written_periods, last)
        else:
            self.mark_started()

    def complete(self, build: Backfill, last: Period) -> None:
        """Backfill missing snapshots through ``last``, leaving existing ones unchanged."""
        if (origin := self.origin()) is None:
            is_missing = ~F.col(self._partition_column).isin(self.periods())
            self.publish(
                build(None, last).where(is_missing), regroup=False, known_unique=True
            )
            self._settle(self.periods(), last)
        else:
            self.fill(build, period_range(min(origin, last), last))

    def fill(self, build: Backfill, periods: Collection[Period]) -> None:
        """Backfill any of the given periods that have no snapshot."""
        if missing := sorted(set(periods) - set(self.periods())):
            df = build(missing[0], missing[-1]).where(
                F.col(self._partition_column).isin(missing)
            )
            self.publish(df, *missing, regroup=False, known_unique=True)

    def start(self, value: Period, build: Callable[[], DataFrame]) -> None:
        """Write an empty table's first snapshot, deriving the bucket count from the input size."""
        if self.is_empty():
            df = build()
            count = min(
                self._buckets_for(_estimate_input_bytes(df)),
                get_shuffle_partitions(self.spark),
            )
            buckets = Buckets(self.spec.key[:1], max(count, MIN_BUCKETS))
            self._publish_in(buckets, buckets.place(df), value, known_unique=False)
            self.mark_started()

    def advance(self, period: Period, step: Step) -> None:
        """Build and publish the snapshot for ``period`` from the previous stored snapshot.

        The bucket count is reused until the buckets have doubled in size or are far too small.
        """
        previous_period = shift_period(period, -1)
        previous_df = self.snapshot(previous_period)
        buckets = self.buckets(previous_period)
        target_count = self._buckets_for(self.partition_folder(previous_period).size())
        if buckets is None or not target_count / 2 < buckets.count <= 4 * target_count:
            buckets = Buckets(self.spec.key[:1], target_count)
        self._publish_in(buckets, step(previous_df, buckets), period, known_unique=True)

    def buckets(self, period: Period) -> Buckets | None:
        """Return a snapshot's bucket spec, or None if it is unbucketed or was later appended to."""
        names = self.partition_folder(period).names()
        counts = [
            int(name.removeprefix(_BUCKETS_MARKER_PREFIX))
            for name in names
            if name.startswith(_BUCKETS_MARKER_PREFIX)
        ]
        all_bucketed = all(
            _BUCKET_FILE_PATTERN.fullmatch(name)
            for name in names
            if name[0] not in "._"
        )
        return (
            Buckets(self.spec.key[:1], counts[0])
            if len(counts) == 1 and all_bucketed
            else None
        )

    def snapshot(self, period: Period) -> DataFrame:
        """Read one snapshot. If bucketed, grouping or joining on its bucket key won't shuffle it."""
        if (buckets := self.buckets(period)) is None:
            return self.read(period)
        file_schema = StructType(
            [col for col in self.schema if col.name != self._partition_column]
        )
        with declared(
            self.partition_folder(period), file_schema, buckets=buckets
        ) as table_name:
            df = self.spark.table(table_name)
        return df.withColumn(self._partition_column, F.lit(period)).select(
            *self.schema.names
        )

    def _buckets_for(self, size_bytes: int) -> int:
        return max(MIN_BUCKETS, math.ceil(size_bytes / BYTES_PER_FILE.get(self.spark)))

    def _publish_in(
        self, buckets: Buckets, df: DataFrame, period: Period, known_unique: bool
    ) -> None:
        def write_bucketed(validated_df: DataFrame) -> None:
            layout = {"partition_by": self.spec.partition_by, "buckets": buckets}
            with declared(self.folder, self.schema, **layout) as table_name:
                aligned_df = validated_df.select(*self.spark.table(table_name).columns)
                aligned_df.write.insertInto(table_name, overwrite=True)

        if self.publish(df, period, known_unique=known_unique, write=write_bucketed):
            (
                self.partition_folder(period)
                / f"{_BUCKETS_MARKER_PREFIX}{buckets.count}"
            ).create()

    def _settle(self, written_periods: list[Period], last: Period) -> None:
        """Finalize a full-history load: fill gaps with empty partitions and record the origin."""
        origin = min([*written_periods, last])
        for period in set(period_range(origin, last)) - set(self.periods()):
            self._publish_empty(period)
        self.mark(f"{_ORIGIN_MARKER_PREFIX}{origin}")
