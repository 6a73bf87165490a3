"""Idempotent append and upsert Parquet sinks, so micro-batches can be safely replayed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapweave.operators.combine import union_all
from snapweave.sources.warehouse import PartitionValue, Table

BATCH = "batch"
VERSION = "version"


class AppendOnlyTable:
    """An append-only table whose last partition column is ``batch``."""

    def __init__(self, table: Table):
        self._table = table

    def append(self, df: DataFrame, batch_id: int) -> list[PartitionValue]:
        """Write a micro-batch and return the affected partition values, such as dates."""
        return self._table.publish(df.withColumn(BATCH, F.lit(batch_id)))

    def read(
        self,
        partitions: Sequence[PartitionValue | None] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to ``partitions`` and batch IDs below ``before``."""
        df = (
            self._table.read()
            if partitions is None
            else self._table.read_any(partitions)
        )
        return (df if before is None else df.where(F.col(BATCH) < before)).drop(BATCH)


class UpsertTable:
    """A merge-on-read table that supports upserts by key, partitioned by ``version``.

    Batch n writes its changed keys as version 2n, and reads return the rows from each key's
    latest version. Odd versions are reserved for ``roll_forward``. A full snapshot is written
    every ``compact_every`` batches. Reads start from the latest snapshot, so older partitions
    are no longer used and may be expired.
    """

    def __init__(
        self, table: Table, key_columns: Sequence[str], compact_every: int = 16
    ):
        self._table = table
        self._replace_by = key_columns
        self._full_every = 2 * compact_every
        self._from_earlier_run = not table.is_empty()

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert ``updates_df``, replacing all existing rows for the keys it contains."""
        version = 2 * batch_id
        if version % self._full_every == 0 and (
            previous_versions := self._live_versions(before=version)
        ):
            versioned_df = updates_df.withColumn(VERSION, F.lit(version))
            updates_df = self._latest(
                union_all([versioned_df, self._table.read(*previous_versions)])
            )
        self._write(updates_df, version)

    def roll_forward(
        self,
        as_of_column: str,
        period: PartitionValue,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite all rows with ``transform`` unless ``as_of_column`` already equals ``period``.

        Call between batches to advance keys that no batch has updated to the new period.
        """
        if not self._from_earlier_run:
            return
        if not self.read().agg(F.bool_and(F.col(as_of_column) == period)).first()[0]:
            version = self._live_versions()[-1] | 1
            existing_df = self._table.read(*self._live_versions(before=version))
            self._write(transform(self._latest(existing_df)), version)

    def read(self) -> DataFrame:
        """Return the rows from the latest version of each key."""
        return self._latest(self._table.read(*self._live_versions()))

    def _write(self, df: DataFrame, version: int) -> None:
        self._table.publish(df.withColumn(VERSION, F.lit(version)), version)

    def _live_versions(self, before: int | None = None) -> list[int]:
        versions = [
            v
            for v in map(int, self._table.partitions())
            if before is None or v < before
        ]
        snapshot_version = max(
            (v for v in versions if v % self._full_every == 0), default=0
        )
        return sorted(v for v in versions if v >= snapshot_version)

    def _latest(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self._replace_by).orderBy(F.desc(VERSION))
        ranked_df = df.withColumn("_age", F.rank().over(version_window))
        return ranked_df.where(F.col("_age") == 1).drop("_age", VERSION)
