"""Forward filling of periods with no activity."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapweave.operators.sizing import STORED_ROW_BYTES, save_sized, required_task_count
from snapweave.operators.skew import repartition_for_fan_out
from snapweave.settings import BYTES_PER_FILE, ROWS_PER_TASK

Period = int | date

# Maximum number of periods per backfill task. A task writes one file per period.
_MAX_CHUNK_PERIODS = 32

# A task sorts all its snapshots before writing, so one at its fact row limit gets fewer periods.
_LOAD_CHUNK_PERIODS = 4


def shift_period(period: Period, offset: int) -> Period:
    """Add ``offset`` to a period, counting in days if the period is a date."""
    return period + (timedelta(days=offset) if isinstance(period, date) else offset)


def period_range(first: Period, last: Period) -> list[Period]:
    """Return all periods from ``first`` to ``last``, inclusive."""
    max_offset = (last - first).days if isinstance(first, date) else last - first
    return [shift_period(first, offset) for offset in range(max_offset + 1)]


class PartitionedFacts(NamedTuple):
    """Facts partitioned for a backfill. Each ``keys`` group produces periods ``start`` to ``end``."""

    rows: DataFrame
    keys: Sequence[str]
    period: str
    start: Period | Column | None
    end: Period | Column

    def so_far(self) -> WindowSpec:
        """Return a cumulative window over the current and all earlier rows with the same key."""
        window = Window.partitionBy(*self.keys).orderBy(self.period)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def carried(
        self, running_aggs: dict[str, Column], into: str, **options
    ) -> DataFrame:
        """Add the ``running_aggs`` columns, then forward-fill the rows with ``carry_forward``."""
        rows = self.rows.withColumns(running_aggs)
        return carry_forward(
            rows, self.keys, self.period, into, self.end, self.start, **options
        )


def by_key(
    rows: DataFrame, keys: Sequence[str], period: str, start: Period | None, end: Period
) -> PartitionedFacts:
    """Partition by key, keeping all of a key's periods in one task. Suits unpersisted snapshots."""
    return PartitionedFacts(
        repartition_for_fan_out(rows, keys), keys, period, start, end
    )


def in_tiles(
    rows: DataFrame, keys: Sequence[str], period: str, start: Period | None, end: Period
) -> PartitionedFacts:
    """Partition into tiles of one file-sized key bucket by one chunk of periods. Runs a Spark job.

    A snapshot is about as large as its source facts, so their measured size alone determines the
    number of files per period. More chunks increase parallelism without adding files. Each fact is
    replicated to its own chunk and all later ones. The number of facts a task computes or receives
    is bounded, as is the number of replicas or snapshots it produces from them.
    """
    spark = rows.sparkSession
    facts = save_sized(rows, first=F.min(period))
    size_bytes = facts.folder.size()
    effective_rows = max(facts.count, size_bytes // STORED_ROW_BYTES, 1)
    n_buckets = max(
        math.ceil(size_bytes / BYTES_PER_FILE.get(spark)),
        required_task_count(spark, effective_rows),
    )
    first_period = end if facts.figures["first"] is None else facts.figures["first"]
    first_period = first_period if start is None else max(first_period, start)
    n_periods = max(1, len(period_range(first_period, end)))
    # The latest chunks are the largest and run first, so two waves of tasks balance the load.
    target_chunks = math.ceil(2 * spark.sparkContext.defaultParallelism / n_buckets)
    max_periods_per_task = (
        _LOAD_CHUNK_PERIODS * ROWS_PER_TASK.get(spark) * n_buckets // effective_rows
    )
    chunk_length = min(
        math.ceil(n_periods / target_chunks), max_periods_per_task, _MAX_CHUNK_PERIODS
    )
    n_chunks = math.ceil(n_periods / chunk_length)

    # A map task also buffers every replica it emits. With keys from one bucket, it writes to few tiles.
    n_map_tasks = n_buckets * math.ceil(n_chunks / max_periods_per_task)
    source_df = (
        facts.rows if n_map_tasks == 1 else facts.rows.repartition(n_map_tasks, *keys)
    )
    effective_start = F.greatest(period, F.lit(first_period))
    age = (
        F.datediff(F.lit(end), effective_start)
        if isinstance(end, date)
        else end - effective_start
    )
    chunk_index = F.explode(
        F.sequence(F.lit(0), F.floor(age / chunk_length).cast("int"))
    )
    tile_id = F.col("_tile") * n_buckets + F.pmod(F.hash(*keys), F.lit(n_buckets))
    tiled_df = source_df.withColumn("_tile", chunk_index).withColumn("_tile", tile_id)
    chunk_end = (
        F.lit(end) - F.floor(F.col("_tile") / n_buckets).cast("int") * chunk_length
    )
    return PartitionedFacts(
        tiled_df.repartitionById(n_chunks * n_buckets, "_tile"),
        ["_tile", *keys],
        period,
        F.greatest(chunk_end - (chunk_length - 1), F.lit(first_period)),
        chunk_end,
    )


PartitionStrategy = Callable[
    [DataFrame, Sequence[str], str, Period | None, Period], PartitionedFacts
]


def carry_forward(
    rows: DataFrame,
    keys: Sequence[str],
    period: str,
    into: str,
    end: Period | Column,
    start: Period | Column | None = None,
    periods: Callable[[Column, Column], Column] = F.sequence,
) -> DataFrame:
    """Forward-fill each row until its key's next row, or through ``end`` if there is none.

    Periods must be integers or dates, unique within a key and no later than ``end``. The output
    period is written to column ``into``, and periods before ``start`` are excluded. ``periods``
    receives the first and last period a row covers and may return a subset of that range.

    Only the input rows are shuffled. The filled rows, which make up most of the output, are
    generated after the shuffle and need no calendar join.
    """
    next_period = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    effective_start = (
        F.col(period) if start is None else F.greatest(period, F.lit(start))
    )
    return (
        rows.withColumn("_until", F.coalesce(next_period - 1, F.lit(end)))
        .where(effective_start <= F.col("_until"))
        .withColumn(into, F.explode(periods(effective_start, F.col("_until"))))
        .drop("_until")
    )


def collect_distinct_days(rows: DataFrame, column: str) -> list[date]:
    """Return the sorted, distinct, non-null dates in ``column``.

    Runs a Spark job. The collected result is bounded by the number of calendar days.
    """
    return sorted(rows.select(column).distinct().agg(F.collect_list(column)).first()[0])


def rows_per_day(
    rows: DataFrame, column: str, size_expr: Column | None = None
) -> dict[date, int]:
    """Map each non-null date in ``column``, in order, to its row count or ``size_expr`` aggregate."""
    by_day = rows.where(F.col(column).isNotNull()).groupBy(column)
    return dict(
        sorted(by_day.agg(F.count("*") if size_expr is None else size_expr).collect())
    )
