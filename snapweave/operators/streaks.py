"""Find runs of consecutive rows in which tracked columns do not change (gaps and islands).

Comparison is null-safe, so the values A, null, A form three runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, as_column, alias_columns
from snapweave.operators.combine import join_on
from snapweave.operators.skew import find_skewed_keys
from snapweave.operators.slices import with_slices

STREAK = "streak_identifier"

# An aggregate that can merge its own partial results (e.g. F.sum, F.min, F.max), and its input.
Reduction = tuple[Callable[[Column], Column], ColumnOrName]


def change_streaks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Add ``change_indicator`` and ``streak_identifier``, which numbers a key's runs from 0.

    A key's first row does not count as a change. One task sorts all rows of a key, which suits data
    with one row per calendar period; for finer-grained data, see ``sliced_runs``.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Structs compare null fields as equal, so the comparison is null only for a key's first row.
    state = F.struct(*tracked)
    change_flag = F.when(state != F.lag(state).over(key_window), 1).otherwise(0)
    return rows.withColumn("change_indicator", change_flag).withColumn(
        STREAK, F.sum("change_indicator").over(cumulative_window)
    )


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Return one row per run with ``keys``, ``streak_identifier``, ``tracked`` and ``measures``."""
    streaks = change_streaks(rows, keys, order_by, tracked)
    return streaks.groupBy(*keys, STREAK, *tracked).agg(*alias_columns(measures))


def sliced_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked: Sequence[str],
    sized_by: DataFrame | None = None,
    **measures: Reduction,
) -> DataFrame:
    """Collapse runs like ``collapse_runs``, handling keys with too many rows to sort in one task.

    Skewed keys, detected in ``rows`` or ``sized_by``, are split into slices, and runs are found
    within each slice. One summary row per slice then gives the offset for its run numbers, and runs
    that span slices are merged.
    """
    aggregations = {
        name: agg_func(as_column(column))
        for name, (agg_func, column) in measures.items()
    }
    may_be_skewed = sized_by is None or find_skewed_keys(sized_by, keys) is not None
    sliced_df = with_slices(rows, keys, F.struct(*order_by)) if may_be_skewed else None
    if sliced_df is None:
        return collapse_runs(rows, keys, order_by, tracked, **aggregations)
    slice_keys = [*keys, "_heavy", "_slice"]
    partial_runs = collapse_runs(
        sliced_df, slice_keys, order_by, tracked, **aggregations
    )
    state = F.struct(*tracked)
    skewed_runs = partial_runs.where(F.col("_heavy"))
    slice_summaries = skewed_runs.groupBy(*slice_keys).agg(
        F.min_by(state, STREAK).alias("_opens"),
        F.max_by(state, STREAK).alias("_closes"),
        F.max(STREAK).alias("_changes"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_change_flag = F.when(
        F.col("_opens") != F.lag("_closes").over(key_window), 1
    ).otherwise(0)
    offsets_df = slice_summaries.withColumn(
        "_all_changes", boundary_change_flag + F.col("_changes")
    ).select(
        *slice_keys,
        (F.sum("_all_changes").over(key_window) - F.col("_changes")).alias("_shift"),
    )
    return (
        join_on(partial_runs, offsets_df, slice_keys, "left", match_nulls=True)
        .groupBy(
            *keys, (F.col(STREAK) + F.zeroifnull("_shift")).alias(STREAK), *tracked
        )
        .agg(
            *(
                agg_func(F.col(name)).alias(name)
                for name, (agg_func, _) in measures.items()
            )
        )
    )
