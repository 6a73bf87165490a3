"""Skew-safe aggregation over the later events in each user's day.

A bot can generate a third of all events, so a window partitioned by user, or even by user and day,
can overload a task. Skewed user-days are split into roughly task-sized slices, and only one
aggregate per slice is shared between them. Without skew, the only overhead is sampling the users
and timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapweave.functions import as_column
from snapweave.functions.times import MICROS_PER_DAY, day_of, micros_of_day
from snapweave.operators.combine import union_all
from snapweave.operators.sizing import repartition_by_size, estimated_rows
from snapweave.operators.skew import hash_salt
from snapweave.operators.slices import sample_positions, with_slices
from snapweave.operators.streaks import Reduction
from snapweave.scratch import materialize


@dataclass(frozen=True)
class EventModel:
    """Column names for an event's user, step, timestamp and derived calendar day."""

    user: str
    step: str
    time: str
    day: str

    @property
    def user_day(self) -> list[str]:
        return [self.user, self.day]


def dedupe_events(events: DataFrame, model: EventModel) -> DataFrame:
    """Deduplicate events with a non-null user and add the day. Null steps and times are kept."""
    return (
        events.where(F.col(model.user).isNotNull())
        .select(model.user, model.step, model.time)
        .distinct()
        .withColumn(model.day, day_of(model.time))
    )


def filter_timed_events(events: DataFrame, model: EventModel) -> DataFrame:
    """Keep events with a non-null user and timestamp, and add the day column."""
    valid_events = events.where(
        F.col(model.user).isNotNull() & F.col(model.time).isNotNull()
    )
    return valid_events.withColumn(model.day, day_of(model.time))


@dataclass(frozen=True)
class SlicedDays:
    """Timestamped events, split by ``keys`` into groups that each fit in one task.

    ``quiet`` holds the non-skewed user-days, each a single group. ``busy`` holds the skewed ones,
    split into time-ordered slices; a slice for a single hot timestamp is salted into several parts.
    Only skewed days can have enough duplicates to need deduplication before a shuffle, so ``busy``
    is already distinct. ``n_events`` is an estimate used only to choose the number of partitions.
    """

    quiet: DataFrame
    busy: DataFrame | None
    keys: list[str]
    n_events: int

    def placed(self, *extra_dfs: DataFrame) -> DataFrame:
        """Union the events with ``extra_dfs`` and repartition by ``keys``. Duplicates may remain."""
        events = [self.quiet] if self.busy is None else [self.quiet, self.busy]
        return repartition_by_size(
            union_all([*events, *extra_dfs]), self.keys, self.n_events
        )

    def grouped(self, *extra_dfs: DataFrame) -> DataFrame:
        """Return the deduplicated result of ``placed``."""
        return self.placed(*extra_dfs).distinct()


def slice_skewed_days(
    events: DataFrame, model: EventModel, ties: Sequence[str] = ()
) -> SlicedDays:
    """Split skewed user-days into slices ordered by time and ``ties``.

    Applies ``filter_timed_events`` and adds ``_heavy``, ``_slice`` and ``_part``. The input is
    scanned twice, regardless of how often the result is used.
    """
    timed = filter_timed_events(events, model).select(
        *model.user_day, model.step, model.time
    )
    position = F.struct(model.time, *ties) if ties else F.col(model.time)
    sample = sample_positions(timed, model.user_day, position)
    # The size-based estimate accounts for wide rows, and the sample for highly compressed ones.
    n_events = max(estimated_rows(events), sample.n_rows)
    sliced = with_slices(timed, model.user_day, position, sample)
    if sliced is None:
        defaults = {"_heavy": F.lit(False), "_slice": F.lit(0), "_part": F.lit(0)}
        return SlicedDays(timed.withColumns(defaults), None, model.user_day, n_events)
    salted = sliced.withColumn("_part", hash_salt([model.step])).drop("_parts")
    # Writing skewed days to a separate directory would force each task to sort all of its input.
    materialized = materialize(salted).rows
    is_skewed = F.col("_heavy")
    keys = [*model.user_day, "_slice", "_part"]
    return SlicedDays(
        materialized.where(~is_skewed),
        materialized.where(is_skewed).distinct(),
        keys,
        n_events,
    )


def _aggregate_later_slices(
    skewed_events: DataFrame, model: EventModel, measures: dict[str, Reduction]
) -> DataFrame:
    """Aggregate ``measures`` over all later slices into ``_rest``, one row per slice and part."""
    desc_window = Window.partitionBy(*model.user_day).orderBy(F.desc("_slice"))
    later_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_aggs, later_aggs = [], []
    for name, (agg_func, value) in measures.items():
        slice_aggs.append(agg_func(as_column(value)).alias(name))
        later_aggs.append(agg_func(F.col(name)).over(later_window).alias(name))
    return (
        skewed_events.groupBy(*model.user_day, "_slice")
        .agg(F.max("_part").alias("_part"), *slice_aggs)
        .select(
            *model.user_day, "_slice", "_part", F.struct(*later_aggs).alias("_rest")
        )
        .withColumn("_part", F.explode(F.sequence(F.lit(0), "_part")))
    )


def aggregate_later_events(
    events: DataFrame,
    model: EventModel,
    ties: Sequence[str] = (),
    **measures: Reduction,
) -> DataFrame:
    """For each distinct timestamped event, aggregate ``measures`` over the rest of its user-day.

    A measure is null if there are no later events. Events with the same timestamp are excluded from
    each other's aggregates unless ``ties`` specifies tiebreaker columns.
    """
    aggregated = aggregate_later_events_in_slices(
        slice_skewed_days(events, model, ties), model, ties, **measures
    )
    return aggregated.select(*model.user_day, model.step, model.time, *measures)


def aggregate_later_events_in_slices(
    days: SlicedDays,
    model: EventModel,
    ties: Sequence[str] = (),
    /,
    **measures: Reduction,
) -> DataFrame:
    """Compute ``aggregate_later_events`` for days already sliced with the same ``ties``.

    The ``keys`` columns and partitioning are preserved. Each slice gets a summary row that follows
    its events in time and holds the aggregate of all later slices, so a window within the slice
    covers the rest of the day.
    """
    values = {name: as_column(value) for name, (_, value) in measures.items()}
    is_event = F.col(model.time).isNotNull()
    if days.busy is None:
        partitioned = days.placed()
    else:
        partitioned = days.placed(_aggregate_later_slices(days.busy, model, measures))
        values = {
            name: F.when(is_event, value).otherwise(F.col("_rest")[name])
            for name, value in values.items()
        }

    position = F.coalesce(micros_of_day(model.time), F.lit(MICROS_PER_DAY))
    base_window = Window.partitionBy(*days.keys)
    sort_cols = [*map(F.desc_nulls_last, ["_at", *ties])]
    desc_window = base_window.orderBy(*sort_cols)
    # The extra sort columns make duplicates adjacent. Both windows share one sort, which is the
    # only place a task buffers its events.
    event_cols = [model.time, model.step]
    dedupe_window = base_window.orderBy(*sort_cols, *event_cols)
    same_time, same_step = (
        F.lag(name).over(dedupe_window).eqNullSafe(F.col(name)) for name in event_cols
    )
    later_window = (desc_window.rowsBetween if ties else desc_window.rangeBetween)(
        Window.unboundedPreceding, -1
    )
    later_aggs = {
        name: agg_func(F.col(name)).over(later_window)
        for name, (agg_func, _) in measures.items()
    }
    return (
        partitioned.withColumn("_at", position)
        .withColumn("_repeat", is_event & same_time & same_step)
        .where(~F.col("_repeat"))
        .withColumns(values)
        .withColumns(later_aggs)
        .where(is_event)
        .select(*days.keys, model.step, model.time, *measures)
    )
