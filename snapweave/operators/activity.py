"""Daily activity, cumulative date lists and activity bitmaps.

Events are first aggregated to one row per key and day. Group sizes are then bounded by the number
of days, which limits skew: a hot key with a third of all events has no more rows than any other
key that is active every day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.bitmaps import BitmapLayout
from snapweave.functions.times import day_of
from snapweave.operators.combine import Buckets, align_by_key
from snapweave.operators.periods import PartitionStrategy, by_key

ACTIVITY_DATE = "activity_date"
DATES_ACTIVE = "dates_active"


def daily_activity(
    events: DataFrame, user: str, time: str, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Aggregate ``n_events`` and ``measures`` per user, ``by`` columns and ``activity_date``.

    Events with a null user or time are dropped. Nulls in ``by`` form their own group.
    """
    return (
        events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
        .groupBy(user, *by, day_of(time).alias(ACTIVITY_DATE))
        .agg(F.count("*").alias("n_events"), *alias_columns(measures))
    )


def filter_up_to(activity: DataFrame, day: date) -> DataFrame:
    """Return the activity on or before ``day``."""
    return activity.where(F.col(ACTIVITY_DATE) <= day)


@dataclass(frozen=True)
class DateListModel:
    """Date list schema: ``keys``, the snapshot date ``day`` and ``dates_active`` up to that day."""

    keys: tuple[str, ...]
    day: str
    newest_first: bool


def datelist_step(
    previous: DataFrame,
    activity: DataFrame,
    model: DateListModel,
    day: date,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Build the snapshot for ``day`` by merging its activity into the previous day's snapshot."""
    current = activity.where(F.col(ACTIVITY_DATE) == day)
    joined = align_by_key(
        model.keys,
        buckets,
        previous=previous.select(*model.keys, DATES_ACTIVE),
        current=current.select(*model.keys, F.array(ACTIVITY_DATE).alias(DATES_ACTIVE)),
    )
    old = F.col("previous")[DATES_ACTIVE]
    new = F.col("current")[DATES_ACTIVE]
    merged = F.concat(new, old) if model.newest_first else F.concat(old, new)
    return joined.select(
        *model.keys,
        F.lit(day).alias(model.day),
        F.coalesce(merged, old, new).alias(DATES_ACTIVE),
    )


def datelist_snapshot(
    activity: DataFrame, model: DateListModel, day: date
) -> DataFrame:
    """Build the snapshot for ``day`` from all activity up to it. Accepts duplicates and streams."""
    dates = F.sort_array(F.collect_set(ACTIVITY_DATE), asc=not model.newest_first)
    return (
        filter_up_to(activity, day)
        .groupBy(*model.keys)
        .agg(F.lit(day).alias(model.day), dates.alias(DATES_ACTIVE))
    )


def datelist_backfill(
    activity: DataFrame,
    model: DateListModel,
    end: date,
    start: date | None = None,
    place: PartitionStrategy = by_key,
) -> DataFrame:
    """Backfill snapshots through ``end``, from each key's first active day or from ``start``."""
    active_days = filter_up_to(activity, end).select(*model.keys, ACTIVITY_DATE)
    partitioned = place(active_days, model.keys, ACTIVITY_DATE, start, end)
    dates = F.collect_list(ACTIVITY_DATE).over(partitioned.so_far())
    running = {DATES_ACTIVE: F.reverse(dates) if model.newest_first else dates}
    return partitioned.carried(running, model.day).select(
        *model.keys, model.day, DATES_ACTIVE
    )


def datelist_bitmap(
    snapshots: DataFrame,
    model: DateListModel,
    layout: BitmapLayout,
    into: str = "bitmap",
) -> DataFrame:
    """Add a bitmap encoding each date list as of its snapshot date. Requires no shuffle."""
    return snapshots.withColumn(into, layout.encode(DATES_ACTIVE, model.day))


def activity_bitmaps(
    activity: DataFrame, keys: Sequence[str], as_of: date, **layouts: BitmapLayout
) -> DataFrame:
    """Compute one bitmap per layout for each key seen by ``as_of``, without building date lists.

    ``activity`` may contain duplicate days, so dated events can be passed directly. Partial
    aggregation means each task writes one integer per key and layout to the single shuffle.
    """
    bitmaps = {
        name: F.bit_or(layout.day_bit(ACTIVITY_DATE, F.lit(as_of)))
        for name, layout in layouts.items()
    }
    return filter_up_to(activity, as_of).groupBy(*keys).agg(*alias_columns(bitmaps))


def activity_flags(
    bitmaps: DataFrame, layout: BitmapLayout, bitmap: str = "bitmap", **windows: int
) -> DataFrame:
    """Add a flag for *any* activity in each N-day lookback window, excluding the as-of date."""
    return bitmaps.withColumns(
        {
            flag: layout.days_active(bitmap, 1, days) > 0
            for flag, days in windows.items()
        }
    )


def activity_mask_all(
    bitmaps: DataFrame,
    layout: BitmapLayout,
    min_age: int,
    max_age: int,
    bitmap: str = "bitmap",
) -> DataFrame:
    """Add ``days_active`` and ``active_every_day`` for an inclusive range of ages in days."""
    days = layout.days_active(bitmap, min_age, max_age)
    return bitmaps.withColumns(
        {"days_active": days, "active_every_day": days == max_age - min_age + 1}
    )
