"""Arbitrary-width activity bitmaps per user and browser, updated daily without date arrays."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.wide_bitmaps import WideBitmap
from snapweave.operators.long_history import (
    BITMAP,
    HistoryModel,
    history_snapshot,
    history_step,
)
from snapweave.operators.periods import period_range
from snapweave.plans.cumulative_tables import Loader, SnapshotOperators
from snapweave.plans.web.activity import BROWSER_DATES, daily_user_activity
from snapweave.plans.web.inputs import HIT, LATEST_DAY, ONE_DAY, exclude_purged_users
from snapweave.sources.snapshots import SnapshotTable
from snapweave.sources.warehouse import TableSpec, Warehouse

HISTORY_BITMAP_RECIPE = SnapshotOperators(history_snapshot, history_step)

_TABLE_PREFIX = "activity_history_"


def history_table_spec(width: int) -> TableSpec:
    """Return the table spec for a bitmap width. Each width is stored in a separate table."""
    return TableSpec(
        f"{_TABLE_PREFIX}{width}",
        "user_id string, browser_type string, as_of date, bitmap array<bigint>",
        partition_by=("as_of",),
        key=("user_id", "browser_type", "as_of"),
        nullable_key=("browser_type",),
    )


def list_history_tables(warehouse: Warehouse) -> list[TableSpec]:
    """Return the specs of all activity history tables in the warehouse."""
    matches = (
        re.fullmatch(rf"{_TABLE_PREFIX}(\d+)", name)
        for name in warehouse.folder.names()
    )
    return [history_table_spec(int(match[1])) for match in matches if match]


def _build_activity_flags(
    layout: WideBitmap, **ranges: tuple[str, ...]
) -> list[Column]:
    predicates = {"any": layout.any_active, "all": layout.all_active}
    flags = []
    for mode, range_specs in ranges.items():
        for range_spec in range_specs:
            if not (match := re.fullmatch(r"(\d+)-(\d+)", range_spec)):
                raise ValueError(
                    f"a range of ages is written like 1-30, not {range_spec!r}"
                )
            start, end = map(int, match.groups())
            flags.append(
                predicates[mode](BITMAP, start, end).alias(
                    f"active_{mode}_{start}_{end}"
                )
            )
    return flags


def activity_long_history_load(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2023, 1, 29),
    as_of: date = LATEST_DAY + ONE_DAY,
    width: int = 90,
    any_of: tuple[str, ...] = ("1-30", "31-90"),
    all_of: tuple[str, ...] = ("63-65",),
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally load daily bitmaps of any width and return activity flags for lookback ranges.

    An empty table is initialized as of ``first_day``. Each later missing snapshot, and ``as_of``
    itself, is built from the previous snapshot and one day's hits. ``any_of`` and ``all_of`` are
    ranges of days before ``as_of``, where 1 is the previous day.
    """
    layout = WideBitmap(width)
    flags = _build_activity_flags(layout, any=any_of, all=all_of)
    catalog = Warehouse(spark, warehouse)
    table = SnapshotTable(catalog, history_table_spec(width))
    activity = exclude_purged_users(daily_user_activity(spark, source_dir), catalog)
    loader = Loader(
        table, activity, HISTORY_BITMAP_RECIPE, HistoryModel(BROWSER_DATES.keys, layout)
    )
    loader.start(min(first_day, as_of))
    last_loaded_day = max(
        (day for day in table.periods() if day < as_of), default=as_of
    )
    for day in period_range(last_loaded_day + ONE_DAY, as_of):
        loader.advance(day)
    return table.read(as_of).select(
        F.col(HIT.user).cast("bigint"),
        "browser_type",
        layout.digits(BITMAP).alias("bits"),
        layout.days_active(BITMAP, 1, width).alias("active_days"),
        *flags,
    )


JOBS = (activity_long_history_load,)
