"""Daily pipeline: loads date lists, bitmaps and the lifecycle table one day at a time."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.lifecycle import CHURNED, NEW
from snapweave.operators.activity import ACTIVITY_DATE, filter_up_to
from snapweave.operators.combine import union_all
from snapweave.operators.periods import period_range
from snapweave.parallel import run_concurrently
from snapweave.plans.cumulative_tables import Loader
from snapweave.plans.web.activity import (
    HOSTS_CUMULATED,
    USER_DEVICES_CUMULATED,
    daily_user_activity,
    date_list_loader,
    flagged_bitmaps,
)
from snapweave.plans.web.growth import USERS_GROWTH_ACCOUNTING, lifecycle_loader
from snapweave.plans.web.inputs import HIT, LATEST_DAY, ONE_DAY
from snapweave.scratch import materialize
from snapweave.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


class DailyRun:
    """Loads a range of days. Progress is inferred solely from the stored partitions."""

    def __init__(
        self, warehouse: Warehouse, activity: DataFrame, first_day: date, last_day: date
    ):
        """``activity`` has one row per user, browser and active day."""
        if last_day < first_day:
            raise ValueError(f"{last_day} is before {first_day}")
        self.days = period_range(first_day, last_day)
        self._spark = activity.sparkSession
        self._warehouse = warehouse
        self._activity, self._staged = activity, False
        self._lists = warehouse.table(USER_DEVICES_CUMULATED)
        self._bitmaps = warehouse.table(HOSTS_CUMULATED)
        self._lifecycle = warehouse.table(USERS_GROWTH_ACCOUNTING)

    def start_tables(self) -> None:
        """Seed each empty cumulative table from full history, as of the day before the range.

        Hits are aggregated only once and reused for both tables and the subsequent daily loads.
        """
        if not (self._lists.is_empty() or self._lifecycle.is_empty()):
            return
        self._stage(filter_up_to(self._activity, self.days[-1]))
        prev_day = self.days[0] - ONE_DAY
        run_concurrently(
            self._spark,
            *(partial(loader.start, prev_day) for loader in self._loaders()),
        )

    def pending(self) -> list[date]:
        """Return the first day missing from any table, and all later days in the range."""
        tables = (self._lists, self._bitmaps, self._lifecycle)
        completed = set.intersection(*(set(table.partitions()) for table in tables))
        return list(dropwhile(lambda day: str(day) in completed, self.days))

    def resume(self, max_days: int | None = None) -> None:
        """Load the pending days, up to ``max_days`` if given, with a single scan of the hits."""
        days = self.pending()[:max_days]
        if days and not self._staged:
            self._stage(
                self._activity.where(
                    F.col(ACTIVITY_DATE).between(days[0], self.days[-1])
                )
            )
        for day in days:
            self._load(day)
            log.info("loaded %s", day)

    def _stage(self, activity: DataFrame) -> None:
        # Sort by date to enable data skipping when loading a single day.
        self._activity = materialize(activity.sortWithinPartitions(ACTIVITY_DATE)).rows
        self._staged = True

    def _loaders(self) -> tuple[Loader, Loader]:
        user_days = self._activity.select(HIT.user, ACTIVITY_DATE).distinct()
        list_loader = date_list_loader(self._warehouse, self._activity)
        return list_loader, lifecycle_loader(self._warehouse, user_days)

    def _load(self, day: date) -> None:
        # Check both tables first to fail before any write if the previous day is missing.
        self._lists.require(day - ONE_DAY)
        self._lifecycle.require(day - ONE_DAY)
        list_loader, growth_loader = self._loaders()

        def load_lists_and_bitmaps() -> None:
            list_loader.advance(day)
            self._bitmaps.publish(
                flagged_bitmaps(self._lists.read(day)), day, known_unique=True
            )

        run_concurrently(
            self._spark, load_lists_and_bitmaps, partial(growth_loader.advance, day)
        )

    def report(self) -> DataFrame:
        """Return stored row counts for each day in the range, including days with no activity."""

        def select_flags(table: Table, **conditions: Column) -> DataFrame:
            run_date = F.col(table.spec.partition_by[0]).alias("run_date")
            return table.read(*self.days).select(run_date, *alias_columns(conditions))

        state = F.col("daily_active_state")
        flags = union_all(
            [
                self._spark.range(1).select(
                    F.explode(F.lit(self.days)).alias("run_date")
                ),
                select_flags(self._lists, datelist_rows=F.lit(True)),
                select_flags(
                    self._bitmaps, weekly_active_rows=F.col("dim_is_weekly_active")
                ),
                select_flags(
                    self._lifecycle,
                    growth_rows=F.lit(True),
                    new_users=state == NEW,
                    churned_users=state == CHURNED,
                ),
            ]
        )
        counts = (
            F.count_if(name).alias(name) for name in flags.columns if name != "run_date"
        )
        return flags.groupBy("run_date").agg(*counts)


def web_daily_run(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2023, 1, 26),
    last_day: date = LATEST_DAY,
    days_per_pass: int = 3,
    warehouse: str | None = None,
) -> DataFrame:
    """Load date lists, bitmaps and lifecycle snapshots for a date range and return row counts.

    Days are loaded in batches of ``days_per_pass``. Each batch resumes from the stored partitions,
    the same way the run recovers from a failure.
    """
    if days_per_pass < 1:
        raise ValueError("days_per_pass must be positive")
    activity = daily_user_activity(spark, source_dir)
    run = DailyRun(Warehouse(spark, warehouse), activity, first_day, last_day)
    run.start_tables()
    while run.pending():
        run.resume(days_per_pass)
    return run.report()


JOBS = (web_daily_run,)
