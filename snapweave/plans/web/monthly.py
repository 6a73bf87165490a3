"""Daily hit and signup hit counts per user, stored as monthly arrays and loaded incrementally."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.arrays import array_sum
from snapweave.functions.text import join_with_commas
from snapweave.operators.activity import daily_activity, filter_up_to
from snapweave.operators.monthly_metrics import (
    DAILY_COUNTS,
    monthly_arrays,
    replace_days,
)
from snapweave.operators.periods import period_range
from snapweave.plans.web.inputs import (
    HIT,
    LATEST_DAY,
    ONE_DAY,
    SIGNUP,
    read_hits,
    exclude_purged_users,
)
from snapweave.sources.warehouse import MissingPartition, TableSpec, Warehouse

METRICS = ("hits", "signup_hits")

USER_MONTHLY_METRICS = TableSpec(
    "user_monthly_metrics",
    "user_id string, month_start date, metric_name string, daily_counts array<bigint>",
    partition_by=("month_start",),
    key=("user_id", "month_start", "metric_name"),
    labels={"metric_name": METRICS},
)

_LAST_DAY_MARKER_PREFIX = "through_"


class MonthlyMetrics:
    """Loader for the ``user_monthly_metrics`` table.

    A 0 can mean no activity or a day not yet loaded, so a watermark records the last loaded day.
    """

    def __init__(self, warehouse: Warehouse, hits: DataFrame):
        self.table = warehouse.table(USER_MONTHLY_METRICS)
        aggs = dict(zip(METRICS, [F.count("*"), F.count_if(F.col(HIT.step) == SIGNUP)]))
        self._activity = exclude_purged_users(
            daily_activity(hits, HIT.user, HIT.time, **aggs), warehouse
        )

    def loaded_through(self) -> date | None:
        return max(
            map(date.fromisoformat, self.table.marks(_LAST_DAY_MARKER_PREFIX)),
            default=None,
        )

    def start(self, day: date) -> None:
        """Backfill all history through ``day``, unless the initial load has already completed."""
        if self.loaded_through() is None:
            self.table.publish(
                monthly_arrays(filter_up_to(self._activity, day), [HIT.user], METRICS)
            )
            if not self.table.has(month := day.replace(day=1)):
                self.table.publish(self.table.read_any([]), month)
            self.table.mark(f"{_LAST_DAY_MARKER_PREFIX}{day}")

    def load(self, first_day: date, last_day: date) -> None:
        """Load or reload a date range from its hits, overwriting only the affected months."""
        watermark = self.loaded_through()
        if watermark is None or watermark < first_day - ONE_DAY:
            raise MissingPartition(
                f"{self.table.spec.name} has no day {first_day - ONE_DAY}"
            )
        months = sorted(
            {day.replace(day=1) for day in period_range(first_day, last_day)}
        )
        self.table.require(*(month for month in months if month <= watermark))
        existing = self.table.read_any(months)
        updated = replace_days(
            existing, self._activity, [HIT.user], METRICS, first_day, last_day
        )
        self.table.publish(updated, *months, known_unique=True)
        self.table.mark(f"{_LAST_DAY_MARKER_PREFIX}{last_day}")


def user_monthly_metrics_load(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2022, 12, 31),
    last_day: date = LATEST_DAY,
    single_days: int = 2,
    warehouse: str | None = None,
) -> DataFrame:
    """Load a date range into each user's monthly arrays of daily counts and return the table.

    An empty table is first backfilled with all history before ``first_day``. The first
    ``single_days`` days are then loaded one at a time, as in a daily schedule, and the remaining
    days in a single catch-up batch.
    """
    if last_day < first_day or single_days < 0:
        raise ValueError(
            "last_day must not be before first_day, nor single_days negative"
        )
    metrics = MonthlyMetrics(Warehouse(spark, warehouse), read_hits(spark, source_dir))
    metrics.start(first_day - ONE_DAY)
    days = period_range(first_day, last_day)
    for day in days[:single_days]:
        metrics.load(day, day)
    if remaining_days := days[single_days:]:
        metrics.load(remaining_days[0], remaining_days[-1])
    return metrics.table.read().withColumns(
        {
            HIT.user: F.col(HIT.user).cast("bigint"),
            DAILY_COUNTS: join_with_commas(DAILY_COUNTS),
            "total": array_sum(DAILY_COUNTS),
        }
    )


JOBS = (user_monthly_metrics_load,)
