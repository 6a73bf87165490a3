"""Monthly arrays of daily counts: one row per key, month and metric, with one element per day.

Unlike a date list, this preserves the counts, yet has about 30 times fewer rows than a daily
table. A metric that is 0 for the whole month has no row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.operators.activity import ACTIVITY_DATE
from snapweave.operators.combine import align_by_key

MONTH = "month_start"
METRIC = "metric_name"
DAILY_COUNTS = "daily_counts"

_LONGEST_MONTH = 31


def monthly_arrays(
    activity: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate daily ``metrics`` columns into monthly arrays with one element per calendar day."""
    day = F.dayofmonth(ACTIVITY_DATE)
    count = F.col("count")
    daily_sums = (
        F.sum(F.when(day == n + 1, count).otherwise(0)) for n in range(_LONGEST_MONTH)
    )
    return (
        activity.unpivot([*keys, ACTIVITY_DATE], list(metrics), METRIC, "count")
        .where(F.col("count") != 0)
        .groupBy(*keys, F.trunc(ACTIVITY_DATE, "month").alias(MONTH), METRIC)
        .agg(F.array(*daily_sums).alias(DAILY_COUNTS))
        .withColumn(
            DAILY_COUNTS, F.slice(DAILY_COUNTS, 1, F.dayofmonth(F.last_day(MONTH)))
        )
    )


def replace_days(
    existing: DataFrame,
    activity: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    """Overwrite days ``start`` through ``end`` in ``existing`` with counts from ``activity``.

    Counts are replaced rather than incremented, so reloading the same days is idempotent.
    """
    incoming = activity.where(F.col(ACTIVITY_DATE).between(start, end))
    grain = [*keys, MONTH, METRIC]
    aligned = align_by_key(
        grain, old=existing, new=monthly_arrays(incoming, keys, metrics)
    )
    old_counts = F.col("old")[DAILY_COUNTS]
    new_counts = F.col("new")[DAILY_COUNTS]

    def select_count(_: Column, index: Column) -> Column:
        in_range = (F.col(MONTH) + index).between(start, end)
        return F.zeroifnull(
            F.get(F.when(in_range, new_counts).otherwise(old_counts), index)
        )

    merged = aligned.select(
        *grain,
        F.transform(F.coalesce(new_counts, old_counts), select_count).alias(
            DAILY_COUNTS
        ),
    )
    return merged.where(F.exists(DAILY_COUNTS, lambda x: x != 0))
