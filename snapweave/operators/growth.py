"""Growth accounting: classify users as new, retained, resurrected, churned or stale each day.

A lifecycle snapshot is a date list plus columns derived from it. The reports are computed directly
from active days, so they never generate a row for every user and day.

``activity`` is the output of ``daily_activity``: one row per user and ``activity_date``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.arrays import first_item, last_item
from snapweave.functions.lifecycle import (
    RETAINED,
    STALE,
    WEEKLY_GAP,
    daily_state,
    weekly_state,
)
from snapweave.functions.numbers import sum_where
from snapweave.operators.activity import (
    ACTIVITY_DATE,
    DATES_ACTIVE,
    DateListModel,
    datelist_backfill,
    datelist_snapshot,
    datelist_step,
    filter_up_to,
)
from snapweave.operators.combine import Buckets
from snapweave.operators.periods import PartitionStrategy, by_key
from snapweave.operators.skew import repartition_for_fan_out
from snapweave.operators.streaks import collapse_runs


def _date_list_model(user: str) -> DateListModel:
    return DateListModel((user,), day="date", newest_first=False)


def with_lifecycle(date_lists: DataFrame) -> DataFrame:
    """Add the first and last active dates and the states as of ``date``, from ``dates_active``."""
    last_active_date = last_item(DATES_ACTIVE)
    is_active = last_active_date == F.col("date")
    gap = F.datediff(
        "date",
        F.when(is_active, last_item(DATES_ACTIVE, skip=1)).otherwise(last_active_date),
    )
    return date_lists.select(
        *(name for name in date_lists.columns if name != DATES_ACTIVE),
        first_item(DATES_ACTIVE).alias("first_active_date"),
        last_active_date.alias("last_active_date"),
        daily_state(is_active, gap).alias("daily_active_state"),
        weekly_state(is_active, gap).alias("weekly_active_state"),
        DATES_ACTIVE,
    )


def lifecycle_step(
    previous: DataFrame,
    activity: DataFrame,
    user: str,
    day: date,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Build the snapshot for ``day`` from its activity and the previous day's snapshot."""
    return with_lifecycle(
        datelist_step(previous, activity, _date_list_model(user), day, buckets)
    )


def lifecycle_snapshot(activity: DataFrame, user: str, day: date) -> DataFrame:
    """Build the snapshot for ``day`` from all activity up to that day.

    ``activity`` may contain duplicate days or be a streaming DataFrame.
    """
    return with_lifecycle(datelist_snapshot(activity, _date_list_model(user), day))


def lifecycle_backfill(
    activity: DataFrame,
    user: str,
    end: date,
    start: date | None = None,
    place: PartitionStrategy = by_key,
) -> DataFrame:
    """Backfill snapshots through ``end``, from each user's first active day or from ``start``."""
    return with_lifecycle(
        datelist_backfill(activity, _date_list_model(user), end, start, place)
    )


def lifecycle_corrections(
    snapshots: DataFrame, late_activity: DataFrame, user: str, start: date, end: date
) -> DataFrame:
    """Return the snapshot rows changed by late-arriving activity dated ``start`` to ``end``.

    The result has the user, the ``date`` and the structs ``old`` (null for a missing row) and
    ``new``. Each existing row lists all of its active days, so correcting it needs only that row
    and the late activity. No earlier events are read, and an interrupted repair is safe to rerun.
    """
    join_keys = [user, "date"]
    fields = [name for name in snapshots.columns if name not in join_keys]
    existing = snapshots.where(F.col("date").between(start, end)).join(
        late_activity, user, "left_semi"
    )
    existing_dates = F.col("old")[DATES_ACTIVE]
    merged_dates = F.coalesce(
        F.sort_array(F.array_union(existing_dates, DATES_ACTIVE)), DATES_ACTIVE
    )
    changed = (
        datelist_backfill(late_activity, _date_list_model(user), end)
        .join(
            existing.select(*join_keys, F.struct(*fields).alias("old")),
            join_keys,
            "left",
        )
        .withColumn(DATES_ACTIVE, merged_dates)
        .where(~existing_dates.eqNullSafe(F.col(DATES_ACTIVE)))
    )
    return with_lifecycle(changed).select(
        *join_keys, "old", F.struct(*fields).alias("new")
    )


def _inactivity_end_date(user: str, end: date) -> Column:
    """Return the day before the user's next active day, or ``end`` if there is none."""
    next_active_date = F.lead(ACTIVITY_DATE).over(
        Window.partitionBy(user).orderBy(ACTIVITY_DATE)
    )
    return F.coalesce(next_active_date - 1, F.lit(end))


def _days_since_previous_activity(user: str) -> Column:
    prev_active_date = F.lag(ACTIVITY_DATE).over(
        Window.partitionBy(user).orderBy(ACTIVITY_DATE)
    )
    return F.datediff(ACTIVITY_DATE, prev_active_date)


def growth_summary(
    activity: DataFrame, user: str, end: date, period_days: int = 1
) -> DataFrame:
    """Count users per state and compute ``net_growth`` for every period through ``end``.

    A period is ``period_days`` long. Both ``activity`` and the result's ``date`` identify a
    multi-day period by its first day.

    No rows are generated for inactive users. Churned users are the previous period's active users
    who were not retained, and stale users are all other inactive users seen so far.
    """
    counts = (
        filter_up_to(activity, end)
        .withColumn("gap", _days_since_previous_activity(user))
        .groupBy(ACTIVITY_DATE)
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("gap").isNull()).alias("new"),
            F.count_if(F.col("gap") == period_days).alias("retained"),
        )
    )
    age_days = F.datediff("date", ACTIVITY_DATE)
    active, new, retained = (
        sum_where(age_days == 0, name) for name in ("active", "new", "retained")
    )
    churned = sum_where(age_days == period_days, "active") - retained
    metrics = {
        "n_new": new,
        "n_retained": retained,
        "n_resurrected": active - new - retained,
        "n_churned": churned,
        "n_stale": F.sum("new") - active - churned,
        "active_users": active,
        "net_growth": active - retained - churned,
    }
    report_dates = F.sequence(
        ACTIVITY_DATE, F.lit(end), F.make_dt_interval(F.lit(period_days))
    )
    return (
        counts.withColumn("date", F.explode(report_dates))
        .groupBy("date")
        .agg(*alias_columns(metrics))
    )


def rolling_distinct_users(
    activity: DataFrame, user: str, end: date, **windows: int
) -> DataFrame:
    """Count exact distinct users per trailing window of days, for every ``date`` through ``end``.

    Each user is attributed only to their latest active day, so the counts are additive. This
    avoids both duplicating days per window and a distinct aggregation.
    """
    max_window = max(windows.values())
    idle_days = F.least(
        F.datediff(_inactivity_end_date(user, end), ACTIVITY_DATE), F.lit(max_window)
    )
    interval_counts = (
        filter_up_to(activity, end)
        .withColumn("idle_days", idle_days)
        .groupBy(ACTIVITY_DATE, "idle_days")
        .count()
    )
    # Extend capped intervals to the end date so days without activity also get a row.
    # The extra days fall outside every window, so the counts are unaffected.
    interval_end = F.when(
        F.col("idle_days") < max_window, F.date_add(ACTIVITY_DATE, "idle_days")
    )
    report_dates = F.explode(
        F.sequence(ACTIVITY_DATE, interval_end.otherwise(F.lit(end)))
    )
    age_days = F.datediff("date", ACTIVITY_DATE)
    return (
        interval_counts.withColumn("date", report_dates)
        .groupBy("date")
        .agg(
            *(
                sum_where(age_days < days, "count").alias(name)
                for name, days in windows.items()
            )
        )
    )


def weekly_state_runs(activity: DataFrame, user: str, end: date) -> DataFrame:
    """Build the SCD Type 2 history of each user's weekly state, with ``active_days`` per run.

    Each active day expands to at most three constant-state intervals: the day itself, the retained
    days after it and the stale days after those. Collapsing these gives the same runs as daily
    snapshots.
    """

    def build_interval(
        state: Column, start_date: Column, end_date: Column, active_days: int
    ) -> Column:
        fields = {"weekly_active_state": state, "first": start_date, "last": end_date}
        return F.struct(*alias_columns(fields), F.lit(active_days).alias("active"))

    day = F.col(ACTIVITY_DATE)
    inactivity_end = F.col("until")
    intervals = F.array(
        build_interval(weekly_state(F.lit(True), F.col("gap")), day, day, 1),
        build_interval(
            F.lit(RETAINED), day + 1, F.least(day + WEEKLY_GAP, inactivity_end), 0
        ),
        build_interval(F.lit(STALE), day + (WEEKLY_GAP + 1), inactivity_end, 0),
    )
    return collapse_runs(
        repartition_for_fan_out(filter_up_to(activity, end), [user])
        .withColumns(
            {
                "gap": _days_since_previous_activity(user),
                "until": _inactivity_end_date(user, end),
            }
        )
        .select(user, F.inline(intervals))
        .where(F.col("first") <= F.col("last")),
        [user],
        ["first"],
        ["weekly_active_state"],
        start_date=F.min("first"),
        end_date=F.max("last"),
        active_days=F.sum("active"),
    )
