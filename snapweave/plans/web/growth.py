"""Jobs for the daily user lifecycle table and growth accounting reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.lifecycle import STATES
from snapweave.functions.text import join_with_commas
from snapweave.operators.activity import ACTIVITY_DATE, DATES_ACTIVE, filter_up_to
from snapweave.operators.combine import union_all
from snapweave.operators.growth import (
    growth_summary,
    lifecycle_corrections,
    rolling_distinct_users,
    weekly_state_runs,
)
from snapweave.operators.periods import rows_per_day
from snapweave.operators.sizing import repartition_by_size
from snapweave.plans.cumulative_tables import LIFECYCLE_OPERATORS, Loader
from snapweave.plans.web.inputs import (
    HIT,
    LATEST_DAY,
    dated,
    is_late,
    read_hits,
    exclude_purged_users,
    user_activity,
)
from snapweave.scratch import materialize
from snapweave.sources.snapshots import SnapshotTable
from snapweave.sources.warehouse import Table, TableSpec, Warehouse

# Rolling window lengths, in days, for daily, weekly and monthly active users.
ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}

USERS_GROWTH_ACCOUNTING = TableSpec(
    "users_growth_accounting",
    """
    user_id string, date date, first_active_date date, last_active_date date,
    daily_active_state string, weekly_active_state string, dates_active array<date>
    """,
    partition_by=("date",),
    key=("user_id", "date"),
    labels={"daily_active_state": STATES, "weekly_active_state": STATES},
)


def lifecycle_loader(warehouse: Warehouse, activity: DataFrame) -> Loader:
    """The loader of ``users_growth_accounting``, from one row per user and active day."""
    table = SnapshotTable(warehouse, USERS_GROWTH_ACCOUNTING)
    return Loader(
        table, exclude_purged_users(activity, warehouse), LIFECYCLE_OPERATORS, HIT.user
    )


def growth_accounting_load(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = date(2023, 1, 10),
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally load one day into the lifecycle table and return that day's snapshot."""
    activity = user_activity(read_hits(spark, source_dir))
    snapshot = lifecycle_loader(Warehouse(spark, warehouse), activity).load(day)
    return snapshot.withColumn(DATES_ACTIVE, join_with_commas(DATES_ACTIVE))


def growth_accounting_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date | None = None,
    last_day: date = LATEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the lifecycle table in a single pass and return its snapshots."""
    activity = user_activity(read_hits(spark, source_dir))
    df = lifecycle_loader(Warehouse(spark, warehouse), activity).backfill(
        first_day, last_day
    )
    return df.withColumn(DATES_ACTIVE, join_with_commas(DATES_ACTIVE))


def repair_lifecycle(
    table: Table, late_activity: DataFrame, last_day: date
) -> DataFrame:
    """Merge late-arriving activity into a lifecycle table whose latest partition is ``last_day``.

    Only partitions with corrections are rewritten. Returns the ``lifecycle_corrections`` output.
    """
    if max(table.partitions(), default=str(last_day)) != str(last_day):
        raise ValueError(f"{table.spec.name} does not end with {last_day}")
    late = materialize(
        filter_up_to(late_activity, last_day), first_day=F.min(ACTIVITY_DATE)
    )
    first_day = late.figures["first_day"] or last_day
    corrections = materialize(
        lifecycle_corrections(table.read(), late.rows, HIT.user, first_day, last_day),
        days=F.collect_set("date"),
    )
    if days := corrections.figures["days"]:
        key_cols = list(table.spec.key)
        existing = table.read_any(days)
        corrected = corrections.rows.select(*key_cols, "new.*")
        # Users have a row for every day since their first, so the latest snapshot is enough to
        # derive the row count of every partition.
        latest = union_all(
            [table.read_any([last_day]), corrected.where(F.col("date") == last_day)]
        )
        cohorts = rows_per_day(latest, "first_active_date").items()
        row_counts = {
            day: sum(n for start, n in cohorts if start <= day) for day in sorted(days)
        }
        # Avoid an anti join: Spark would push it below the repartition and shuffle the rows twice.
        unchanged = (
            repartition_by_size(existing, key_cols, sum(row_counts.values()))
            .join(
                corrected.select(*key_cols, F.lit(True).alias("replaced")),
                key_cols,
                "left",
            )
            .where(F.isnull("replaced"))
            .drop("replaced")
        )
        table.publish_sized(union_all([unchanged, corrected]), row_counts)
    return corrections.rows


def growth_late_repair(
    spark: SparkSession,
    source_dir: str,
    *,
    last_day: date = LATEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Correct the lifecycle table for late-arriving hits that missed their daily load.

    Returns old and new values for rows whose first active date, last active date or daily state
    changed.
    """
    hits = read_hits(spark, source_dir)
    catalog = Warehouse(spark, warehouse)
    on_time_loader = lifecycle_loader(catalog, user_activity(hits.where(~is_late())))
    if all(day <= last_day for day in on_time_loader.table.periods()):
        on_time_loader.complete(last_day)
    late_activity = exclude_purged_users(user_activity(hits.where(is_late())), catalog)

    def get_fields(version: str) -> list[Column]:
        return [
            F.col(version)["first_active_date"].alias(f"{version}_first_active_date"),
            F.col(version)["last_active_date"].alias(f"{version}_last_active_date"),
            F.col(version)["daily_active_state"].alias(f"{version}_state"),
        ]

    return (
        repair_lifecycle(on_time_loader.table, late_activity, last_day)
        .where(F.struct(*get_fields("old")) != F.struct(*get_fields("new")))
        .select(
            F.col(HIT.user).cast("bigint"),
            "date",
            *get_fields("old"),
            *get_fields("new"),
        )
    )


def growth_daily_summary(
    spark: SparkSession, source_dir: str, *, last_day: date = LATEST_DAY
) -> DataFrame:
    """Count each day's new, retained, resurrected, churned and stale users, and net growth."""
    return growth_summary(
        user_activity(read_hits(spark, source_dir)), HIT.user, last_day
    )


def growth_weekly_summary(
    spark: SparkSession, source_dir: str, *, last_day: date = LATEST_DAY
) -> DataFrame:
    """Compute growth accounting by calendar week, with ``quick_ratio`` (users gained / churned).

    Weeks start on Monday. Unlike the rolling weekly state, this reports week-over-week churn.
    A partial week truncated by ``last_day`` has fewer ``days_observed`` and a null ratio, because
    users who appear to have churned may still return that week.
    """
    week_start = F.trunc(ACTIVITY_DATE, "week").alias(ACTIVITY_DATE)
    user_weeks = (
        filter_up_to(dated(read_hits(spark, source_dir)), last_day)
        .select(HIT.user, week_start)
        .distinct()
    )
    gained = F.col("n_new") + F.col("n_resurrected")
    return (
        growth_summary(user_weeks, HIT.user, last_day, period_days=7)
        .withColumnRenamed("date", "week")
        .withColumn(
            "days_observed", F.least(F.datediff(F.lit(last_day), "week") + 1, F.lit(7))
        )
        .withColumn("is_complete", F.col("days_observed") == 7)
        .withColumn(
            "quick_ratio",
            F.when(F.col("is_complete"), F.try_divide(gained, "n_churned")),
        )
    )


def user_state_scd(
    spark: SparkSession, source_dir: str, *, last_day: date = LATEST_DAY
) -> DataFrame:
    """Return SCD Type 2 history of each user's weekly state, a compact form of daily snapshots."""
    return weekly_state_runs(
        user_activity(read_hits(spark, source_dir)), HIT.user, last_day
    )


def rolling_active_users(
    spark: SparkSession, source_dir: str, *, last_day: date = LATEST_DAY
) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for each day."""
    activity = user_activity(read_hits(spark, source_dir))
    counts = rolling_distinct_users(activity, HIT.user, last_day, **ACTIVE_USER_WINDOWS)
    return counts.withColumn("stickiness", F.try_divide("dau", "mau"))


JOBS = (
    growth_accounting_load,
    growth_accounting_backfill,
    growth_late_repair,
    growth_daily_summary,
    growth_weekly_summary,
    user_state_scd,
    rolling_active_users,
)
