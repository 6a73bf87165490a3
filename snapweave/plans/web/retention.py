"""Retention reports. A user's cohort is their first active day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.numbers import rounded_percent
from snapweave.functions.ordering import nulls_last
from snapweave.functions.times import day_of
from snapweave.operators.activity import ACTIVITY_DATE
from snapweave.operators.dashboard import (
    LEVEL,
    OVERALL,
    dashboard_grouping_sets,
    enrich_events,
)
from snapweave.operators.retention import (
    cohorts_from_activity,
    cohorts_from_latest,
    retention_by_cohort,
    retention_by_first_weekday,
)
from snapweave.plans.web.growth import USERS_GROWTH_ACCOUNTING
from snapweave.plans.web.inputs import (
    DEVICE_COLUMNS,
    HIT,
    LATEST_DAY,
    dated,
    read_devices,
    read_hits,
    user_activity,
)
from snapweave.sources.warehouse import Warehouse


def _build_cohorts(
    spark: SparkSession, source_dir: str, last_day: date, warehouse: str | None
) -> DataFrame:
    if warehouse is None:
        activity_df = user_activity(read_hits(spark, source_dir))
        return cohorts_from_activity(activity_df, HIT.user, last_day)
    # Each snapshot lists all earlier active dates, even if their partitions are missing.
    snapshot_df = (
        Warehouse(spark, warehouse).table(USERS_GROWTH_ACCOUNTING).read(last_day)
    )
    return cohorts_from_latest(snapshot_df, last_day)


def cohort_retention_report(
    spark: SparkSession,
    source_dir: str,
    *,
    last_day: date = LATEST_DAY,
    cohort: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Report daily retention rates for all cohorts, or only for ``cohort`` if given.

    Reads the stored lifecycle table if ``warehouse`` is set, otherwise the raw hits.
    """
    report_df = retention_by_cohort(
        _build_cohorts(spark, source_dir, last_day, warehouse), cohort
    )
    return report_df.orderBy("date", "cohort_dow", "days_since_signup")


def retention_by_weekday(
    spark: SparkSession,
    source_dir: str,
    *,
    last_day: date = LATEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Rank first-visit weekdays by retention rate at each cohort age.

    Reads the stored lifecycle table if ``warehouse`` is set, otherwise the raw hits.
    """
    return retention_by_first_weekday(
        _build_cohorts(spark, source_dir, last_day, warehouse)
    )


def retention_by_first_device(
    spark: SparkSession,
    source_dir: str,
    *,
    last_day: date = LATEST_DAY,
    ages: tuple[int, ...] = (1, 7, 30),
) -> DataFrame:
    """Report day-N retention for each N in ``ages`` by first-hit OS, device type and browser."""
    users_df = (
        dated(read_hits(spark, source_dir))
        .groupBy(HIT.user)
        .agg(
            F.min(nulls_last(HIT.time, "device_id")).alias("first"),
            F.collect_set(ACTIVITY_DATE).alias("days"),
        )
    )
    retention_date = F.date_add(day_of(F.col("first")[HIT.time]), "days_since_signup")
    device_counts_df = (
        users_df.withColumn("days_since_signup", F.explode(F.lit(sorted(set(ages)))))
        .where(retention_date <= last_day)
        .groupBy("first.device_id", "days_since_signup")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.array_contains("days", retention_date)).alias("active"),
        )
    )
    devices_df = read_devices(spark, source_dir)
    return dashboard_grouping_sets(
        enrich_events(
            device_counts_df, devices_df, "device_id", DEVICE_COLUMNS, how="left"
        ),
        [*((name,) for name in DEVICE_COLUMNS), ()],
        within=["days_since_signup"],
        ungrouped=None,
        eligible_users=F.sum("users"),
        active_count=F.sum("active"),
    ).select(
        LEVEL,
        F.coalesce(*DEVICE_COLUMNS, F.lit(OVERALL)).alias("dimension_value"),
        "days_since_signup",
        "eligible_users",
        "active_count",
        rounded_percent("active_count", "eligible_users").alias("pct_active"),
    )


JOBS = (cohort_retention_report, retention_by_weekday, retention_by_first_device)
