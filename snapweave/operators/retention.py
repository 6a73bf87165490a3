"""Cohort retention: the percentage of users first seen on a day who are active on each later day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapweave.functions.lifecycle import ACTIVE_STATES
from snapweave.functions.numbers import rounded_percent
from snapweave.functions.times import weekday_from_sunday
from snapweave.operators.activity import ACTIVITY_DATE, DATES_ACTIVE, filter_up_to
from snapweave.operators.periods import carry_forward

COHORT = "first_active_date"


def cohorts_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compute ``cohort_size`` and ``active_count`` per ``first_active_date`` and ``date``."""
    return snapshots.groupBy(COHORT, "date").agg(
        F.count("*").alias("cohort_size"),
        F.count_if(F.col("daily_active_state").isin(*ACTIVE_STATES)).alias(
            "active_count"
        ),
    )


def cohorts_from_activity(activity: DataFrame, user_col: str, end: date) -> DataFrame:
    """Compute the same result as ``cohorts_from_snapshots`` from one row per user and active day.

    Inactive days are filled per cohort rather than per user, so cost scales with activity volume.
    """
    first_active_date = F.min(ACTIVITY_DATE).over(Window.partitionBy(user_col))
    return _fill_missing_days(
        filter_up_to(activity, end).withColumn(COHORT, first_active_date), end
    )


def cohorts_from_latest(snapshot: DataFrame, end: date) -> DataFrame:
    """Compute cohort counts from just the ``end`` lifecycle snapshot, without shuffling user rows."""
    return _fill_missing_days(
        snapshot.select(COHORT, F.explode(DATES_ACTIVE).alias(ACTIVITY_DATE)), end
    )


def _fill_missing_days(active_days: DataFrame, end: date) -> DataFrame:
    counts = active_days.groupBy(COHORT, ACTIVITY_DATE).count()
    cohort_size = F.first("count").over(
        Window.partitionBy(COHORT).orderBy(ACTIVITY_DATE)
    )
    filled_days = carry_forward(
        counts.withColumn("cohort_size", cohort_size),
        [COHORT],
        ACTIVITY_DATE,
        "date",
        end,
    )
    active_count = F.when(
        F.col("date") == F.col(ACTIVITY_DATE), F.col("count")
    ).otherwise(0)
    return filled_days.select(
        COHORT, "date", "cohort_size", active_count.alias("active_count")
    )


def _with_weekday_and_age(cohorts: DataFrame) -> DataFrame:
    return cohorts.withColumns(
        {
            "cohort_dow": weekday_from_sunday(COHORT),
            "days_since_signup": F.datediff("date", COHORT),
        }
    )


def retention_by_cohort(
    cohorts: DataFrame, cohort_date: date | None = None
) -> DataFrame:
    """Return each cohort's daily active percentage, optionally filtered to ``cohort_date``."""
    if cohort_date is not None:
        cohorts = cohorts.where(F.col(COHORT) == cohort_date)
    return _with_weekday_and_age(cohorts).select(
        "date",
        "cohort_dow",
        "days_since_signup",
        "active_count",
        rounded_percent("active_count", "cohort_size").alias("pct_active"),
    )


def retention_by_first_weekday(cohorts: DataFrame) -> DataFrame:
    """Aggregate retention by signup weekday and rank weekdays per cohort age. Ties share a rank."""
    rank_window = Window.partitionBy("days_since_signup").orderBy(F.desc("pct_active"))
    return (
        _with_weekday_and_age(cohorts)
        .groupBy("cohort_dow", "days_since_signup")
        .agg(
            F.sum("cohort_size").alias("eligible_users"),
            F.sum("active_count").alias("active_count"),
        )
        .withColumn("pct_active", rounded_percent("active_count", "eligible_users"))
        .withColumn("weekday_rank", F.rank().over(rank_window))
    )
