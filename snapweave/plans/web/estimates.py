"""Approximate aggregations whose cost does not grow with the number of users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.operators.activity import ACTIVITY_DATE
from snapweave.operators.combine import union_all
from snapweave.operators.dashboard import cube, dashboard_grouping_sets, enrich_events
from snapweave.operators.funnel import time_to_target
from snapweave.operators.sketches import (
    distinct_sketch,
    frequent_values,
    overlap_sketch,
    rolling_estimates,
    union_estimate,
    weekly_overlaps,
)
from snapweave.plans.web.growth import ACTIVE_USER_WINDOWS
from snapweave.plans.web.inputs import (
    DEVICE_COLUMNS,
    HIT,
    LATEST_DAY,
    ONE_DAY,
    SIGNUP,
    dated,
    read_devices,
    read_hits,
)
from snapweave.sources.warehouse import TableSpec, Warehouse

# One row per day or week. Partitioned by grain, as per-period partitions would be too small.
USER_SKETCHES = TableSpec(
    "user_sketches",
    "period date, sketch binary, grain string",
    partition_by=("grain",),
    key=("period", "grain"),
    labels={"grain": ("day", "week")},
)

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def _refresh_sketches(
    hits: DataFrame,
    grain: str,
    sketch: Column,
    since: date | None,
    warehouse: str | None,
) -> DataFrame:
    """Rebuild sketches from ``since`` onward (all if None) and return every sketch at ``grain``."""
    table = Warehouse(hits.sparkSession, warehouse).table(USER_SKETCHES)
    day, retained = F.col(ACTIVITY_DATE), []
    dated_hits = dated(hits)
    if since is not None:
        dated_hits = dated_hits.where(day >= since)
        retained = [table.read(grain).where(F.col("period") < since)]
    period = F.trunc(day, "week") if grain == "week" else day
    refreshed = dated_hits.groupBy(period.alias("period")).agg(sketch.alias("sketch"))
    table.publish(
        union_all([refreshed, *retained]).withColumn("grain", F.lit(grain)), grain
    )
    return table.read(grain)


def approx_rolling_active_users(
    spark: SparkSession,
    source_dir: str,
    *,
    last_day: date = LATEST_DAY,
    refresh_from: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily user sketches.

    If ``refresh_from`` is set, sketches for earlier days are reused and their hits are not read.
    """
    hits = read_hits(spark, source_dir)
    sketches = _refresh_sketches(
        hits, "day", distinct_sketch(HIT.user), refresh_from, warehouse
    )
    return rolling_estimates(sketches, "period", last_day, **ACTIVE_USER_WINDOWS)


def approx_weekly_retention(
    spark: SparkSession,
    source_dir: str,
    *,
    refresh_from: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Estimate weekly retention from stored weekly user sketches.

    If ``refresh_from`` is set, sketches for earlier weeks are reused and their hits are not read.
    """
    week_start = refresh_from and refresh_from - ONE_DAY * refresh_from.weekday()
    hits = read_hits(spark, source_dir)
    sketches = _refresh_sketches(
        hits, "week", overlap_sketch(HIT.user), week_start, warehouse
    )
    return weekly_overlaps(sketches, "period").withColumnsRenamed(
        {"base_count": "base_users", "shared_count": "returning_users"}
    )


def approx_dashboard_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add approximate distinct user counts to the device dashboard at all eight grains.

    Sketches are built once at the finest grain, then merged for the coarser grains.
    """
    hits = read_hits(spark, source_dir).select(HIT.user, "device_id")
    pre_aggregated = (
        enrich_events(
            hits, read_devices(spark, source_dir), "device_id", DEVICE_COLUMNS
        )
        .groupBy(*DEVICE_COLUMNS)
        .agg(F.count("*").alias("hits"), distinct_sketch(HIT.user).alias("sketch"))
    )
    return dashboard_grouping_sets(
        pre_aggregated,
        cube(DEVICE_COLUMNS),
        number_of_hits=F.sum("hits"),
        approx_users=union_estimate("sketch"),
    )


def approx_time_to_signup(
    spark: SparkSession, source_dir: str, *, target: str = SIGNUP, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 time from each page to the next same-day signup.

    The relative rank error of each quantile is at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("wait_seconds", list(_QUANTILES.values()), accuracy)
    return (
        time_to_target(read_hits(spark, source_dir), HIT, target)
        .groupBy(HIT.step)
        .agg(
            F.count("*").alias("n_converted"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_hot_keys(
    spark: SparkSession, source_dir: str, *, share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Find heavy hitters (e.g. bots): users, devices and pages with at least ``share`` of hits."""
    columns = [HIT.user, "device_id", HIT.step]
    heavy_hitters = frequent_values(read_hits(spark, source_dir), columns, share, error)
    return heavy_hitters.withColumnsRenamed(
        {"value": "key_value", "estimate": "approx_hits"}
    )


JOBS = (
    approx_rolling_active_users,
    approx_weekly_retention,
    approx_dashboard_users,
    approx_time_to_signup,
    approx_hot_keys,
)
