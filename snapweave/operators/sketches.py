"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, alias_columns

# A sketch has 2**14 buckets, for a standard error below 1% in 8 KB (HLL) or 128 KB (theta).
PRECISION = 14

# Frequency sketches are merged in this many tasks before one task merges the results.
_MERGE_FAN_IN = 64


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, which supports unions."""
    return F.hll_sketch_agg(column, PRECISION)


def union_estimate(sketch: ColumnOrName) -> Column:
    """Aggregate ``distinct_sketch`` results into a distinct count estimate, or 0 if none exist."""
    return F.when(
        F.count(sketch) > 0, F.hll_sketch_estimate(F.hll_union_agg(sketch))
    ).otherwise(0)


def overlap_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a theta sketch, which supports unions and intersections."""
    return F.theta_sketch_agg(column, PRECISION)


def rolling_estimates(
    daily_df: DataFrame, day: str, end: date, **windows: int
) -> DataFrame:
    """Estimate distinct counts over trailing windows of days, for every ``date`` through ``end``.

    ``daily_df`` has one ``distinct_sketch`` per ``day``, in column ``sketch``.
    """
    daily_df = daily_df.where(F.col(day) <= end)
    last_window_end = F.least(F.date_add(day, max(windows.values()) - 1), F.lit(end))
    exploded_df = daily_df.withColumn(
        "date", F.explode(F.sequence(day, last_window_end))
    )
    date_spine = daily_df.select(
        F.explode(F.sequence(F.min(day), F.lit(end))).alias("date")
    )
    age_days = F.datediff("date", day)
    estimates = {
        name: union_estimate(F.when(age_days < days, F.col("sketch")))
        for name, days in windows.items()
    }
    all_dates_df = exploded_df.unionByName(date_spine, allowMissingColumns=True)
    return all_dates_df.groupBy("date").agg(*alias_columns(estimates))


def weekly_overlaps(weekly_df: DataFrame, week: str) -> DataFrame:
    """Estimate ``base_count`` per ``base_week`` and its ``shared_count`` with each ``later_week``.

    ``weekly_df`` has one ``overlap_sketch`` per ``week`` (its start date), in column ``sketch``.
    """
    week_pairs = (
        weekly_df.agg(F.collect_list(week).alias("weeks"))
        .withColumn("base_week", F.explode("weeks"))
        .select("base_week", F.explode("weeks").alias("later_week"))
        .where(F.col("base_week") < F.col("later_week"))
    )
    for side in ("base", "later"):
        sketches = weekly_df.select(
            F.col(week).alias(f"{side}_week"), F.col("sketch").alias(side)
        )
        week_pairs = week_pairs.join(sketches, f"{side}_week")
    base_count = F.theta_sketch_estimate("base")
    shared_count = F.theta_sketch_estimate(F.theta_intersection("base", "later"))
    return week_pairs.select(
        "base_week",
        "later_week",
        base_count.alias("base_count"),
        F.least(base_count, shared_count).alias("shared_count"),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find the non-null values that occur in at least ``share`` of the rows.

    Returns ``column_name``, ``value`` and ``estimate``. An estimate is off by at most ``error``
    times the row count. Every value that reaches ``share`` is reported, and no value below
    ``share - error`` is. A single scan builds a Misra-Gries sketch per column and task, so raw
    values are never shuffled.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    # A sketch of k items is off by at most 3.5/k; half the error is reserved for the threshold.
    max_tracked = math.ceil(3.5 / (error / 2))
    max_reported = math.ceil(1 / (share - error)) + 1
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_FAN_IN).agg(
        F.count("*").alias("_rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(name), F.lit(max_tracked)
            ).alias(name)
            for name in columns
        ),
    )

    def estimate_top_k(name: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", F.col(name), F.lit(max_tracked)
        )
        items = F.call_function(
            "approx_top_k_estimate", merged, F.lit(min(max_reported, max_tracked))
        )
        string_items = items.cast("array<struct<value: string, estimate: bigint>>")
        return F.struct(F.lit(name).alias("column_name"), string_items.alias("items"))

    # Group by a constant so that empty input, which approx_top_k_combine can't merge, gives no row.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("_rows").alias("_rows"),
            F.array(*map(estimate_top_k, columns)).alias("tops"),
        )
        .select("_rows", F.inline("tops"))
        .select("_rows", "column_name", F.inline("items"))
        .where(F.col("estimate") >= (share - error / 2) * F.col("_rows"))
        .where(F.col("value").isNotNull())
        .drop("_rows")
    )
