"""Group each user's events into sessions using an inactivity timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapweave.functions.ordering import nulls_last
from snapweave.functions.times import epoch_micros
from snapweave.operators.sizing import repartition_by_size
from snapweave.operators.timeline import EventModel, slice_skewed_days


def sessionize(
    events: DataFrame, model: EventModel, idle_timeout: timedelta, goal: str
) -> DataFrame:
    """Return one row per user and session. A gap longer than ``idle_timeout`` ends a session.

    Events are deduplicated. Each session has a zero-based ``session_number``, ``start_time``,
    ``end_time``, ``first_step``, ``last_step``, ``n_events`` and ``converted``, which is true if a
    ``goal`` event occurs strictly after the session starts.

    Events in the same time bucket of length ``idle_timeout`` cannot be in different sessions, so
    they are pre-aggregated. The number of buckets then bounds the size of a window partition,
    however many events the user has.
    """
    timeout_micros = idle_timeout // timedelta(microseconds=1)
    if timeout_micros <= 0:
        raise ValueError("idle must be positive")
    event_time = F.col(model.time)
    event_micros = F.col("_micros")
    sort_key = nulls_last(model.time, model.step)
    session_aggs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_events").alias("n_events"),
        F.max("last_goal").alias("last_goal"),
    ]
    sliced_days = slice_skewed_days(events, model)
    buckets_df = (
        sliced_days.grouped()
        .withColumns(
            {
                "_micros": epoch_micros(event_time),
                "first": sort_key,
                "last": sort_key,
                "n_events": F.lit(1),
                "last_goal": F.when(F.col(model.step) == goal, event_time),
            }
        )
        .groupBy(
            *sliced_days.keys,
            (event_micros - F.pmod(event_micros, F.lit(timeout_micros))).alias(
                "interval"
            ),
        )
        .agg(*session_aggs)
    )

    start = F.col("first")[model.time]
    end = F.col("last")[model.time]
    user_window = Window.partitionBy(model.user).orderBy(start)
    gap_micros = epoch_micros(start) - F.lag(epoch_micros(end)).over(user_window)
    return (
        repartition_by_size(buckets_df, [model.user], sliced_days.n_events)
        .withColumn("opens", F.when(gap_micros > timeout_micros, 1).otherwise(0))
        .withColumn("session_number", F.sum("opens").over(user_window))
        .groupBy(model.user, "session_number")
        .agg(*session_aggs)
        .select(
            model.user,
            "session_number",
            start.alias("start_time"),
            end.alias("end_time"),
            F.col("first")[model.step].alias("first_step"),
            F.col("last")[model.step].alias("last_step"),
            "n_events",
            F.coalesce(F.col("last_goal") > start, F.lit(False)).alias("converted"),
        )
    )
