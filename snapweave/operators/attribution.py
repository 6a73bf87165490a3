"""Sharing the credit for conversions among the steps that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.functions.ordering import nulls_last
from snapweave.operators.skew import lookup_join
from snapweave.operators.timeline import EventModel, filter_timed_events
from snapweave.scratch import materialize


def attribute_conversions(
    events: DataFrame, model: EventModel, target: str
) -> DataFrame:
    """Per step: the ``n_conversions`` that it touched, and its credit under three rules.

    A conversion is a user's first ``target`` event of a day, and its touches are the distinct
    events strictly before it that day, in the order of time and then step, nulls last.
    ``first_touch`` and ``last_touch`` give all credit to one end, and ``linear_credit`` gives each
    touch an equal part.

    All of this is aggregation, so a busy day is never sorted or gathered. Runs a job.
    """
    step, time = F.col(model.step), F.col(model.time)
    timed = filter_timed_events(events, model).select(*model.user_day, step, time)
    conversions = (
        timed.where(step == target)
        .groupBy(*model.user_day)
        .agg(F.min(time).alias("at"))
    )
    before = time < F.col("at")
    touches = lookup_join(
        timed, materialize(conversions).rows, model.user_day, "left_semi", where=before
    )
    by_step = materialize(
        touches.distinct()
        .groupBy(*model.user_day, step)
        .agg(
            F.count("*").alias("touches"),
            F.min(time).alias("first"),
            F.max(time).alias("last"),
        )
    )
    paths = by_step.rows.groupBy(*model.user_day).agg(
        F.sum("touches").alias("all_touches"),
        F.min(nulls_last("first", model.step))[model.step].alias("opener"),
        F.max(nulls_last("last", model.step))[model.step].alias("closer"),
    )
    return (
        lookup_join(by_step.rows, paths, model.user_day, sized_by=by_step)
        .groupBy(step)
        .agg(
            F.count("*").alias("n_conversions"),
            F.count_if(step.eqNullSafe(F.col("opener"))).alias("first_touch"),
            F.count_if(step.eqNullSafe(F.col("closer"))).alias("last_touch"),
            F.sum(F.col("touches") / F.col("all_touches")).alias("linear_credit"),
        )
    )
