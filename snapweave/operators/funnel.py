"""Same-day conversion funnels.

A *pair* is an event together with any strictly later event of the same user and calendar day.
Pairs are counted and never produced, since a day of n events has n(n-1)/2 of them. Repeated
events count once, and events without a user or a time are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.numbers import count_pairs, percent
from snapweave.functions.ordering import nulls_last
from snapweave.functions.times import MICROS_PER_SECOND, micros_of_day
from snapweave.operators.combine import union_all
from snapweave.operators.sizing import repartition_by_size
from snapweave.operators.skew import lookup_join
from snapweave.operators.timeline import (
    EventModel,
    aggregate_later_events,
    aggregate_later_events_in_slices,
    slice_skewed_days,
    filter_timed_events,
)
from snapweave.scratch import materialize


@dataclass(frozen=True)
class PairFilter:
    """Which pairs count: by the steps that they may start and end at, and whether those differ.

    None allows any step. With ``distinct_steps``, neither may be null.
    """

    starts: Sequence[str] | None = None
    ends: Sequence[str] | None = None
    distinct_steps: bool = False

    def admits(self, step: Column, listed: Sequence[str] | None) -> Column:
        if listed is not None:
            return step.isin(*listed)
        return step.isNotNull() if self.distinct_steps else F.lit(True)


def funnel_variants(
    events: DataFrame,
    model: EventModel,
    target: str,
    min_pairs: int = 0,
    **variants: PairFilter,
) -> DataFrame:
    """``funnel_conversion`` for each ``variant``, all from one pass over the users' days."""
    step = F.col(model.step)
    lists = [
        listed for kept in variants.values() for listed in (kept.starts, kept.ends)
    ]
    if None not in lists:
        events = events.where(step.isin(sorted(set().union(*lists))))
    later = {
        f"_{name}": (F.sum, kept.admits(step, kept.ends).cast("int"))
        for name, kept in variants.items()
    }
    days = slice_skewed_days(events, model)
    totals = {"_visits": F.count("*"), "converted": F.bool_or("converted")}
    per_slice = (
        aggregate_later_events_in_slices(
            days, model, converted=(F.max, step == target), **later
        )
        .groupBy(*days.keys, step)
        .agg(*alias_columns(totals | {name: F.sum(name) for name in later}))
    )

    def of_day(name: str, kept: PairFilter) -> Column:
        pairs = F.sum(f"_{name}")
        converted = F.bool_or("converted") & F.lit(
            kept.ends is None or target in kept.ends
        )
        if kept.distinct_steps:
            # A day's events of one step all have different times, so any two of them are a pair.
            own_pairs = count_pairs(F.sum("_visits"))
            pairs -= F.when(kept.admits(step, kept.ends), own_pairs).otherwise(0)
            converted &= step != target
        figures = alias_columns(
            {"variant": F.lit(name), "pairs": pairs, "converted": converted}
        )
        return F.when(kept.admits(step, kept.starts), F.struct(*figures))

    return (
        repartition_by_size(per_slice, [model.user, model.step], days.n_events)
        .groupBy(*model.user_day, step)
        .agg(
            F.array(*(of_day(*variant) for variant in variants.items())).alias(
                "variants"
            )
        )
        .select(model.user, step, F.inline("variants"))
        .where(F.col("pairs") > 0)
        .groupBy("variant", step, model.user)
        .agg(F.sum("pairs").alias("pairs"), F.bool_or("converted").alias("converted"))
        .groupBy("variant", step)
        .agg(
            F.sum("pairs").alias("n_pairs"),
            F.count_if("converted").alias("n_converted"),
        )
        .where(F.col("n_pairs") > min_pairs)
        .withColumn("pct_converted", percent("n_converted", "n_pairs"))
    )


def funnel_conversion(
    events: DataFrame,
    model: EventModel,
    target: str,
    min_pairs: int = 0,
    *,
    steps: Sequence[str] | None = None,
    distinct_steps: bool = False,
) -> DataFrame:
    """Per step with more than ``min_pairs`` pairs: how often ``target`` follows it.

    ``n_pairs`` counts the pairs that start at the step, so a day's last event adds nothing.
    ``n_converted`` counts the users with a pair that ends at ``target``, and ``pct_converted`` is
    those *users* per hundred *pairs*. ``steps`` keeps only pairs within that list, and
    ``distinct_steps`` only pairs of two different, non-null steps.
    """
    kept = PairFilter(steps, steps, distinct_steps)
    return funnel_variants(events, model, target, min_pairs, only=kept).drop("variant")


def funnel_two_step(
    events: DataFrame, model: EventModel, source: str, target: str, min_pairs: int = 0
) -> DataFrame:
    """``funnel_conversion`` over only the pairs that lead from ``source`` to ``target``."""
    kept = PairFilter([source], [target])
    return funnel_variants(events, model, target, min_pairs, only=kept).drop("variant")


def _filter_step_events(
    events: DataFrame, model: EventModel, steps: Sequence[str]
) -> DataFrame:
    return filter_timed_events(events.where(F.col(model.step).isin(*steps)), model)


def funnel_entries(
    events: DataFrame, model: EventModel, source: str, target: str, carry: Sequence[str]
) -> DataFrame:
    """Each user's first ``source`` event of a day, and whether it ``converted`` to ``target``.

    The ``carry`` columns come from that event and break ties.
    """
    step = F.col(model.step)
    entry = F.min(F.when(step == source, nulls_last(model.time, *carry)))
    last_target = F.max(F.when(step == target, F.col(model.time)))
    converted = F.coalesce(
        F.col("last_target") > F.col("entry")[model.time], F.lit(False)
    )
    return (
        _filter_step_events(events, model, [source, target])
        .groupBy(*model.user_day)
        .agg(entry.alias("entry"), last_target.alias("last_target"))
        .where(F.col("entry").isNotNull())
        .select(
            *model.user_day,
            *(F.col("entry")[name].alias(name) for name in carry),
            converted.alias("converted"),
        )
    )


def funnel_depths(
    events: DataFrame, model: EventModel, steps: Sequence[str]
) -> DataFrame:
    """Per user and day, the ``depth``: how many of ``steps`` were passed at increasing times.

    A step is passed at its earliest event after the step before. That is a join and a minimum for
    each step, so no user's events are ever gathered. Runs a job.
    """
    step, time = F.col(model.step), F.col(model.time)
    hits = materialize(
        _filter_step_events(events, model, steps).select(*model.user_day, step, time)
    )
    depths = [hits.rows.select(*model.user_day, F.lit(0).alias("depth"))]
    for depth, name in enumerate(steps, 1):
        candidates = hits.rows.where(step == name)
        if depth > 1:
            in_turn = time > F.col("passed_at")
            candidates = lookup_join(
                candidates,
                depths[-1],
                model.user_day,
                "left_semi",
                where=in_turn,
                sized_by=hits,
            )
        passed = F.min(time).alias("passed_at"), F.lit(depth).alias("depth")
        depths.append(candidates.groupBy(*model.user_day).agg(*passed))
    return union_all(depths).groupBy(*model.user_day).agg(F.max("depth").alias("depth"))


def funnel_drop_off(
    events: DataFrame, model: EventModel, steps: Sequence[str]
) -> DataFrame:
    """Per day and ``step`` number: ``n_users`` who got that far, and ``pct_of_previous``."""
    reached = [F.count_if(F.col("depth") > index) for index in range(len(steps))]
    rows = [
        {
            "step": F.lit(index + 1),
            model.step: F.lit(name),
            "n_users": reached[index],
            "pct_of_previous": percent(
                reached[index], reached[index - 1] if index else F.lit(0)
            ),
        }
        for index, name in enumerate(steps)
    ]
    return (
        funnel_depths(events, model, steps)
        .where(F.col("depth") > 0)
        .groupBy(model.day)
        .agg(F.array(*(F.struct(*alias_columns(row)) for row in rows)).alias("_rows"))
        .select(model.day, F.inline("_rows"))
    )


def time_to_target(events: DataFrame, model: EventModel, target: str) -> DataFrame:
    """The events that ``target`` follows on the same day, with ``wait_seconds`` until the next."""
    target_time = F.when(F.col(model.step) == target, F.col(model.time))
    wait = (micros_of_day("_next") - micros_of_day(model.time)) / MICROS_PER_SECOND
    return (
        aggregate_later_events(events, model, _next=(F.min, target_time))
        .where(F.col("_next").isNotNull())
        .withColumn("wait_seconds", wait)
        .drop("_next")
    )
