"""Cumulative tables: one row per entity and period, containing the entity's full history.

Three load strategies produce the same rows. ``cumulative_step`` incrementally adds a period to the
previous snapshot, ``cumulative_snapshot`` builds one snapshot from all facts, and
``cumulative_backfill`` builds every snapshot. Facts must already be deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.arrays import collect_in_order, first_item, last_item
from snapweave.functions.numbers import ratio_zero_as_one
from snapweave.functions.tiers import Tiers, classify_tier
from snapweave.operators.combine import Buckets, align_by_key
from snapweave.operators.periods import PartitionStrategy, PartitionedFacts, by_key


@dataclass(frozen=True, kw_only=True)
class CumulativeModel:
    """Configuration for building cumulative snapshots from facts.

    Attributes:
        keys: Columns that identify the entity.
        fact_period: Integer period column in the facts.
        period: Period column in the snapshots.
        attributes: Descriptive columns that keep their latest non-null value. Within a period,
            the maximum is used.
        history: Array column with one entry per fact, oldest first.
        entry: Fact columns included in each history entry.
        entry_order: Sort columns for facts within a period. Empty if each period has one fact.
        score: Measure whose per-period mean determines the tier.
        tier: Output column for the tier of the latest active period.
        tiers: Rules that map scores to tiers.
        idle: Optional output column for the number of periods since the latest active one.
    """

    keys: tuple[str, ...]
    fact_period: str
    period: str
    attributes: tuple[str, ...] = ()
    history: str
    entry: tuple[str, ...]
    entry_order: tuple[str, ...] = ()
    score: str
    tier: str
    tiers: Tiers
    idle: str | None = None


def mean_score(score: str) -> Column:
    """Aggregate the mean, rounded to six decimals so summation order cannot affect the tier."""
    return F.round(F.avg(score), 6)


def _aggregate_by_period(facts: DataFrame, model: CumulativeModel) -> DataFrame:
    """Return one row per entity and active period, with its attributes, entries and tier."""
    grain = [*model.keys, model.fact_period]
    entry = F.struct(*model.entry)
    if not model.entry_order:
        return facts.select(
            *grain,
            *model.attributes,
            F.array(entry).alias(model.history),
            classify_tier(model.score, model.tiers).alias(model.tier),
        )
    return facts.groupBy(*grain).agg(
        *(F.max(name).alias(name) for name in model.attributes),
        collect_in_order(entry, *model.entry_order).alias(model.history),
        classify_tier(mean_score(model.score), model.tiers).alias(model.tier),
    )


def _select_snapshot(
    df: DataFrame, model: CumulativeModel, period: Column, idle_periods: Column
) -> DataFrame:
    return df.select(
        *model.keys,
        period.alias(model.period),
        *model.attributes,
        model.history,
        model.tier,
        (idle_periods == 0).alias("is_active"),
        *([idle_periods.cast("int").alias(model.idle)] if model.idle else []),
    )


def cumulative_step(
    previous: DataFrame,
    facts: DataFrame,
    model: CumulativeModel,
    period: int,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Build the snapshot for ``period`` by merging its facts into the previous snapshot."""
    current = _aggregate_by_period(
        facts.where(F.col(model.fact_period) == period), model
    )
    old, new = F.col("previous"), F.col("current")
    is_active = new.isNotNull()
    histories = old[model.history], new[model.history]
    merged = align_by_key(
        model.keys, buckets, previous=previous, current=current
    ).withColumns(
        {
            **{name: F.coalesce(new[name], old[name]) for name in model.attributes},
            model.history: F.coalesce(F.concat(*histories), *histories),
            model.tier: F.when(is_active, new[model.tier]).otherwise(old[model.tier]),
        }
    )
    idle_periods = F.when(is_active, 0).otherwise(
        old[model.idle] + 1 if model.idle else 1
    )
    return _select_snapshot(merged, model, F.lit(period), idle_periods)


def cumulative_snapshot(
    facts: DataFrame, model: CumulativeModel, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` from all facts up to it, skipping earlier snapshots."""
    fact_period = F.col(model.fact_period)
    agg_exprs = {
        **{
            name: F.max_by(name, F.when(F.col(name).isNotNull(), fact_period))
            for name in model.attributes
        },
        model.history: F.flatten(collect_in_order(model.history, fact_period)),
        model.tier: F.max_by(model.tier, fact_period),
        model.fact_period: F.max(fact_period),
    }
    grouped = _active_periods(facts, model, period).groupBy(*model.keys)
    return _select_snapshot(
        grouped.agg(*alias_columns(agg_exprs)),
        model,
        F.lit(period),
        period - fact_period,
    )


def _active_periods(facts: DataFrame, model: CumulativeModel, end: int) -> DataFrame:
    return _aggregate_by_period(facts.where(F.col(model.fact_period) <= end), model)


def _accumulate_history(
    partitioned: PartitionedFacts, model: CumulativeModel, **options
) -> DataFrame:
    """Accumulate attributes and history over active periods and forward-fill inactive ones.

    The window processes one row per period, regardless of how many facts the entity has.
    """
    window = partitioned.so_far()
    running = {
        **{
            name: F.last(name, ignorenulls=True).over(window)
            for name in model.attributes
        },
        model.history: F.flatten(F.collect_list(model.history).over(window)),
    }
    df = partitioned.carried(running, "_period", **options)
    period = F.col("_period")
    return _select_snapshot(
        df, model, period, period.cast("bigint") - F.col(model.fact_period)
    )


def cumulative_backfill(
    facts: DataFrame,
    model: CumulativeModel,
    end: int,
    start: int | None = None,
    place: PartitionStrategy = by_key,
) -> DataFrame:
    """Backfill snapshots through ``end``, from each entity's first period or from ``start``."""
    partitioned = place(
        _active_periods(facts, model, end), model.keys, model.fact_period, start, end
    )
    return _accumulate_history(partitioned, model)


def cumulative_change_points(
    facts: DataFrame, model: CumulativeModel, end: int
) -> DataFrame:
    """Like ``cumulative_backfill``, but keep only the endpoints of each inactive interval.

    Tier and activity are constant in between, so these rows produce the same SCD Type 2 history
    at a cost that scales with the number of facts rather than the time range.
    """

    def get_boundary_periods(start: Column, last: Column) -> Column:
        first_idle = F.when(start < last, start + 1).otherwise(last)
        return F.array_distinct(F.array(start, first_idle, last))

    partitioned = by_key(
        _active_periods(facts, model, end), model.keys, model.fact_period, None, end
    )
    return _accumulate_history(partitioned, model, periods=get_boundary_periods)


def history_growth_ratio(
    snapshot: DataFrame, model: CumulativeModel, field: str
) -> DataFrame:
    """Return ``first_<field>``, ``latest_<field>`` and ``growth_ratio``. Requires no shuffle."""
    first = first_item(model.history)[field]
    latest = last_item(model.history)[field]
    return snapshot.select(
        *model.keys,
        first.alias(f"first_{field}"),
        latest.alias(f"latest_{field}"),
        ratio_zero_as_one(latest, first).alias("growth_ratio"),
    )


def history_first_latest(
    snapshot: DataFrame, model: CumulativeModel, field: str
) -> DataFrame:
    """Return ``first_<field>`` and all fields of the latest entry. Requires no shuffle."""
    latest = last_item(model.history)
    return snapshot.select(
        *model.keys,
        first_item(model.history)[field].alias(f"first_{field}"),
        *(latest[name].alias(name) for name in model.entry),
    )


def history_unnest(
    snapshot: DataFrame, model: CumulativeModel, position: str
) -> DataFrame:
    """Explode the history into rows of snapshot columns, a 1-based ``position`` and entry fields."""
    other_cols = [name for name in snapshot.columns if name != model.history]
    entries = snapshot.select(
        *other_cols, F.posexplode(model.history).alias("_index", "_entry")
    )
    return entries.select(
        *other_cols, (F.col("_index") + 1).alias(position), "_entry.*"
    )
