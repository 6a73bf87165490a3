"""Type 2 slowly changing dimensions (SCD2): one row per run of unchanged values.

Both bounds of a run are inclusive. A *version* is the full history table as of a given
period.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.operators.combine import align_by_key, join_on, union_all
from snapweave.operators.skew import lookup_join
from snapweave.operators.streaks import STREAK, collapse_runs


@dataclass(frozen=True, kw_only=True)
class ScdModel:
    """Configuration for building an SCD2 history from snapshots.

    Attributes:
        keys: Business key columns that identify the entity.
        tracked: Columns in which a change starts a new run.
        period: Snapshot period column, an integer or a date.
        start: Column holding the first period of a run.
        end: Column holding the last period of a run.
        as_of: Column holding the period of a version.
        gapless: Whether every snapshot contains all keys of the previous one. If not, periods in
            which a key is absent do not split its run.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    period: str
    start: str
    end: str
    as_of: str
    gapless: bool = False

    @property
    def columns(self) -> list[str]:
        return [*self.keys, STREAK, *self.tracked, self.start, self.end, self.as_of]


def _with_as_of(runs: DataFrame, model: ScdModel, as_of: int | date) -> DataFrame:
    return runs.withColumn(model.as_of, F.lit(as_of)).select(*model.columns)


def scd2_backfill(
    snapshots: DataFrame, model: ScdModel, as_of: int | date
) -> DataFrame:
    """Build the history through ``as_of`` from one row per key and period, in one shuffle."""
    runs = collapse_runs(
        snapshots.where(F.col(model.period) <= as_of),
        model.keys,
        [model.period],
        model.tracked,
        **{model.start: F.min(model.period), model.end: F.max(model.period)},
    )
    return _with_as_of(runs, model, as_of)


def scd2_incremental(
    history: DataFrame, snapshots: DataFrame, model: ScdModel, as_of: int | date
) -> DataFrame:
    """Merge the ``as_of`` snapshot into ``history`` and return the next version.

    Unchanged values extend a key's latest run, changed values or a new key start a run, and keys
    absent from the snapshot keep their runs. Snapshot rows are unioned with the existing runs and
    sorted after them, so this needs one shuffle and no join. In a gapless history, closed runs
    skip the shuffle.
    """
    is_extendable = (
        F.col(model.end) == F.col(model.as_of) if model.gapless else F.lit(True)
    )
    incoming_df = snapshots.where(F.col(model.period) == as_of).select(
        *model.keys,
        *model.tracked,
        F.lit(as_of).alias(model.start),
        F.lit(as_of).alias(model.end),
    )
    key_window = Window.partitionBy(*model.keys).orderBy(model.start)
    state = F.struct(*model.tracked)
    # Adjacent existing runs always differ, so only a latest run and its incoming row can be equal.
    matches_next = state.eqNullSafe(F.lead(state).over(key_window))
    matches_previous = state.eqNullSafe(F.lag(state).over(key_window))
    merged_df = union_all([history.where(is_extendable), incoming_df]).withColumns(
        {
            STREAK: F.coalesce(STREAK, F.lag(STREAK).over(key_window) + 1, F.lit(0)),
            model.end: F.when(matches_next, F.lit(as_of)).otherwise(F.col(model.end)),
            "_absorbed": matches_previous,
        }
    )
    runs = union_all(
        [merged_df.where(~F.col("_absorbed")), history.where(~is_extendable)]
    )
    return _with_as_of(runs, model, as_of)


def scd2_changes(old: DataFrame, new: DataFrame, model: ScdModel) -> DataFrame:
    """Return the runs that differ, each with the ``action`` that turns ``old`` into ``new``.

    An ``insert`` or ``update`` contains the new run, and a ``delete`` contains the old one.
    """
    run_key = [*model.keys, model.start]
    before, after = F.col("old"), F.col("new")
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        align_by_key(
            run_key, old=old.select(*model.columns), new=new.select(*model.columns)
        )
        .where(~before.eqNullSafe(after))
        .select(
            *run_key, action.alias("action"), F.coalesce(after, before).alias("run")
        )
        .select(*run_key, "action", "run.*")
    )


def scd2_apply(history: DataFrame, changes: DataFrame, model: ScdModel) -> DataFrame:
    """Apply the output of ``scd2_changes`` to ``history``. This operation is idempotent."""
    run_key = [*model.keys, model.start]
    unchanged_df = join_on(
        history, changes.select(*run_key), run_key, "left_anti", match_nulls=True
    )
    return union_all([unchanged_df, changes.where(F.col("action") != "delete")]).select(
        *model.columns
    )


def scd2_lookup(
    facts: DataFrame, history: DataFrame, model: ScdModel, period: Column
) -> DataFrame:
    """Left join each fact to the tracked values and bounds of the run effective at ``period``."""
    runs = history.select(*model.keys, *model.tracked, model.start, model.end)
    is_effective = period.between(F.col(model.start), F.col(model.end))
    return lookup_join(facts, runs, model.keys, "left", where=is_effective)


def scd2_overlay(**histories: tuple[DataFrame, ScdModel]) -> DataFrame:
    """Merge histories with the same key and bound columns into intervals in which none changes.

    Each contributes ``<name>_streak`` and its tracked columns, null where it has no run. Only run
    boundaries are sorted, so this needs one shuffle and never joins runs or explodes periods.
    """
    _, base_model = next(iter(histories.values()))
    start = F.col(base_model.start)
    boundary_dfs = []
    for name, (runs, model) in histories.items():
        run = F.struct(F.col(STREAK).alias(f"{name}_streak"), *model.tracked).alias(
            "run"
        )
        boundary_dfs.append(
            runs.select(
                *model.keys,
                F.struct(model.start, model.end, run).alias(name),
                F.explode(F.array(model.start, F.col(model.end) + 1)).alias(
                    base_model.start
                ),
            )
        )
    key_window = Window.partitionBy(*base_model.keys).orderBy(start)
    latest_runs = {name: F.max(name).over(key_window) for name in histories}
    effective_runs = {
        name: F.when(start <= run[base_model.end], run["run"])
        for name, run in latest_runs.items()
    }
    return (
        union_all(boundary_dfs)
        .withColumns(
            {**effective_runs, base_model.end: F.lead(start).over(key_window) - 1}
        )
        .where(start <= F.col(base_model.end))
        .dropna(how="all", subset=list(histories))
        .select(
            *base_model.keys,
            start,
            base_model.end,
            *(f"{name}.*" for name in histories),
        )
    )


def scd2_census(history: DataFrame, model: ScdModel) -> DataFrame:
    """Summarize the active runs for each integer ``period`` and state.

    ``n_runs`` counts active runs, ``n_entered`` counts those starting in that period, and
    ``avg_length`` is the mean run length up to that period. Runs are aggregated by state and bounds
    before being exploded into periods, so that step does not grow with the number of keys.
    """
    start = F.col(model.start)
    period = F.col("period")
    run_count = F.col("count")
    return (
        history.groupBy(*model.tracked, model.start, model.end)
        .count()
        .withColumn("period", F.explode(F.sequence(model.start, model.end)))
        .groupBy("period", *model.tracked)
        .agg(
            F.sum(run_count).alias("n_runs"),
            F.sum(F.when(period == start, run_count).otherwise(0)).alias("n_entered"),
            (F.sum(run_count * (period - start + 1)) / F.sum(run_count)).alias(
                "avg_length"
            ),
        )
    )


def state_transitions(
    snapshots: DataFrame, keys: tuple[str, ...], period: str, state: Column
) -> DataFrame:
    """Count transitions (``n_moves``) per period from a non-null ``from_state`` to ``to_state``.

    ``share`` is the fraction of all transitions from the same state in that period.
    """
    previous_state = F.lag("to_state").over(Window.partitionBy(*keys).orderBy(period))
    total_outgoing = F.sum("n_moves").over(Window.partitionBy(period, "from_state"))
    return (
        snapshots.withColumn("to_state", state)
        .withColumn("from_state", previous_state)
        .where(F.col("from_state").isNotNull())
        .groupBy(period, "from_state", "to_state")
        .agg(F.count("*").alias("n_moves"))
        .withColumn("share", F.col("n_moves") / total_outgoing)
    )
