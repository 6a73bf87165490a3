"""Step sequence analysis per user and day. Duplicate events are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, alias_columns
from snapweave.functions.arrays import array_sum, collect_in_order
from snapweave.functions.numbers import count_pairs, integer_divide
from snapweave.functions.times import micros_of_day
from snapweave.operators.combine import union_all
from snapweave.operators.pairs import map_tiled_pairs
from snapweave.operators.timeline import (
    EventModel,
    aggregate_later_events,
    slice_skewed_days,
)
from snapweave.scratch import MaterializedResult, materialize
from snapweave.settings import ROWS_PER_PART, ROWS_PER_TILE


def step_transitions(events: DataFrame, model: EventModel) -> DataFrame:
    """Count transitions (``n_moves``) from each non-null ``step`` to its ``next_step``.

    ``next_step`` is null for the last event of a user's day. Timestamp ties are ordered by step.
    """
    step_events = events.where(F.col(model.step).isNotNull())
    next_event_agg = (F.min, F.struct(model.time, model.step))
    return (
        aggregate_later_events(
            step_events, model, ties=[model.step], _next=next_event_agg
        )
        .groupBy(
            F.col(model.step).alias("step"),
            F.col("_next")[model.step].alias("next_step"),
        )
        .agg(F.count("*").alias("n_moves"))
    )


def _times_by_step(events: DataFrame, model: EventModel) -> MaterializedResult:
    """Collect the distinct ``times`` per chunk and step, with ``n``, ``first`` and ``last``.

    Each slice is divided into chunks (``_stretch``) with a bounded number of timestamps.
    ``_split`` flags days that may span multiple chunks.
    """
    spark = events.sparkSession
    # Each timestamp is merged once per step in its tile, which reduces how many a task can process.
    max_timestamps = max(1, ROWS_PER_PART.get(spark) // ROWS_PER_TILE.get(spark))
    sliced_days = slice_skewed_days(events, model)
    time_window = Window.partitionBy(*sliced_days.keys).orderBy(model.time)
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_columns = {
        "_stretch": integer_divide("_moment", F.lit(max_timestamps)),
        "_split": F.col("_heavy")
        | (F.max("_moment").over(unbounded_window) >= max_timestamps),
        "_one_moment": F.max("_moment").over(unbounded_window) == 0,
    }
    sorted_times = F.sort_array(F.collect_list(model.time))
    return materialize(
        sliced_days.grouped()
        .withColumn("_moment", F.dense_rank().over(time_window) - 1)
        .withColumns(chunk_columns)
        .groupBy(
            *model.user_day, "_heavy", "_slice", "_part", *chunk_columns, model.step
        )
        .agg(
            sorted_times.alias("times"),
            *_count_and_time_bounds(F.lit(1), model.time, model.time),
        ),
        split=F.bool_or("_split"),
        heavy=F.bool_or("_heavy"),
    )


def _count_and_time_bounds(
    count_col: ColumnOrName, first_col: str, last_col: str
) -> list[Column]:
    return alias_columns(
        {"n": F.sum(count_col), "first": F.min(first_col), "last": F.max(last_col)}
    )


def _step_pair_struct(
    model: EventModel, a: Column, b: Column, n_pairs: Column
) -> Column:
    return F.struct(
        a[model.step].alias(model.step),
        b[model.step].alias(f"dest_{model.step}"),
        n_pairs.alias("n_pairs"),
        a["first"].alias("first_time"),
        b["last"].alias("last_dest_time"),
    )


def _count_pairs_within_chunks(steps: DataFrame, model: EventModel) -> DataFrame:
    """Count pairs within each chunk by merging two steps' timestamps, as in a rank-sum test.

    In the merged array, the index of a timestamp from ``b`` is the number of preceding timestamps
    from ``a`` plus the number from ``b``.
    """
    # The lowest bit tags the side. It also sorts b first on ties, so equal timestamps do not pair.
    tagged_times = {
        "as_a": F.transform("times", lambda time: 2 * micros_of_day(time) + 1),
        "as_b": F.transform("times", lambda time: 2 * micros_of_day(time)),
    }

    def count_ordered_pairs(a: Column, b: Column) -> Column:
        merged = F.sort_array(F.concat(a["as_a"], b["as_b"]))
        rank_sum = array_sum(
            F.transform(merged, lambda tagged, index: (1 - tagged % 2) * index)
        )
        all_a_before_b = a["last"] < b["first"]
        return F.when(all_a_before_b, a["n"] * b["n"]).otherwise(
            rank_sum - count_pairs(b["n"])
        )

    chunk_keys = ["_slice", "_part", "_stretch"]
    return map_tiled_pairs(
        steps.select(
            *model.user_day,
            *chunk_keys,
            model.step,
            "n",
            "first",
            "last",
            *alias_columns(tagged_times),
        ),
        group=[*model.user_day, *chunk_keys],
        member=model.step,
        where=lambda a, b: a["first"] < b["last"],
        result=lambda a, b: _step_pair_struct(model, a, b, count_ordered_pairs(a, b)),
    ).drop(*chunk_keys)


def _count_pairs_across_sections(
    steps: DataFrame, model: EventModel, section_col: str, parent_keys: list[str]
) -> DataFrame:
    """Count pairs by multiplying a step's count per section by the other's in later sections."""
    group_keys = [*model.user_day, *parent_keys, model.step]
    section_index = F.col(section_col)
    descending_window = Window.partitionBy(*group_keys).orderBy(section_index.desc())
    section_gap = (
        section_index - F.lead(section_index, default=0).over(descending_window)
    ).cast("int")
    step_counts_df = (
        steps.groupBy(*group_keys, section_index)
        .agg(*_count_and_time_bounds("n", "first", "last"))
        .withColumn(
            "to_come", F.array_repeat(F.sum("n").over(descending_window), section_gap)
        )
        .groupBy(*group_keys)
        .agg(
            F.collect_list(F.struct(section_index, "n")).alias("sections"),
            F.flatten(collect_in_order("to_come", section_col)).alias("after"),
            F.min(section_index).alias("first_section"),
            *_count_and_time_bounds("n", "first", "last"),
        )
    )

    def count_ordered_pairs(a: Column, b: Column) -> Column:
        def count_section_pairs(section: Column) -> Column:
            return section["n"] * F.get(b["after"], section[section_col].cast("int"))

        return array_sum(F.transform(a["sections"], count_section_pairs))

    return map_tiled_pairs(
        step_counts_df,
        group=[*model.user_day, *parent_keys],
        member=model.step,
        where=lambda a, b: a["first_section"] < F.size(b["after"]),
        result=lambda a, b: _step_pair_struct(model, a, b, count_ordered_pairs(a, b)),
        sized_by=steps,
    ).drop(*parent_keys)


def step_pairs(events: DataFrame, model: EventModel) -> DataFrame:
    """Count ordered event pairs (``n_pairs``) per user, day, step and ``dest_<step>``.

    The destination event must be strictly later than the source event. ``first_time`` is the
    earliest source time of these pairs and ``last_dest_time`` is the latest destination time.

    Steps are paired rather than events, so the cost of a bot cycling through a dozen pages is
    linear in its event count. Most days fit in one chunk. For the rest, pairs within chunks, across
    the chunks of a slice and across slices are counted separately and summed. Triggers Spark jobs.
    """
    step_times = _times_by_step(events, model)
    is_split = F.col("_split")
    multi_timestamp_df = step_times.rows.where(~F.col("_one_moment"))
    unsplit_day_pairs = _count_pairs_within_chunks(
        multi_timestamp_df.where(~is_split), model
    )
    if not step_times.figures["split"]:
        return unsplit_day_pairs
    partial_counts = [
        _count_pairs_within_chunks(multi_timestamp_df.where(is_split), model),
        _count_pairs_across_sections(
            multi_timestamp_df.where(is_split), model, "_stretch", ["_slice", "_part"]
        ),
    ]
    if step_times.figures["heavy"]:
        partial_counts.append(
            _count_pairs_across_sections(
                step_times.rows.where(F.col("_heavy")), model, "_slice", []
            )
        )
    split_day_pairs = (
        union_all(partial_counts)
        .groupBy(*model.user_day, model.step, f"dest_{model.step}")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.min("first_time").alias("first_time"),
            F.max("last_dest_time").alias("last_dest_time"),
        )
    )
    return union_all([unsplit_day_pairs, split_day_pairs])
