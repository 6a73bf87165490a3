"""A changelog of user lifecycle state transitions, including those caused only by inactivity.

The state store holds each user's active days and the day through which their transitions are
logged. The Python call overhead per key far exceeds the work for one user, so users are hashed
into *shards* that serve as state keys. An event-time timeout fires when a shard's next inactivity
transition is due, and only users who are due or have new active days are processed.

The watermark is based on when hits were received, so that one client's clock skew cannot advance
it for everyone. An inactivity transition is logged once its day has ended. Hits that arrive after
that are still applied: they revise or withdraw the transitions they invalidate.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snapweave.functions.lifecycle import (
    N_STATE_CODES,
    INACTIVE_TRANSITION_DAYS,
    STATES,
    WEEKLY_GAP,
    decode_states,
)
from snapweave.operators.activity import ACTIVITY_DATE
from snapweave.operators.sizing import repartition_by_size
from snapweave.plans.web.inputs import HIT, LATEST_DAY, dated
from snapweave.sources.warehouse import TableSpec
from snapweave.streaming.clock import CLOCK, StreamClock, bypass_watermark
from snapweave.streaming.hits import stream_hits
from snapweave.streaming.runner import BATCHES, StreamRunner
from snapweave.streaming.sinks import BATCH

ACTIONS = ("added", "revised", "withdrawn")
ADDED, REVISED, WITHDRAWN = ACTIONS

_STATE_COLUMNS = (
    "previous_daily_state",
    "daily_active_state",
    "previous_weekly_state",
    "weekly_active_state",
)

LIFECYCLE_LOG = TableSpec(
    "lifecycle_log",
    """
    user_id bigint, date date, previous_daily_state string, daily_active_state string,
    previous_weekly_state string, weekly_active_state string, action string, batch int
    """,
    partition_by=(BATCH,),
    key=("user_id", "date", BATCH),
    labels={"action": ACTIONS, **dict.fromkeys(_STATE_COLUMNS, STATES)},
)

_MILLIS_PER_DAY = 86_400_000

# Number of state store keys. Existing checkpoints depend on this value.
_SHARDS = 1024

_STATE = "users array<bigint>, days array<array<int>>, through array<int>"
_ENTRY = {
    "user_id": "bigint",
    "day": "int",
    "before": "int",
    "now": "int",
    "action": "int",
}

_Frames = Iterator[pd.DataFrame]


def _preaggregate_user_days(hits: DataFrame) -> DataFrame:
    """Pre-aggregate hits by user and ``day`` map-side, so that bots add few rows to the shuffle.

    Avoids Spark's ``groupBy``, which would keep its own state in a streaming query.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *keys, time_col = batch.schema.names
            latest = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(time_col, "max")])
            )
            yield from latest.rename_columns(batch.schema.names).to_batches()

    user_days = dated(hits).select(
        HIT.user, F.unix_date(ACTIVITY_DATE).alias("day"), "received_at"
    )
    return user_days.mapInArrow(aggregate_batches, user_days.schema)


def _compute_log_entries(user_days: DataFrame) -> DataFrame:
    """Compute log entries by diffing the logged transitions against the current ones.

    Every possible state code is decoded once up front, so a day's states only require a lookup.
    """
    state_codes = user_days.sparkSession.range(N_STATE_CODES, numPartitions=1)
    states_by_code = [
        tuple(row) for row in state_codes.select(*decode_states(F.col("id"))).collect()
    ]
    added, revised, withdrawn = range(len(ACTIONS))

    def encode_state(active_days: list[int], day: int) -> int:
        index = bisect_left(active_days, day)
        gap = min(day - active_days[index - 1], WEEKLY_GAP + 1) if index else 0
        return 2 * gap + (index < len(active_days) and active_days[index] == day)

    def find_transitions(
        active_days: list[int], start_day: int, end_day: int
    ) -> dict[int, tuple[int, int]]:
        """Map each transition day in the inclusive range to its previous and new state codes."""
        recent_days = active_days[
            bisect_left(active_days, start_day - INACTIVE_TRANSITION_DAYS[-1]) :
        ]
        transitions = {}
        for day in {
            day + offset
            for day in recent_days
            for offset in (0, *INACTIVE_TRANSITION_DAYS)
        }:
            if start_day <= day <= end_day:
                prev_code = encode_state(active_days, day - 1)
                code = encode_state(active_days, day)
                if states_by_code[prev_code] != states_by_code[code]:
                    transitions[day] = prev_code, code
        return transitions

    def diff_transitions(user: int, old: dict, new: dict) -> Iterator[tuple[int, ...]]:
        for day, transition in (old | new).items():
            if day not in old:
                yield user, day, *transition, added
            elif day not in new:
                yield user, day, *transition, withdrawn
            elif [states_by_code[code] for code in transition] != [
                states_by_code[code] for code in old[day]
            ]:
                yield user, day, *transition, revised

    def get_next_timeout_day(active_days: list[int], logged_through: int) -> float:
        for offset in INACTIVE_TRANSITION_DAYS:
            if active_days[-1] + offset > logged_through:
                return active_days[-1] + offset
        return math.inf

    def update_shard_state(shard: tuple, hits: _Frames, state: GroupState) -> _Frames:
        user_states = (
            {user: user_state for user, *user_state in zip(*state.get)}
            if state.exists
            else {}
        )
        last_complete_day = state.getCurrentWatermarkMs() // _MILLIS_PER_DAY - 1
        incoming_days = defaultdict(set)
        for pdf in hits:
            for user, day in zip(pdf["user_id"].tolist(), pdf["day"].tolist()):
                incoming_days[user].add(day)

        updated_states, entries = [], []
        for user in user_states.keys() | incoming_days.keys():
            active_days, logged_through = user_states.get(user, ([], math.inf))
            new_days = (
                incoming_days[user].difference(active_days)
                if user in incoming_days
                else ()
            )
            if (
                new_days
                or get_next_timeout_day(active_days, logged_through)
                <= last_complete_day
            ):
                start_day = min([logged_through + 1, *new_days])
                logged = (
                    find_transitions(active_days, start_day, logged_through)
                    if start_day <= logged_through
                    else {}
                )
                active_days = sorted([*active_days, *new_days])
                logged_through = max(last_complete_day, active_days[-1])
                entries += diff_transitions(
                    user,
                    logged,
                    find_transitions(active_days, start_day, logged_through),
                )
            updated_states.append((user, active_days, logged_through))

        state.update(tuple(map(list, zip(*updated_states))))
        if (
            timeout_day := min(
                get_next_timeout_day(active_days, logged_through)
                for _, active_days, logged_through in updated_states
            )
        ) < math.inf:
            state.setTimeoutTimestamp((timeout_day + 1) * _MILLIS_PER_DAY - 1)
        if entries:
            yield pd.DataFrame(np.array(entries, dtype=np.int64), columns=list(_ENTRY))

    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENTRY.items()
    )
    sharded = user_days.withColumn(
        "shard", F.pmod(F.xxhash64(HIT.user), F.lit(_SHARDS))
    )
    entries = sharded.groupBy("shard").applyInPandasWithState(
        update_shard_state,
        output_schema,
        _STATE,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    label_lookups = (F.lit(list(labels)) for labels in zip(*states_by_code))
    labels = (
        F.get(lookup, code_col)
        for lookup in label_lookups
        for code_col in ("before", "now")
    )
    return entries.select(
        HIT.user,
        F.date_from_unix_date("day").alias("date"),
        *(label.alias(name) for name, label in zip(_STATE_COLUMNS, labels)),
        F.get(F.lit(list(ACTIONS)), "action").alias("action"),
    )


def get_current_changes(log: DataFrame) -> DataFrame:
    """Return the latest ``lifecycle_log`` entry per user and date, unless it is a withdrawal."""
    latest = F.max_by(F.struct(*_STATE_COLUMNS, "action"), BATCH).alias("latest")
    entries = (
        log.groupBy(HIT.user, "date").agg(latest).select(HIT.user, "date", "latest.*")
    )
    return entries.where(F.col("action") != WITHDRAWN).drop("action")


def stream_lifecycle_changes(
    spark: SparkSession,
    source_dir: str,
    *,
    last_day: date = LATEST_DAY,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Log each user's daily and weekly state transitions, including those caused by inactivity.

    If the hits run out before the end of ``last_day``, the watermark is advanced to that point.
    Returns the currently valid transitions through that day.
    """
    runner = StreamRunner(spark, "lifecycle_changes", warehouse)
    clock = StreamClock(runner)
    log = runner.tables.table(LIFECYCLE_LOG)

    def append_entries(entries: DataFrame, batch_id: int) -> None:
        log.publish(
            entries.withColumn(BATCH, F.lit(batch_id)), batch_id, known_unique=True
        )

    watermarked = clock.attach(
        _preaggregate_user_days(stream_hits(runner, source_dir, batches)), "received_at"
    )
    user_days = bypass_watermark(watermarked.select(HIT.user, "day", CLOCK))
    clock.run(_compute_log_entries(user_days), append_entries, "update", last_day)
    entries = log.read().where(F.col("date") <= last_day)
    return get_current_changes(
        repartition_by_size(entries, [HIT.user], entries.count())
    )


JOBS = (stream_lifecycle_changes,)
