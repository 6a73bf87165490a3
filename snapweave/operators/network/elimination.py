"""State elimination that shortens long Markov chain paths and preserves absorption probabilities.

Each state (``step``) starts in its own *block*, and adjacent blocks merge in each round. A walk
that enters a block eventually leaves it, so the block's transitions can be replaced by direct
transitions from its entry states to its exits. Its other states are *eliminated*, and their values
are recovered by back substitution once the reduced chain is solved.

The number of entries and exits of a path segment does not grow with its length. Each round roughly
halves the number of blocks along a path, whether transitions advance one state or twenty at a time,
and whether they run in one direction or both.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.operators.combine import union_all
from snapweave.operators.skew import lookup_join
from snapweave.scratch import (
    MaterializedResult,
    discard,
    read_scratch_tables,
    materialize,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task loads a block as a dense matrix. Blocks merge only if it would have at most this many cells.
BLOCK_CELLS = 1 << 23

# Limits fill-in. Where the chain mixes rapidly, every entry state reaches many exits and there is no
# long path to shorten. Such a block keeps its transitions unless the number of replacements is at
# most this multiple of its states' original transition count.
_FILL_FACTOR = 4


class ChainReduction(NamedTuple):
    """Transitions of the reduced chain (``core``) and those eliminated per round (``retired``)."""

    core: MaterializedResult
    retired: list[MaterializedResult]


def _exit_probabilities(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    probabilities: np.ndarray,
    n_states: int,
    n_exits: int,
) -> np.ndarray:
    """Return the probability of each exit from each state. Column indices list states, then exits.

    The algorithm is subtraction-free (Grassmann, Taksar and Heyman, 1985), so even tiny
    probabilities keep their relative precision. Walks that never exit are assigned to the first exit.
    """
    matrix = np.zeros((n_states, n_states + n_exits))
    np.add.at(matrix, (row_indices, col_indices), probabilities)
    for state, row in enumerate(matrix):
        row[state] = 0
        row[n_states] += not row.any()
        row /= row.sum()
        predecessors = np.flatnonzero(matrix[:, state])
        successors = np.flatnonzero(row)
        matrix[np.ix_(predecessors, successors)] += np.outer(
            matrix[predecessors, state], row[successors]
        )
        matrix[predecessors, state] = 0
    return matrix[:, n_states:]


def _find_indices(
    values: pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _eliminate_block_states(block: pa.Table) -> pa.Table:
    """Reduce a block and flag the transitions of its eliminated states as ``retired``.

    Input rows with a null ``chance`` identify the entry states.
    """
    transitions = block.filter(block["chance"].is_valid())
    entry_states = block["step"].filter(block["chance"].is_null())
    states = (
        transitions.group_by(["step", "ways", "block"]).aggregate([]).sort_by("step")
    )
    is_entry = _find_indices(states["step"], entry_states) >= 0
    outgoing = transitions.filter(
        _find_indices(transitions["next_step"], states["step"]) < 0
    )
    destinations = (
        outgoing.group_by(["next_step", "next_block"])
        .aggregate([])
        .sort_by("next_step")
    )
    null_exit = pa.Table.from_pylist([{}], destinations.schema)
    exits = pa.concat_tables(
        [null_exit, destinations.filter(destinations["next_step"].is_valid())]
    )

    def with_retired_flag(table: pa.Table, retired: bool) -> pa.Table:
        columns = {name: table[name] for name in block.column_names}
        return pa.table(columns | {"retired": np.full(len(table), retired)})

    if is_entry.sum() * len(destinations) > max(
        len(transitions), _FILL_FACTOR * pc.sum(states["ways"]).as_py()
    ):
        return with_retired_flag(transitions, False)
    row_indices = _find_indices(transitions["step"], states["step"])
    col_labels = pa.chunked_array(states["step"].chunks + exits["next_step"].chunks)
    col_indices = _find_indices(transitions["next_step"], col_labels)
    probabilities = transitions["chance"].to_numpy()
    exit_probs = _exit_probabilities(
        row_indices, col_indices, probabilities, len(states), len(exits)
    )
    entry_indices, exit_indices = np.nonzero(exit_probs * is_entry[:, None])
    sources = states.take(entry_indices)
    targets = exits.take(exit_indices)
    direct_transitions = pa.table(
        [*sources.columns, *targets.columns, exit_probs[entry_indices, exit_indices]],
        [*sources.column_names, *targets.column_names, "chance"],
    )
    return pa.concat_tables(
        [
            with_retired_flag(direct_transitions, False),
            with_retired_flag(transitions.filter(~is_entry[row_indices]), True),
        ]
    )


def _back_substitute_block(block: pa.Table) -> pa.Table:
    """Solve for a block's eliminated states using the destination ``value`` of each exit."""
    states = block["step"].unique().sort()
    row_indices = _find_indices(block["step"], states)
    col_indices = _find_indices(block["next_step"], states)
    probabilities = block["chance"].to_numpy()
    values = block["value"].to_numpy()
    failure_cols, success_cols = (
        np.where(col_indices < 0, len(states) + exit_index, col_indices)
        for exit_index in (0, 1)
    )
    split_probs = np.append(probabilities * (1 - values), probabilities * values)
    exit_probs = _exit_probabilities(
        np.tile(row_indices, 2),
        np.append(failure_cols, success_cols),
        split_probs,
        len(states),
        2,
    )
    return pa.table({"step": states, "value": exit_probs[:, 1]})


def _select_block_merges(
    chain: MaterializedResult, seed: int, block_cells: int
) -> MaterializedResult:
    """Map each ``block`` that merges in this round to its new block ID, ``merged``.

    Each block draws an exponential waiting time, and a neighbor's time is divided by the link
    strength. Each block picks the earliest of itself and its neighbors as its leader, and blocks
    with the same leader merge.
    """

    def waiting_time(block: str) -> Column:
        return -F.log(
            (F.shiftrightunsigned(F.xxhash64(block, F.lit(seed)), 12) + 0.5) / 2.0**52
        )

    cross_block = chain.rows.where(F.col("block") != F.col("next_block"))
    links = (
        cross_block.select("block", "next_block", "chance")
        .union(cross_block.select("next_block", "block", "chance"))
        .groupBy("block", "next_block")
        .agg(F.sum("chance").alias("strength"))
    )
    out_degrees = (
        chain.rows.groupBy("block", "step")
        .agg(F.count("*").alias("moves"))
        .drop("step")
    )
    neighbor_time = waiting_time("next_block") / F.col("strength")
    has_earlier_neighbor = F.min(neighbor_time) < waiting_time("block") / F.max(
        "strength"
    )
    leader = F.when(
        has_earlier_neighbor, F.min_by("next_block", neighbor_time)
    ).otherwise(F.col("block"))
    candidates = materialize(
        union_all([links, out_degrees])
        .groupBy("block")
        .agg(
            F.xxhash64(F.lit(seed), leader).alias("merged"),
            F.count("moves").alias("steps"),
            F.sum("moves").alias("moves"),
        )
    )
    estimated_cells = F.sum("steps").cast("double") * (F.sum("steps") + F.sum("moves"))
    can_merge = ((F.count("*") > 1) & (estimated_cells <= block_cells)).alias("fits")
    accepted_ids = (
        candidates.rows.groupBy("merged").agg(can_merge).where("fits").drop("fits")
    )
    accepted = lookup_join(
        candidates.rows, accepted_ids, ["merged"], sized_by=candidates
    )
    merges = materialize(accepted.select("block", "merged"))
    candidates.discard()
    return merges


def _apply_block_merges(chain: MaterializedResult, merges: DataFrame) -> DataFrame:
    """Return all transitions with merged blocks reduced. Other blocks bypass the grouped UDF."""
    destination_merges = merges.toDF("next_block", "next_merged")
    transitions = lookup_join(
        chain.rows, destination_merges, ["next_block"], "left", sized_by=chain
    )
    transitions = lookup_join(transitions, merges, ["block"], "left", sized_by=chain)
    merged = F.col("merged")
    next_merged = F.col("next_merged")
    incoming = transitions.where(
        next_merged.isNotNull() & ~next_merged.eqNullSafe(merged)
    )
    entry_states = incoming.select(
        next_merged.alias("block"), F.col("next_step").alias("step")
    )
    transitions = transitions.withColumn(
        "next_block", F.coalesce(next_merged, "next_block")
    ).drop(next_merged)
    unmerged_df = (
        transitions.where(merged.isNull())
        .drop(merged)
        .withColumn("retired", F.lit(False))
    )
    merged_df = (
        transitions.where(merged.isNotNull()).withColumn("block", merged).drop(merged)
    )
    blocks = union_all([merged_df, entry_states.distinct()]).groupBy("block")
    return blocks.applyInArrow(
        _eliminate_block_states, unmerged_df.schema.toNullable()
    ).unionByName(unmerged_df)


def reduce_chain(
    chain: MaterializedResult, block_cells: int = BLOCK_CELLS
) -> ChainReduction:
    """Shorten the long paths in a Markov chain by eliminating intermediate states.

    Each row is a transition from ``step`` to a nullable ``next_step`` with probability ``chance``.
    The number of rounds is logarithmic in the transition count. ``block_cells`` only affects
    performance.
    """
    initial_block = F.xxhash64("step").alias("block")
    states = materialize(
        chain.rows.groupBy("step").agg(F.count("*").alias("ways"), initial_block)
    )
    destination_blocks = states.rows.drop("ways").toDF("next_step", "next_block")
    transitions = lookup_join(chain.rows, states.rows, ["step"], sized_by=chain)
    core = materialize(
        lookup_join(
            transitions, destination_blocks, ["next_step"], "left", sized_by=chain
        )
    )
    eliminated = []
    states.discard()
    for seed in range(chain.count.bit_length()):
        merges = _select_block_merges(core, seed, block_cells)
        if not merges.count:
            merges.discard()
            break
        round_result = materialize(
            _apply_block_merges(core, merges.rows), retired=F.count_if("retired")
        )
        if round_result.figures["retired"]:
            eliminated.append(
                materialize(
                    round_result.rows.where("retired").select(
                        *chain.rows.columns, "block"
                    )
                )
            )
        previous_core = core
        core = materialize(round_result.rows.where("NOT retired").drop("retired"))
        discard(previous_core, merges, round_result)
    return ChainReduction(core, eliminated)


def with_eliminated_steps(
    core_values: DataFrame, eliminated: Sequence[MaterializedResult], target: str
) -> DataFrame:
    """Back-substitute from the core to get every ``step``'s ``value``.

    The value is the probability of reaching ``target`` from that state.
    """
    solved = [materialize(core_values.select("step", "value"))]
    clipped = F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0))
    value = F.when(F.col("next_step") == target, 1.0).otherwise(clipped)
    for transitions in reversed(eliminated):
        destination_values = read_scratch_tables(solved).withColumnRenamed(
            "step", "next_step"
        )
        joined = lookup_join(
            transitions.rows,
            destination_values,
            ["next_step"],
            "left",
            sized_by=transitions,
        )
        blocks = joined.withColumn("value", value).groupBy("block")
        solved.append(
            materialize(
                blocks.applyInArrow(_back_substitute_block, solved[0].rows.schema)
            )
        )
    return read_scratch_tables(solved)
