"""Absorption probabilities of long Markov chains, checked against a dense linear solve."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from snapweave.operators.network import absorption
from snapweave.operators.network.elimination import reduce_chain, with_eliminated_steps
from snapweave.scratch import materialize
from tests.compare import collect_sorted
from tests.tables import make_df

TRANSITION_SCHEMA = "step string, next_step string, chance double"


def dense_solution(transitions: list[tuple]) -> dict[str, float]:
    state_index = {
        state: i for i, state in enumerate(sorted({edge[0] for edge in transitions}))
    }
    matrix = np.zeros((len(state_index), len(state_index)))
    rhs = np.zeros(len(state_index))
    for state, next_state, weight in transitions:
        matrix[state_index[state], state_index[state]] += weight
        rhs[state_index[state]] += weight * (next_state == "goal")
        if next_state in state_index:
            matrix[state_index[state], state_index[next_state]] -= weight
    return dict(zip(state_index, np.linalg.solve(matrix, rhs).tolist()))


def to_transition_probabilities(counts: Counter) -> list[tuple]:
    totals = Counter()
    for (state, _), count in counts.items():
        totals[state] += count
    return [
        (state, next_state, count / totals[state])
        for (state, next_state), count in counts.items()
    ]


def pagination_transitions(
    num_pages: int, offsets: range, outcomes: list[str | None]
) -> Counter:
    """Count transitions in random walks over a paginated list, one ending in each outcome."""
    rng, counts = random.Random(0), Counter()
    for outcome in outcomes:
        walk = [0]
        while walk[-1] < num_pages:
            walk.append(max(0, walk[-1] + rng.choice(offsets)))
        counts.update(pairwise([*map(str, walk[:-1]), outcome]))
    return counts


def solve_with_state_elimination(
    spark, transitions: list[tuple], **options
) -> tuple[dict, list[tuple]]:
    core, eliminated = reduce_chain(
        materialize(make_df(spark, TRANSITION_SCHEMA, transitions)), **options
    )
    remaining = collect_sorted(core.rows, "step", "next_step", "chance")
    values_df = make_df(
        spark, "step string, value double", list(dense_solution(remaining).items())
    )
    return (
        dict(collect_sorted(with_eliminated_steps(values_df, eliminated, "goal"))),
        remaining,
    )


def test_iteration_count_does_not_scale_with_chain_length(spark, monkeypatch):
    calls, multiply = [], absorption._with_image
    monkeypatch.setattr(
        absorption, "_with_image", lambda *args: calls.append(1) or multiply(*args)
    )
    transitions = [
        (*edge, count)
        for edge, count in pagination_transitions(
            1000, range(1, 4), ["goal"] * 30
        ).items()
    ]
    df = make_df(spark, "step string, next_step string, n_moves bigint", transitions)
    probabilities = dict(
        collect_sorted(
            absorption.reach_probabilities(df, "goal"), "step", "probability"
        )
    )
    assert probabilities == pytest.approx(
        {edge[0]: 1 for edge in transitions}, rel=1e-3
    )
    assert len(calls) < 25


def test_wide_bidirectional_chain_reduces_to_small_core(spark):
    transitions = to_transition_probabilities(
        pagination_transitions(2000, range(-8, 21), ["goal", None, None] * 20)
    )
    probabilities, core = solve_with_state_elimination(spark, transitions)
    assert probabilities == pytest.approx(
        dense_solution(transitions), rel=1e-9, abs=1e-12
    )
    assert len({edge[0] for edge in core}) < 200


def test_small_blocks_preserve_probabilities_with_hub_and_dead_ends(strained_spark):
    counts = pagination_transitions(30, range(-1, 4), ["goal", None] * 5)
    counts.update(
        edge for page in range(0, 30, 4) for edge in pairwise(["hub", str(page), "hub"])
    )
    dead_end = [f"dead {i}" for i in range(6)]
    counts.update(pairwise(["7", *dead_end, *reversed(dead_end[:-1]), None]))
    transitions = to_transition_probabilities(counts)
    probabilities, core = solve_with_state_elimination(
        strained_spark, transitions, block_cells=150
    )
    assert probabilities == pytest.approx(
        dense_solution(transitions), rel=1e-9, abs=1e-15
    )
    assert [probabilities[state] for state in dead_end] == [0] * len(dead_end)
    assert 0 < len({edge[0] for edge in core}) < len(probabilities)


def test_closed_cycle_has_zero_absorption_probability(spark):
    transitions = [
        ("a", "b", 1.0),
        ("b", "a", 1.0),
        ("start", "a", 0.75),
        ("start", "goal", 0.25),
    ]
    assert solve_with_state_elimination(spark, transitions)[0] == {
        "a": 0,
        "b": 0,
        "start": 0.25,
    }
