"""Test periodic run detection against a brute-force scan of every period."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapweave.llm import jobs, periodic_runs
from snapweave.llm.periodic_runs import RunRule, find_periodic_runs, maximal_runs
from tests.compare import count_shuffles
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    documents_from_texts,
    collect_records,
    with_conflicting_columns,
    words,
)


def brute_force_runs(
    tokens: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, using the smallest period for each span."""
    symbols = np.unique(np.array(tokens, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(tokens) // rule.min_repeats + 1):
        is_match = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        spans = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2) + [
            0,
            period,
        ]
        meets_min_length = np.diff(spans)[:, 0] >= max(
            rule.min_words, rule.min_repeats * period
        )
        for start, end in spans[meets_min_length].tolist():
            period_by_span.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapsed(tokens: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped_indices)


def expected_report(doc_id: int, tokens: list[str]) -> tuple:
    runs = brute_force_runs(tokens)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    metrics = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(tokens, runs)
    return (
        doc_id,
        len(runs),
        *metrics,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


def _nested_loops(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 7))
    pattern = _nested_loops(rng, depth - 1) + _nested_loops(rng, 0)
    return (pattern * 6)[: rng.randint(len(pattern), 6 * len(pattern))] + _nested_loops(
        rng, depth - 1
    )


def _find_runs(symbols: list[int], rule: RunRule = RunRule()) -> list[tuple]:
    return list(map(tuple, maximal_runs(np.array(symbols, np.int32), rule).tolist()))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 7)),
        max_size=6,
    ),
    st.builds(RunRule, st.integers(1, 14), st.integers(3, 5)),
)
def test_runs_match_brute_force_for_any_rule(segments, rule):
    symbols = [
        symbol for pattern, n_repeats in segments for symbol in pattern * n_repeats
    ]
    assert _find_runs(symbols, rule) == brute_force_runs(symbols, rule)


@pytest.mark.parametrize("seed", range(20))
def test_nested_runs_match_brute_force(seed):
    symbols = _nested_loops(random.Random(seed), 4)
    assert _find_runs(symbols) == brute_force_runs(symbols)


@pytest.mark.parametrize("period", [2, 5, 6, 18, 19, 57, 58, 174, 175, 5000])
def test_run_requires_four_repeats_at_period_band_boundaries(period):
    run = list(range(1, period + 1)) * 4
    assert _find_runs([0, *run, 0]) == [(1, 4 * period, period)]
    assert _find_runs([0, *run[1:], 0]) == []


def test_long_run_of_identical_words_is_extended_once(monkeypatch):
    calls, original_extend = [], periodic_runs._extend
    monkeypatch.setattr(
        periodic_runs,
        "_extend",
        lambda *args: calls.append(args[1:]) or original_extend(*args),
    )
    assert _find_runs([0] * 1_000_000) == [(0, 1_000_000, 1)]
    assert calls == [(6, 1)]


def test_edge_case_rows_match_brute_force(spark):
    rows = edge_case_rows()
    runs_df = find_periodic_runs(
        with_conflicting_columns(documents(spark, rows), "runs", "collapsed")
    )
    result = collect_records(runs_df)
    assert count_shuffles(runs_df) == 0
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        r[:2] for r in rows
    )
    for row in result:
        expected_runs = brute_force_runs(words(row["text"]))
        assert [tuple(run.values()) for run in row["runs"]] == expected_runs
        assert row["collapsed"] == collapsed(words(row["text"]), expected_runs)


def test_report_matches_reference(spark):
    texts = [
        "a a a",
        "a a a",
        "a a a a a",
        "a A a A a A a A",
        "x\ty\n" * 4 + "- " + "z " * 8,
        None,
    ]
    texts += [
        " ".join(map(str, _nested_loops(random.Random(seed), 3))) for seed in range(10)
    ]
    report_rows = (
        jobs.run_report(documents_from_texts(spark, texts).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, report_rows)) == [
        expected_report(doc_id, words(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row["n_runs"] for row in report_rows[:6]] == [0, 0, 0, 1, 2, 0]
    assert tuple(report_rows[4])[2:6] == (0, 8, 2, 4000)


def test_empty_input(spark):
    assert jobs.run_report(documents(spark, [])).collect() == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="at least 3"):
        RunRule(min_repeats=2)
