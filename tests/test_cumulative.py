"""Tests for cumulative tables and SCD Type 2: examples and incremental vs. full rebuild checks."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from snapweave.operators.cumulative import (
    cumulative_backfill,
    cumulative_snapshot,
    cumulative_step,
    history_growth_ratio,
)
from snapweave.operators.scd import (
    ScdModel,
    scd2_apply,
    scd2_backfill,
    scd2_changes,
    scd2_incremental,
)
from snapweave.operators.streaks import collapse_runs, sliced_runs
from snapweave.plans.films.actors import FILMOGRAPHY, read_credits
from snapweave.plans.players.careers import CAREER, read_seasons
from snapweave.plans.players.histories import CLASS_HISTORY, class_history
from snapweave.scratch import materialize
from snapweave.sources.raw import SCHEMAS
from tests.compare import collect_sorted
from tests.tables import make_df

COLOUR_SCD_MODEL = ScdModel(
    keys=("id",),
    tracked=("colour",),
    period="day",
    start="since",
    end="until",
    as_of="version",
)


def _seasons(spark, **careers: dict[int, float]):
    rows = [
        (name, *[None] * 6, season, 1, pts, None, None, None)
        for name, career in careers.items()
        for season, pts in career.items()
    ]
    return make_df(spark, SCHEMAS["player_seasons"], rows)


def _colours(spark, seed: int, days: int = 5):
    """Generate daily snapshots with nullable keys and values, omitting keys on random days."""
    rng = random.Random(seed)
    rows = [
        (key, date(2023, 1, day), rng.choice(["red", "red", "", None]))
        for key in [None, *range(12)]
        for day in range(1, days + 1)
        if rng.random() < 0.7
    ]
    return make_df(spark, "id int, day date, colour string", rows)


def test_career_is_carried_forward_through_inactive_seasons(spark):
    seasons = _seasons(spark, A={2018: 16, 2019: 20, 2020: 24})
    snapshots = cumulative_backfill(seasons, CAREER, 2022).withColumn(
        "n", F.size("season_stats")
    )
    columns = [
        "current_season",
        "scoring_class",
        "is_active",
        "years_since_last_season",
        "n",
    ]
    assert collect_sorted(snapshots, *columns) == [
        (2018, "good", True, 0, 1),
        (2019, "good", True, 0, 2),
        (2020, "star", True, 0, 3),
        (2021, "star", False, 1, 3),
        (2022, "star", False, 2, 3),
    ]
    streaks = collect_sorted(
        class_history(seasons, 2022), "streak_identifier", "start_season", "end_season"
    )
    assert streaks == [(0, 2018, 2019), (1, 2020, 2020), (2, 2021, 2022)]


def test_growth_ratio_returns_latest_value_when_baseline_is_zero(spark):
    seasons = _seasons(spark, A={2018: 16, 2020: 24}, B={2019: 0, 2020: 21})
    ratios = history_growth_ratio(
        cumulative_snapshot(seasons, CAREER, 2022), CAREER, "pts"
    )
    assert collect_sorted(ratios, "player_name", "growth_ratio") == [
        ("A", 1.5),
        ("B", 21.0),
    ]


def test_quality_class_uses_yearly_mean_rating_and_carries_null_forward(spark):
    films = [
        ("f2", 1974, 9.0),
        ("f1", 1974, 7.0),
        ("f0", 1976, 6.0),
        ("f3", 1977, None),
    ]
    rows = [("Name", "a", None, film, year, 1, rating) for film, year, rating in films]
    snapshots = cumulative_backfill(
        make_df(spark, SCHEMAS["actor_films"], rows), FILMOGRAPHY, 1978
    )
    assert collect_sorted(
        snapshots, "film_year", "quality_class", "is_active", "films.filmid"
    ) == [
        (1974, "good", True, ["f1", "f2"]),
        (1975, "good", False, ["f1", "f2"]),
        (1976, "bad", True, ["f1", "f2", "f0"]),
        (1977, None, True, ["f1", "f2", "f0", "f3"]),
        (1978, None, False, ["f1", "f2", "f0", "f3"]),
    ]


@pytest.mark.parametrize(
    ("read", "model", "first"),
    [(read_seasons, CAREER, 2019), (read_credits, FILMOGRAPHY, 1972)],
)
def test_incremental_steps_match_backfill(spark, awkward_dir, read, model, first):
    facts = read(spark, awkward_dir)
    snapshot = cumulative_snapshot(facts, model, first)
    incremental_rows = collect_sorted(snapshot)
    for period in range(first + 1, first + 4):
        snapshot = materialize(cumulative_step(snapshot, facts, model, period)).rows
        incremental_rows += collect_sorted(snapshot)
    assert sorted(incremental_rows) == collect_sorted(
        cumulative_backfill(facts, model, first + 3, start=first)
    )


def test_history_from_change_points_matches_history_from_all_snapshots(
    spark, awkward_dir
):
    seasons = read_seasons(spark, awkward_dir)
    expected = scd2_backfill(
        cumulative_backfill(seasons, CAREER, 2022), CLASS_HISTORY, 2021
    )
    assert collect_sorted(class_history(seasons, 2021)) == collect_sorted(expected)


def test_scd2_incremental_matches_backfill(spark):
    snapshots = _colours(spark, seed=1)
    history = scd2_backfill(snapshots, COLOUR_SCD_MODEL, date(2022, 12, 31))
    for day in range(1, 6):
        history = materialize(
            scd2_incremental(history, snapshots, COLOUR_SCD_MODEL, date(2023, 1, day))
        ).rows
    assert collect_sorted(history) == collect_sorted(
        scd2_backfill(snapshots, COLOUR_SCD_MODEL, date(2023, 1, 5))
    )


def test_scd2_apply_produces_new_history_and_is_idempotent(spark):
    old, new = (
        scd2_backfill(_colours(spark, seed), COLOUR_SCD_MODEL, date(2023, 1, 5))
        for seed in (1, 2)
    )
    changes = materialize(scd2_changes(old, new, COLOUR_SCD_MODEL)).rows
    assert {row.action for row in changes.collect()} == {"insert", "update", "delete"}
    merged = scd2_apply(old, changes, COLOUR_SCD_MODEL)
    assert (
        collect_sorted(merged)
        == collect_sorted(scd2_apply(merged, changes, COLOUR_SCD_MODEL))
        == collect_sorted(new)
    )


def test_sliced_runs_matches_collapse_runs(strained_spark):
    df = _colours(strained_spark, seed=3, days=30)
    column_args = ["id"], ["day"], ["colour"]
    actual = sliced_runs(df, *column_args, since=(F.min, "day"), n=(F.sum, F.lit(1)))
    expected = collapse_runs(df, *column_args, since=F.min("day"), n=F.count("*"))
    assert collect_sorted(actual) == collect_sorted(expected)
