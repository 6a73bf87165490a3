"""Predictions do not leak future data, and handle small training sets and non-finite values."""

from __future__ import annotations

import math
from datetime import date

import pytest

from snapweave.plans.players.forecast import next_season_points_forecast
from snapweave.plans.web.predictions import churn_prediction, signup_propensity
from tests.compare import collect_sorted, sql_rows
from tests.tables import write_tables

# On 18 January, keep only events at each user's earliest timestamp. Drop all later days.
_UP_TO_FIRST_HITS = """
    WHERE event_time < '2023-01-19'
    QUALIFY event_time < '2023-01-18'
        OR event_time = min(event_time) OVER (PARTITION BY user_id, event_time::DATE)
"""


@pytest.mark.parametrize(
    ("job", "table", "known", "outcome"),
    [
        (churn_prediction, "web_events", "WHERE event_time < '2023-01-25'", "churned"),
        (signup_propensity, "web_events", _UP_TO_FIRST_HITS, "signed_up"),
        (
            next_season_points_forecast,
            "player_seasons",
            "WHERE season < 2022",
            "actual_pts",
        ),
    ],
    ids=["churn", "signup", "points"],
)
def test_predictions_do_not_leak_future_data(
    spark, sample_dir, tmp_path, job, table, known, outcome
):
    truncated_tables = {table: sql_rows(f"FROM {table} {known}", sample_dir)}
    truncated_dir = write_tables(
        tmp_path, devices=sql_rows("FROM devices", sample_dir), **truncated_tables
    )
    truncated_preds, full_preds = (
        collect_sorted(job(spark, path).drop(outcome))
        for path in (truncated_dir, sample_dir)
    )
    assert len(truncated_preds) > 100
    assert set(truncated_preds) <= set(full_preds)


def _forecasts(
    spark, source_dir, points_by_player: dict[str, list[float]]
) -> dict[str, tuple]:
    rows = [
        (name, *[None] * 6, 2000 + season_offset, 1, pts, None, None, date(2020, 1, 1))
        for name, points in points_by_player.items()
        for season_offset, pts in enumerate(points)
    ]
    result = next_season_points_forecast(
        spark, write_tables(source_dir, player_seasons=rows)
    )
    return {
        row.player_name: (row.last_pts, row.predicted_pts) for row in result.collect()
    }


@pytest.mark.parametrize("examples", [1, 2, 89, 90])
def test_forecast_handles_any_training_set_size(spark, tmp_path, examples):
    points_by_player = {
        f"Player {n}": [n % 20, n % 20 + 3 + n % 2] for n in range(examples)
    }
    forecasts = _forecasts(spark, tmp_path, points_by_player)
    assert len(forecasts) == examples
    # Every player gained 3 or 4 points. With two examples, the model also extrapolates a slope.
    max_gain = 8 if examples == 2 else 5
    assert all(
        2 < predicted - last < max_gain for last, predicted in forecasts.values()
    )


def test_preserves_rows_with_non_finite_points(spark, tmp_path):
    forecasts = _forecasts(spark, tmp_path, {"late": [8, math.inf], "only": [math.nan]})
    assert forecasts["late"] == (math.inf, 8)
    assert forecasts["only"] == pytest.approx((math.nan, 0), nan_ok=True)
