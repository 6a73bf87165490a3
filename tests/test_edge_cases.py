"""Tests for reports at period boundaries: extreme years and incomplete weeks."""

from __future__ import annotations

from datetime import date

from snapweave.plans.films.actors import credits_point_in_time_class
from snapweave.plans.web.growth import growth_weekly_summary
from tests.compare import collect_sorted
from tests.tables import hit, write_tables


def test_point_in_time_class_handles_int32_min_and_max_years(spark, tmp_path):
    years = [-(2**31), -5, -4, 2**31 - 1]
    credits = [("Ora", "a", "Film", f"f{year}", year, 1, 9.0) for year in years]
    result = credits_point_in_time_class(
        spark, write_tables(tmp_path, actor_films=credits)
    )
    assert collect_sorted(result, "release_year", "prior_is_active", "state_since") == [
        (years[0], None, None),
        (-5, False, years[0] + 1),
        (-4, True, -5),
        (years[-1], False, -3),
    ]


def test_quick_ratio_is_null_for_incomplete_week(spark, tmp_path):
    events = [hit(1, "2023-01-16"), hit(2, "2023-01-29"), hit(3, "2023-01-31")]
    weeks = growth_weekly_summary(spark, write_tables(tmp_path, web_events=events))
    assert collect_sorted(
        weeks, "week", "n_churned", "days_observed", "is_complete", "quick_ratio"
    ) == [
        (date(2023, 1, 16), 0, 7, True, None),
        (date(2023, 1, 23), 1, 7, True, 1.0),
        (date(2023, 1, 30), 1, 2, False, None),
    ]
