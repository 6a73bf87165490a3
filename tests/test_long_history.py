"""Validate arbitrary-width bitmaps against Python sets of active days."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from snapweave.functions.wide_bitmaps import WideBitmap
from snapweave.operators.long_history import (
    BITMAP,
    HistoryModel,
    history_snapshot,
    history_step,
)
from snapweave.plans.web.long_history import activity_long_history_load
from tests.compare import collect_sorted
from tests.tables import make_df, hit, write_tables

AS_OF = date(2023, 2, 1)


@pytest.mark.parametrize("width", [1, 63, 64, 65, 128, 366, 3653])
def test_incremental_bitmaps_match_reference_sets(spark, width):
    rng = random.Random(width)
    model = HistoryModel(("key",), WideBitmap(width))
    all_ages = range(-1, width + 4)
    ages_by_key = [set(all_ages), {width + 1}, {1}, {64}, {65}, {66}, {width}]
    ages_by_key += [
        {age for age in all_ages if rng.random() < 0.7} | {2} for _ in range(8)
    ]
    rows = [
        (key, AS_OF - timedelta(days=age))
        for key, active_ages in enumerate(ages_by_key)
        for age in active_ages
    ]
    activity = make_df(spark, "key int, activity_date date", [*rows, (99, AS_OF)])

    snapshot = history_snapshot(activity, model, AS_OF - timedelta(days=2))
    for day in (AS_OF - timedelta(days=1), AS_OF):
        snapshot = history_step(snapshot, activity, model, day)
    assert collect_sorted(snapshot) == collect_sorted(
        history_snapshot(activity, model, AS_OF)
    )

    ranges = [(1, width), (width, width), (63, 65), (64, 129)]
    ranges = [(first, last) for first, last in ranges if last <= width]
    counts = F.array(
        *(model.layout.days_active(BITMAP, *age_range) for age_range in ranges)
    )
    assert collect_sorted(
        snapshot.select("key", model.layout.digits(BITMAP), counts)
    ) == [
        (
            key,
            "".join(str(int(age in active_ages)) for age in range(1, width + 1)),
            [
                len(active_ages.intersection(range(first, last + 1)))
                for first, last in ranges
            ],
        )
        for key, active_ages in enumerate(ages_by_key)
    ]


def test_year_long_bitmap_updates_incrementally_from_one_day_of_events(
    spark, tmp_path, warehouse
):
    def run_load(dir_name: str, as_of: date, *events: tuple) -> list[tuple]:
        source_dir = write_tables(tmp_path / dir_name, web_events=events)
        options = {
            "width": 365,
            "any_of": ("300-365",),
            "all_of": ("1-2",),
            "warehouse": warehouse,
        }
        result = activity_long_history_load(spark, source_dir, as_of=as_of, **options)
        return collect_sorted(
            result, "user_id", "active_days", "active_any_300_365", "active_all_1_2"
        )

    initial_events = hit(1, "2022-01-29"), hit(2, "2023-01-28")
    assert run_load("old", date(2023, 1, 29), *initial_events) == [
        (1, 1, True, False),
        (2, 1, False, False),
    ]
    for _ in range(2):
        updated_rows = run_load("new", date(2023, 1, 30), hit(2, "2023-01-29"))
        assert updated_rows == [(1, 0, False, False), (2, 2, False, True)]


@pytest.mark.parametrize("ages", ["0-3", "5-4", "80-91", "7"])
def test_rejects_invalid_age_range(spark, empty_dir, ages):
    with pytest.raises(ValueError, match="ages"):
        activity_long_history_load(spark, empty_dir, any_of=(ages,))
