"""Example-based and equivalence tests for date lists, bitmaps, growth accounting and retention."""

from __future__ import annotations

from datetime import date

from snapweave.functions.bitmaps import BitmapLayout
from snapweave.operators.activity import (
    DateListModel,
    activity_bitmaps,
    activity_flags,
    activity_mask_all,
    datelist_backfill,
    datelist_bitmap,
    datelist_snapshot,
)
from snapweave.operators.growth import (
    growth_summary,
    lifecycle_backfill,
    rolling_distinct_users,
)
from snapweave.operators.retention import (
    cohorts_from_activity,
    cohorts_from_snapshots,
    retention_by_cohort,
)
from snapweave.operators.sketches import distinct_sketch, rolling_estimates
from tests.compare import collect_sorted
from tests.tables import make_df

DATE_LIST_MODEL = DateListModel(("user",), day="day", newest_first=True)


def january(day: int) -> date:
    return date(2023, 1, day)


def _activity(spark, *days_per_user):
    rows = [
        (user, january(day)) for user, days in enumerate(days_per_user) for day in days
    ]
    return make_df(spark, "user int, activity_date date", rows)


def test_date_list_prepends_active_days_and_is_unchanged_on_inactive_days(spark):
    date_lists = collect_sorted(
        datelist_backfill(_activity(spark, [1, 2, 4, 5]), DATE_LIST_MODEL, january(4))
    )
    assert [[day.day for day in dates] for *_, dates in date_lists] == [
        [1],
        [2, 1],
        [2, 1],
        [4, 2, 1],
    ]


def test_activity_bitmaps_and_flags(spark):
    activity = _activity(spark, [31, 30, 24, 23], [31], [24], [23], [1], range(24, 31))
    layout = BitmapLayout(32, 30)
    bitmaps = datelist_bitmap(
        datelist_snapshot(activity, DATE_LIST_MODEL, january(31)),
        DATE_LIST_MODEL,
        layout,
    )
    flags = activity_flags(bitmaps, layout, month=30, week=7, yesterday=1)
    flags = activity_mask_all(flags, layout, 1, 7)
    assert collect_sorted(
        flags, "user", "bitmap", "month", "week", "yesterday", "active_every_day"
    ) == [
        (0, 0x83000000, True, True, True, False),
        (1, 0x00000000, False, False, False, False),
        (2, 0x02000000, True, True, False, False),
        (3, 0x01000000, True, False, False, False),
        (4, 0x00000004, True, False, False, False),
        (5, 0xFE000000, True, True, True, True),
    ]
    direct_bitmaps = activity_bitmaps(activity, ["user"], january(31), bitmap=layout)
    assert collect_sorted(direct_bitmaps) == collect_sorted(bitmaps, "user", "bitmap")


def test_lifecycle_states(spark):
    snapshots = lifecycle_backfill(_activity(spark, [1, 2, 5, 15]), "user", january(15))
    states = collect_sorted(
        snapshots, "date", "daily_active_state", "weekly_active_state"
    )
    assert [row[1:] for row in states] == [
        ("New", "New"),
        ("Retained", "Retained"),
        ("Churned", "Retained"),
        ("Stale", "Retained"),
        ("Resurrected", "Retained"),
        ("Churned", "Retained"),
        *[("Stale", "Retained")] * 7,
        ("Stale", "Stale"),
        ("Resurrected", "Resurrected"),
    ]


def test_single_cohort_retention(spark):
    activity = _activity(spark, [1, 2], [1], [1], [2, 3])
    end_date = january(3)
    cohorts = cohorts_from_activity(activity, "user", end_date)
    assert collect_sorted(retention_by_cohort(cohorts, january(1))) == [
        (january(1), 0, 0, 3, 100.0),
        (january(2), 0, 1, 1, 33.33),
        (january(3), 0, 2, 0, 0.0),
    ]
    snapshots = lifecycle_backfill(activity, "user", end_date)
    assert collect_sorted(cohorts) == collect_sorted(cohorts_from_snapshots(snapshots))


def test_reports_cover_activity_gaps_longer_than_window(spark):
    activity = _activity(spark, [1, 8], [1])
    end_date = january(9)
    expected = [
        (january(day), n) for day, n in enumerate([2, 2, 0, 0, 0, 0, 0, 1, 1], 1)
    ]
    assert (
        collect_sorted(rolling_distinct_users(activity, "user", end_date, two_days=2))
        == expected
    )
    sketches = activity.groupBy("activity_date").agg(
        distinct_sketch("user").alias("sketch")
    )
    assert (
        collect_sorted(
            rolling_estimates(sketches, "activity_date", end_date, two_days=2)
        )
        == expected
    )
    growth = collect_sorted(
        growth_summary(activity, "user", end_date), "date", "net_growth"
    )
    assert [net for _, net in growth] == [2, -2, 0, 0, 0, 0, 0, 1, -1]
