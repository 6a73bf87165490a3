"""Revised snapshots match a full rebuild from the data available as of each day."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from functools import partial

import pytest

from snapweave.operators import bloom
from snapweave.operators.periods import period_range
from snapweave.operators.revisions import snapshots_as_of, datelist_revisions
from snapweave.plans.web.activity import BROWSER_DATES, USER_DEVICES_CUMULATED
from snapweave.scratch import materialize
from snapweave.sources.warehouse import MissingPartition, Warehouse
from snapweave.streaming.day_close import stream_day_close_run
from snapweave.streaming.day_repair import ClosedDays, closed_days_late_repair
from tests.compare import collect_sorted
from tests.tables import get_file_mtimes, make_df, hit, write_tables

LATE_ACTIVITY_SCHEMA = (
    "user_id string, browser_type string, activity_date date, known_from date"
)

january = partial(date, 2023, 1)


def expected_snapshots(activity: list[tuple], start: date, end: date) -> list[tuple]:
    dates_by_key = defaultdict(set)
    for user, browser, activity_date, *_ in activity:
        for day in period_range(max(activity_date, start), end):
            dates_by_key[user, browser, day].add(activity_date)
    rows = [(*key, sorted(dates, reverse=True)) for key, dates in dates_by_key.items()]
    return sorted(rows, key=lambda row: (row[0], row[1] or "", row[2]))


def test_revisions_reconstruct_point_in_time_snapshots(strained_spark, monkeypatch):
    # Single-block Bloom filters pass most keys, so the exact joins must drop the false positives.
    monkeypatch.setattr(bloom, "BROADCAST_ROWS", 1)
    rng = random.Random(0)
    start = january(3)
    end = january(9)

    def generate_visit() -> tuple:
        return (
            str(rng.randrange(60)),
            rng.choice([None, "Fox"]),
            january(rng.randint(1, 10)),
        )

    on_time = [generate_visit() for _ in range(200)]
    late = [
        (*visit, january(rng.randint(11, 14)))
        for visit in [generate_visit() for _ in range(120)] * 2
    ]
    snapshots = make_df(
        strained_spark,
        USER_DEVICES_CUMULATED.schema,
        expected_snapshots(on_time, start, end),
    )
    late_df = make_df(strained_spark, LATE_ACTIVITY_SCHEMA, late)
    revisions = materialize(
        datelist_revisions(snapshots, late_df, BROWSER_DATES, start, end)
    ).rows
    for as_of in (january(10), january(12), None):
        known_activity = on_time + [
            row for row in late if row[3] <= (as_of or date.max)
        ]
        revised = snapshots_as_of(
            snapshots, revisions, USER_DEVICES_CUMULATED.key, as_of
        )
        assert collect_sorted(revised) == expected_snapshots(known_activity, start, end)
    versions = collect_sorted(revisions, *snapshots.columns) + expected_snapshots(
        on_time, start, end
    )
    assert len(set(map(repr, versions))) == len(versions)


def _count_shuffled_rows(node) -> int:
    metric = node.metrics().get("shuffleRecordsWritten")
    child_total = sum(
        _count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_unrevised_rows_are_not_shuffled(spark):
    session, day = spark.newSession(), january(5)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    expressions = (
        "string(id)",
        "string(id % 3)",
        f"DATE '{day}'",
        f"array(DATE '{day}')",
    )
    columns = *USER_DEVICES_CUMULATED.key, "dates_active"
    snapshots = materialize(
        session.range(50_000).selectExpr(*expressions).toDF(*columns)
    ).rows
    late_df = make_df(
        session,
        LATE_ACTIVITY_SCHEMA,
        [(str(n), str(n % 3), january(2), january(8)) for n in range(100)],
    )
    revisions = datelist_revisions(snapshots, late_df, BROWSER_DATES, day, day)
    revised = snapshots_as_of(
        snapshots, materialize(revisions).rows, USER_DEVICES_CUMULATED.key
    )
    for df, expected_count in ((revisions, 100), (revised, 50_000)):
        assert len(df.collect()) == expected_count
        assert 0 < _count_shuffled_rows(df._jdf.queryExecution().executedPlan()) < 1000


def test_repair_rewrites_only_stale_revision_partitions(spark, tmp_path, warehouse):
    on_time = [hit(1, f"2023-01-{day} 12:00") for day in range(23, 30)]
    late = [hit(2, "2023-01-22 08:00", late=4), hit(2, "2023-01-24 08:00", late=4)]
    source_dir = write_tables(tmp_path, web_events=on_time + late)
    closed_days = ClosedDays(Warehouse(spark, warehouse))
    close_days = partial(
        stream_day_close_run, spark, source_dir, batches=1, warehouse=warehouse
    )
    repair = partial(closed_days_late_repair, spark, source_dir, warehouse=warehouse)

    def repair_and_get_rewritten_days(**options) -> set[int]:
        before = get_file_mtimes(warehouse)
        repair(**options)
        changed = [
            path.split("/")
            for path, _ in get_file_mtimes(warehouse).items() ^ before.items()
        ]
        assert all(table.endswith("_revisions") for table, *_ in changed)
        return {int(partition[-2:]) for _, partition, _ in changed}

    def get_jan_24_state(as_of: date | None) -> list[tuple]:
        snapshot = closed_days.lifecycle.read(january(24), known_on=as_of)
        return collect_sorted(snapshot.where("user_id = '2'"), "daily_active_state")

    with pytest.raises(MissingPartition):
        closed_days.last_day()
    close_days(last_delivery=january(27))
    assert repair_and_get_rewritten_days() == {22, 23, 24, 25}
    close_days(last_delivery=january(29))
    assert repair_and_get_rewritten_days() == {24, 25, 26, 27}
    assert repair_and_get_rewritten_days(known_on=january(25)) == set()

    assert get_jan_24_state(january(25)) == []
    assert get_jan_24_state(january(27)) == [("Stale",)]
    assert get_jan_24_state(None) == [("Resurrected",)]
