"""Tests for event-time streaming: daily close and logging state changes caused by inactivity."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snapweave.operators.growth import lifecycle_backfill
from snapweave.plans.web.inputs import user_activity, with_string_user_id
from snapweave.sources.raw import SCHEMAS
from snapweave.sources.warehouse import ConstraintViolation, Table, Warehouse
from snapweave.streaming import day_close
from snapweave.streaming.day_close import stream_day_close_run
from snapweave.streaming.lifecycle_log import LIFECYCLE_LOG, stream_lifecycle_changes
from tests.compare import assert_matches_sql, expected_sql, collect_sorted
from tests.tables import (
    edge_case_tables,
    get_file_mtimes,
    make_df,
    hit,
    write_file,
    write_tables,
)

ON_TIME_EVENTS = [
    hit(1, "2023-01-24 10:00"),
    hit(1, "2023-01-25 23:59:59.999999"),
    hit(2, "2023-01-24 11:00", late=2),
    hit(1, "2023-01-26 00:00"),
    hit(2, "2023-01-25 12:00", late=4),
    hit(3, "2023-01-29 12:00"),
]
LATE_EVENTS = [hit(4, "2023-01-24 23:00", "/late", late=5)] * 2 + [
    hit(5, "2023-01-22 08:00", late=4)
]
LAST_DAY = date(2023, 1, 29)


def january(day: int | None) -> date | None:
    return day and date(2023, 1, day)


def _fail_after_write(monkeypatch, table_name: str) -> None:
    """Inject a failure after rows are written to the table, before later steps record the write."""
    original_publish = Table.publish

    def publish_and_fail(table, rows, *values, **options):
        if (
            written := original_publish(table, rows, *values, **options)
        ) and table.spec.name == table_name:
            raise InterruptedError("stopped by the test")
        return written

    monkeypatch.setattr(Table, "publish", publish_and_fail)


def test_days_close_in_order_across_restarts_and_are_immutable(
    spark, tmp_path, warehouse
):
    source_dir = write_tables(
        tmp_path, web_events=ON_TIME_EVENTS + LATE_EVENTS + [hit(None, "2023-01-28")]
    )
    tables = Warehouse(spark, warehouse)

    def run_stream(**options):
        return stream_day_close_run(
            spark,
            source_dir,
            last_day=LAST_DAY,
            batches=1,
            warehouse=warehouse,
            **options,
        )

    for table_name in ("hits_after_close", "closed_browser_activity"):
        with pytest.MonkeyPatch.context() as monkeypatch:
            _fail_after_write(monkeypatch, table_name)
            with pytest.raises(
                (InterruptedError, StreamingQueryException), match="by the test"
            ):
                run_stream(last_delivery=january(26))
    assert collect_sorted(run_stream(last_delivery=january(26)), "date")[-1] == (
        january(24),
    )
    state = spark.read.format("statestore").load(
        f"{warehouse}/_streams/day_close/checkpoint"
    )
    assert collect_sorted(state.select(F.dayofmonth("key.window.start"))) == [
        (25,),
        (26,),
    ]

    mtimes_before = get_file_mtimes(warehouse)
    assert [
        (day.day, closed_on and closed_on.day, *counts)
        for day, closed_on, *counts in collect_sorted(run_stream())
    ] == [
        (22, 24, 0, 1, 0, 0, 0, 0),
        (23, 25, 0, 0, 0, 0, 0, 0),
        (24, 26, 2, 2, 2, 2, 2, 0),
        (25, 29, 2, 0, 2, 2, 0, 0),
        (26, 29, 1, 0, 2, 2, 0, 1),
        (27, 29, 0, 0, 2, 2, 0, 1),
        (28, None, 0, 0, 2, 2, 0, 0),
        (29, None, 1, 0, 3, 3, 1, 0),
    ]
    assert mtimes_before.items() < get_file_mtimes(warehouse).items()
    assert (
        collect_sorted(tables.table(day_close.HITS_AFTER_CLOSE).read().drop("delivery"))
        == LATE_EVENTS
    )
    on_time_activity = with_string_user_id(
        user_activity(make_df(spark, SCHEMAS["web_events"], ON_TIME_EVENTS))
    )
    stored_lifecycle = tables.table(day_close.CLOSED_LIFECYCLE).read()
    assert collect_sorted(stored_lifecycle) == collect_sorted(
        lifecycle_backfill(on_time_activity, "user_id", LAST_DAY)
    )

    with pytest.raises(ConstraintViolation, match="waits 86400 seconds"):
        run_stream(wait_hours=1)
    write_tables(
        tmp_path, web_events=ON_TIME_EVENTS + LATE_EVENTS + [hit(6, "2023-01-27")]
    )
    with pytest.raises(ConstraintViolation, match="out of order"):
        run_stream()


def test_watermark_delay_determines_late_events(strained_spark, tmp_path):
    events = [hit(1, "2023-01-25 01:00"), hit(2, "2023-01-24 12:00", late=2)]
    source_dir = write_tables(tmp_path, web_events=events)
    report = stream_day_close_run(
        strained_spark, source_dir, wait_hours=1, last_day=january(24)
    )
    assert collect_sorted(report, "date", "closed_on", "late_hits") == [
        (january(24), january(25), 1)
    ]


def test_inactivity_is_logged_as_event_time_advances_and_revised_by_late_events(
    spark, tmp_path, warehouse
):
    log = Warehouse(spark, warehouse).table(LIFECYCLE_LOG)
    seen_partitions = set()

    def ingest_and_get_new_entries(*events: tuple) -> list[tuple]:
        write_file(
            tmp_path / f"web_events.parquet/{len(seen_partitions)}.parquet",
            "web_events",
            events,
        )
        stream_lifecycle_changes(
            spark, str(tmp_path), last_day=january(1), warehouse=warehouse
        )
        new_entries = log.read_any(log.partitions().keys() - seen_partitions)
        seen_partitions.update(log.partitions())
        return collect_sorted(
            new_entries.select("user_id", F.day("date"), "daily_active_state", "action")
        )

    assert ingest_and_get_new_entries(
        hit(1, "2023-01-01"), hit(2, "2023-01-02 23:00")
    ) == [
        (1, 1, "New", "added"),
        (2, 2, "New", "added"),
    ]
    assert ingest_and_get_new_entries(hit(3, "2023-01-05")) == [
        (1, 2, "Churned", "added"),
        (1, 3, "Stale", "added"),
        (2, 3, "Churned", "added"),
        (2, 4, "Stale", "added"),
        (3, 5, "New", "added"),
    ]
    # The first event's received time is far behind the watermark; the second event is a no-op.
    assert ingest_and_get_new_entries(
        hit(1, "2023-01-02"), hit(2, "2023-01-02", late=3)
    ) == [
        (1, 2, "Retained", "revised"),
        (1, 3, "Churned", "revised"),
        (1, 4, "Stale", "added"),
    ]
    assert ingest_and_get_new_entries(hit(2, "2023-01-03"), hit(2, "2023-01-04")) == [
        (2, 3, "Retained", "revised"),
        (2, 4, "Stale", "withdrawn"),
    ]


def test_lifecycle_log_handles_out_of_order_events_after_restart(
    spark, tmp_path, warehouse
):
    session = spark.newSession()
    source_dir = str(tmp_path)
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", False)
    events = [
        (*row[:4], row[4] - timedelta(days=5))
        for row in edge_case_tables()["web_events"]
    ]
    random.Random(0).shuffle(events)
    write_file(tmp_path / "web_events.parquet/0.parquet", "web_events", events[:100])
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        _fail_after_write(monkeypatch, LIFECYCLE_LOG.name)
        stream_lifecycle_changes(session, source_dir, warehouse=warehouse)
    write_file(tmp_path / "web_events.parquet/1.parquet", "web_events", events[100:])
    changes = stream_lifecycle_changes(session, source_dir, warehouse=warehouse)
    assert_matches_sql(changes, expected_sql(stream_lifecycle_changes), source_dir)
