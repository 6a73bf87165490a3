"""Tests that jobs which rewrite or extend stored tables avoid redundant scans."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from snapweave.plans.web.growth import (
    USERS_GROWTH_ACCOUNTING,
    growth_accounting_backfill,
    growth_late_repair,
)
from snapweave.plans.web.purge import UserPurge, web_user_purge
from snapweave.sources.warehouse import Table, Warehouse
from snapweave.streaming.day_close import stream_day_close_run
from tests.compare import (
    assert_matches_sql,
    expected_sql,
    collect_sorted,
    count_shuffles,
)
from tests.tables import make_df, hit, write_tables
from tests.test_reruns import fail_on_publish

# On-time and late-arriving hits, including duplicates and null user IDs or event times.
EVENTS = [
    *[hit(1, "2023-01-27")] * 2,
    hit(2, "2023-01-28"),
    hit(2, "2023-01-31"),
    *[hit(2, "2023-01-27", late=4)] * 2,
    hit(3, "2023-01-29", late=2),
    hit(None, "2023-01-28"),
    (4, 1, "/", None, hit(4, "2023-01-30")[-1]),
]


@pytest.fixture
def passes(spark, monkeypatch) -> Counter[str]:
    """Count the write and collect actions that scan each directory or file, keyed by name."""
    scan_counts = Counter()

    def track_scans(cls: type, action: str, get_df) -> None:
        original_action = getattr(cls, action)

        def count_and_run(instance, *args, **kwargs):
            df: DataFrame = get_df(instance)
            scan_counts.update(
                {name for file in df.inputFiles() for name in Path(file).parts}
            )
            return original_action(instance, *args, **kwargs)

        monkeypatch.setattr(cls, action, count_and_run)

    track_scans(DataFrameWriter, "parquet", lambda writer: writer._df)
    track_scans(type(spark.range(0)), "collect", lambda df: df)
    return scan_counts


def test_purge_scans_staged_rows_once(spark, tmp_path, warehouse, passes):
    source_dir = write_tables(tmp_path, web_events=EVENTS)
    report = web_user_purge(spark, source_dir, user_ids=(1, 1, 4), warehouse=warehouse)
    assert passes["user_devices_cumulated_staged"] == 1
    assert passes["users_growth_accounting_staged"] == 1
    assert (
        collect_sorted(report, "growth_removed", "growth_kept")
        == [(1, 1)] * 2 + [(1, 2)] * 3
    )


def test_purge_ignores_duplicate_null_and_unknown_ids(
    either_spark, tmp_path, warehouse
):
    source_dir = write_tables(tmp_path, web_events=EVENTS)
    growth_accounting_backfill(either_spark, source_dir, warehouse=warehouse)
    purge = UserPurge(Warehouse(either_spark, warehouse), USERS_GROWTH_ACCOUNTING)
    rows_before = collect_sorted(purge.table.read())
    purge.remove(
        make_df(either_spark, "user_id string", [("3",), ("3",), (None,), ("9",)]),
        "some",
    )
    assert collect_sorted(purge.removed("some")) == [
        (date(2023, 1, day), 1) for day in (29, 30, 31)
    ]
    assert collect_sorted(purge.table.read()) == [
        row for row in rows_before if row[0] != "3"
    ]


def test_deliveries_are_written_in_one_scan_and_batched(
    spark, tmp_path, warehouse, passes
):
    source_dir = write_tables(tmp_path, web_events=EVENTS + [hit(5, "2023-01-30")])
    report = stream_day_close_run(spark, source_dir, warehouse=warehouse)
    # One scan finds the days each delivery closes, and another writes all deliveries.
    assert passes["web_events.parquet"] == 2
    assert_matches_sql(report, expected_sql(stream_day_close_run), source_dir)

    batch_logs = Path(warehouse, "_streams/day_close/checkpoint/sources/0").glob(
        "[0-9]*"
    )
    days = [
        set(re.findall(r"delivery=2023-01-(\d+)", log.read_text()))
        for log in batch_logs
    ]
    assert sorted(map(sorted, days)) == [["27", "28"], ["30", "31"]]


def test_stream_waits_for_stored_deliveries_to_be_logged(spark, tmp_path, warehouse):
    source_dir = write_tables(tmp_path, web_events=EVENTS)
    run = partial(
        stream_day_close_run, spark, source_dir, batches=1, warehouse=warehouse
    )
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        fail_on_publish(monkeypatch, "hits_after_close", date(2023, 1, 31))
        run()
    assert run(last_delivery=date(2023, 1, 28)).isEmpty()
    assert_matches_sql(run(), expected_sql(stream_day_close_run), source_dir)


def test_repair_scans_partition_only_to_correct_and_rewrite(
    spark, tmp_path, warehouse, passes
):
    source_dir = write_tables(tmp_path, web_events=EVENTS)
    corrections = growth_late_repair(spark, source_dir, warehouse=warehouse)
    assert passes["date=2023-01-29"] == 2
    assert_matches_sql(corrections, expected_sql(growth_late_repair), source_dir)


def test_repair_shuffles_only_for_join_and_write(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.snapweave.rowsPerTask", 4)
    shuffle_counts = []
    original_publish = Table.publish

    def record_and_publish(table, df, *args, **kwargs):
        shuffle_counts.append(count_shuffles(df))
        return original_publish(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "publish", record_and_publish)
    growth_late_repair(session, write_tables(tmp_path, web_events=EVENTS))
    # One shuffle for each side of the join, and one to repartition by day for the write.
    assert shuffle_counts[-1] == 3


def test_repair_populates_table_when_all_hits_are_late(spark, tmp_path):
    source_dir = write_tables(tmp_path, web_events=[hit(1, "2023-01-29", late=2)] * 2)
    corrections = growth_late_repair(spark, source_dir)
    assert_matches_sql(corrections, expected_sql(growth_late_repair), source_dir)
