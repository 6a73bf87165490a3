"""Tests for snapshot tables: bucketed incremental loads, file counts, and period tracking."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from snapweave.operators.periods import shift_period
from snapweave.plans.cumulative_tables import Loader
from snapweave.plans.films import actors
from snapweave.plans.players import careers, histories, season_run
from snapweave.plans.web import activity, daily_run, growth, purge, retention
from snapweave.plans.web.inputs import read_hits, user_activity
from snapweave.settings import BYTES_PER_FILE
from snapweave.sources.snapshots import MIN_BUCKETS, SnapshotTable
from snapweave.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    expected_sql,
    collect_sorted,
    get_shuffle_subplans,
)
from tests.tables import get_file_mtimes, make_df, hit, write_tables

LAST_PERIODS = {
    "players": 2022,
    "actors": 2007,
    "date_lists": date(2023, 1, 31),
    "lifecycle": date(2023, 1, 31),
}


def _make_loader(
    kind: str, spark, source_dir: str, warehouse_dir: str | None
) -> Loader:
    warehouse = Warehouse(spark, warehouse_dir)
    if kind == "players":
        return careers.players_loader(
            warehouse, careers.read_seasons(spark, source_dir)
        )
    if kind == "actors":
        return actors.actors_loader(warehouse, actors.read_credits(spark, source_dir))
    if kind == "date_lists":
        return activity.date_list_loader(
            warehouse, activity.daily_user_activity(spark, source_dir)
        )
    return growth.lifecycle_loader(
        warehouse, user_activity(read_hits(spark, source_dir))
    )


def _assert_job_matches_sql(job, spark, source_dir: str, warehouse: str) -> None:
    assert_matches_sql(
        job(spark, source_dir, warehouse=warehouse), expected_sql(job), source_dir
    )


@pytest.fixture
def bucketed_writes(monkeypatch) -> list[DataFrame]:
    written_dfs = []
    original_insert = DataFrameWriter.insertInto

    def record_and_insert(writer: DataFrameWriter, name: str, overwrite: bool) -> None:
        written_dfs.append(writer._df)
        original_insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_and_insert)
    return written_dfs


@pytest.mark.parametrize("kind", LAST_PERIODS)
def test_incremental_loads_shuffle_only_facts_and_match_backfill(
    spark, awkward_dir, warehouse, bucketed_writes, kind
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    loader = _make_loader(kind, session, awkward_dir, warehouse)
    last = LAST_PERIODS[kind]
    loader.load(shift_period(last, -1))
    loader.advance(last)

    _, *incremental_dfs = bucketed_writes
    assert len(incremental_dfs) == 2
    for df in incremental_dfs:
        assert "Bucketed: true" in df._jdf.queryExecution().executedPlan().toString()
        assert (shuffle_plans := get_shuffle_subplans(df))
        assert not any("Bucketed" in plan for plan in shuffle_plans)
    expected = _make_loader(kind, spark, awkward_dir, None).backfill(
        shift_period(last, -2), last
    )
    assert sorted(map(repr, loader.table.read().collect())) == sorted(
        map(repr, expected.collect())
    )

    files = list(Path(loader.table.partition_folder(last).path).glob("*.parquet"))
    bucket_ids = [re.search(r"_(\d+)\.", file.name)[1] for file in files]
    assert 1 < len(bucket_ids) == len(set(bucket_ids)) <= MIN_BUCKETS
    for file in files:
        keys = pq.ParquetFile(file).read()[loader.table.spec.key[0]].to_pylist()
        assert keys == sorted(keys)


def test_bucketing_scales_with_size_and_tolerates_unbucketed_writes(
    spark, awkward_dir, warehouse
):
    session = spark.newSession()
    loader = _make_loader("players", session, awkward_dir, warehouse)
    table = loader.table
    loader.start(2019)
    session.conf.set(BYTES_PER_FILE.name, table.partition_folder(2019).size() // 10 + 1)
    loader.advance(2020)
    assert (table.buckets(2019).count, table.buckets(2020).count) == (MIN_BUCKETS, 10)

    session.conf.unset(BYTES_PER_FILE.name)
    table.publish(table.read(2019), 2019)
    table.append(
        make_df(session, table.spec.schema, [("Newcomer", 2020, *[None] * 10)])
    )
    assert table.buckets(2019) is table.buckets(2020) is None
    loader.advance(2021)
    assert ("Newcomer",) in collect_sorted(table.snapshot(2021), "player_name")
    assert table.buckets(2021).count == MIN_BUCKETS


def test_backfill_file_count_depends_on_size_not_shuffle_partitions(
    spark, awkward_dir, tmp_path
):
    max_files = []
    for option, value in [
        ("spark.sql.shuffle.partitions", 50),
        (BYTES_PER_FILE.name, 500),
    ]:
        session, folder = spark.newSession(), str(tmp_path / option)
        session.conf.set(option, value)
        _assert_job_matches_sql(
            growth.growth_accounting_backfill, session, awkward_dir, folder
        )
        max_files.append(
            max(Counter(Path(name).parent for name in get_file_mtimes(folder)).values())
        )
    assert max_files[0] == 1 < max_files[1]


def test_table_tracks_history_completeness(spark, awkward_dir, warehouse):
    loader = _make_loader("players", spark, awkward_dir, warehouse)
    loader.backfill(2005, 2006)
    assert loader.table.origin() is loader.table.history_through(2006) is None
    loader.backfill(None, 2001)
    assert loader.table.origin() == 1999
    assert loader.table.history_through(2001) is not None
    assert loader.table.history_through(2006) is None

    mtimes_before = get_file_mtimes(warehouse)
    loader.complete(2008)
    assert loader.table.periods() == list(range(1999, 2009))
    assert mtimes_before.items() < get_file_mtimes(warehouse).items()


def test_season_run_completes_partially_backfilled_tables(
    spark, awkward_dir, warehouse
):
    careers.players_cumulative_backfill(
        spark, awkward_dir, last_season=2000, warehouse=warehouse
    )
    histories.players_scd_backfill(spark, awkward_dir, warehouse=warehouse)
    _assert_job_matches_sql(
        season_run.players_season_run, spark, awkward_dir, warehouse
    )


def test_retention_handles_table_starting_on_last_day(spark, awkward_dir, warehouse):
    daily_run.web_daily_run(
        spark, awkward_dir, first_day=date(2023, 1, 31), warehouse=warehouse
    )
    for job in (retention.cohort_retention_report, retention.retention_by_weekday):
        _assert_job_matches_sql(job, spark, awkward_dir, warehouse)


def test_purge_first_aligns_date_ranges_of_both_tables(spark, awkward_dir, warehouse):
    growth.growth_accounting_load(spark, awkward_dir, warehouse=warehouse)
    _assert_job_matches_sql(purge.web_user_purge, spark, awkward_dir, warehouse)


def test_purged_users_are_excluded_from_later_loads_and_repairs(
    spark, tmp_path, warehouse
):
    days_and_delays = [("2023-01-29", 2), ("2023-01-30", 0), ("2023-02-01", 0)]
    events = [
        hit(user, day, late=delay) for user in (1, 2) for day, delay in days_and_delays
    ]
    source_dir = write_tables(tmp_path, web_events=events)
    feb_first = date(2023, 2, 1)
    purge.web_user_purge(spark, source_dir, user_ids=(1,), warehouse=warehouse)
    assert growth.growth_late_repair(spark, source_dir, warehouse=warehouse).isEmpty()
    activity.user_datelist_backfill(spark, source_dir, warehouse=warehouse)
    daily_run.web_daily_run(
        spark, source_dir, first_day=feb_first, last_day=feb_first, warehouse=warehouse
    )
    for spec in (activity.USER_DEVICES_CUMULATED, growth.USERS_GROWTH_ACCOUNTING):
        history_df = SnapshotTable(Warehouse(spark, warehouse), spec).history_through(
            feb_first
        )
        assert collect_sorted(history_df, "user_id") == [("2",)] * 4
