"""Jobs that write tables: idempotency, failure recovery, validation and job dependencies."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql import functions as F

from snapweave.catalog import discover_jobs
from snapweave.plans.films import actors
from snapweave.plans.games import graph_loads, graph_model, graph_queries
from snapweave.plans.players import careers, histories, season_run
from snapweave.plans.web import (
    activity,
    daily_run,
    devices,
    estimates,
    growth,
    imports,
    purge,
    retention,
)
from snapweave.sources.warehouse import (
    ConstraintViolation,
    MissingPartition,
    Table,
    Warehouse,
)
from tests.compare import assert_matches_sql, expected_sql, collect_sorted, sql_rows
from tests.tables import get_file_mtimes, hit, write_tables


def assert_job_matches_sql(job, spark, source_dir: str, **options) -> None:
    assert_matches_sql(job(spark, source_dir, **options), expected_sql(job), source_dir)


def rewritten(before: dict[str, int], warehouse: str) -> set[str]:
    """Return the ``table/partition`` paths changed since an earlier ``get_file_mtimes`` call."""
    changed = before.items() ^ get_file_mtimes(warehouse).items()
    return {"/".join(path.split("/")[:2]) for path, _ in changed}


def fail_on_publish(monkeypatch, table_name: str, partition_value) -> None:
    """Make publishing one partition fail, as if the application had been killed."""
    original_publish = Table.publish

    def publish_or_fail(table, rows, *values, **options):
        if table.spec.name == table_name and partition_value in values:
            raise InterruptedError
        return original_publish(table, rows, *values, **options)

    monkeypatch.setattr(Table, "publish", publish_or_fail)


@contextmanager
def stopped_midway(table_name: str, after: int = 0) -> Iterator[None]:
    """Let ``after`` writes to a table succeed, then fail the next once it writes one partition."""
    original_publish, calls = Table.publish, count()

    def publish_partially(table, rows, *values, **options):
        if table.spec.name != table_name or next(calls) < after:
            return original_publish(table, rows, *values, **options)
        partition_col = F.col(table.spec.partition_by[0])
        original_publish(
            table,
            rows.where(partition_col == rows.agg(F.max(partition_col)).first()[0]),
        )
        raise InterruptedError

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(Table, "publish", publish_partially)
        yield


@pytest.mark.parametrize(
    ("name", "partition"),
    [
        ("players_cumulative_load", "players/current_season=2022"),
        ("players_scd_incremental", "players_scd/current_season=2022"),
        ("player_attributes_scd_merge", "player_attributes_scd/current_season=2022"),
        ("actors_cumulative_load", "actors/film_year=1975"),
        ("actors_scd_incremental", "actors_scd/current_year=2007"),
        ("user_datelist_load", "user_devices_cumulated/active_dt=2023-01-31"),
        ("growth_accounting_load", "users_growth_accounting/date=2023-01-10"),
    ],
)
def test_rerun_overwrites_only_target_partition(
    spark, awkward_dir, warehouse, name, partition
):
    job = discover_jobs()[name]
    job(spark, awkward_dir, warehouse=warehouse)
    before = get_file_mtimes(warehouse)
    assert_job_matches_sql(job, spark, awkward_dir, warehouse=warehouse)
    assert rewritten(before, warehouse) == {partition}


@pytest.mark.parametrize(
    ("name", "stopped_after"),
    [
        ("players_cumulative_backfill", {"last_season": 2000}),
        ("user_datelist_backfill", {"last_day": date(2023, 1, 2)}),
    ],
)
def test_backfill_completes_partial_table(
    spark, awkward_dir, warehouse, name, stopped_after
):
    job = discover_jobs()[name]
    assert not job(spark, awkward_dir, warehouse=warehouse, **stopped_after).isEmpty()
    assert_job_matches_sql(job, spark, awkward_dir, warehouse=warehouse)


def test_incremental_player_jobs_use_stored_partitions(
    spark, awkward_dir, empty_dir, warehouse
):
    careers.players_cumulative_backfill(
        spark, awkward_dir, first_season=2020, last_season=2021, warehouse=warehouse
    )
    with pytest.raises(MissingPartition):
        careers.players_cumulative_load(
            spark, awkward_dir, season=2023, warehouse=warehouse
        )
    assert_job_matches_sql(
        careers.players_cumulative_load, spark, awkward_dir, warehouse=warehouse
    )

    histories.players_scd_backfill(spark, awkward_dir, season=2020, warehouse=warehouse)
    histories.players_scd_incremental(
        spark, empty_dir, season=2021, warehouse=warehouse
    )
    merged = histories.players_scd_incremental(spark, empty_dir, warehouse=warehouse)
    assert_matches_sql(
        merged, expected_sql(histories.players_scd_incremental), awkward_dir
    )


def test_restated_scd_matches_full_rebuild(spark, awkward_dir, warehouse):
    assert not histories.players_scd_late_restate(
        spark, awkward_dir, warehouse=warehouse
    ).isEmpty()
    assert histories.players_scd_late_restate(
        spark, awkward_dir, warehouse=warehouse
    ).isEmpty()
    stored = Warehouse(spark, warehouse).table(histories.PLAYERS_SCD).read()
    assert_matches_sql(
        stored, expected_sql(histories.players_scd_backfill), awkward_dir
    )


def test_repaired_lifecycle_matches_full_rebuild(spark, awkward_dir, warehouse):
    assert not growth.growth_late_repair(
        spark, awkward_dir, warehouse=warehouse
    ).isEmpty()
    table = Warehouse(spark, warehouse).table(growth.USERS_GROWTH_ACCOUNTING)
    repaired = collect_sorted(table.read())
    before = get_file_mtimes(warehouse)
    assert growth.growth_late_repair(spark, awkward_dir, warehouse=warehouse).isEmpty()
    assert not rewritten(before, warehouse)
    assert_job_matches_sql(
        retention.cohort_retention_report, spark, awkward_dir, warehouse=warehouse
    )
    growth.growth_accounting_backfill(spark, awkward_dir, warehouse=warehouse)
    assert collect_sorted(table.read()) == repaired


def test_rewrites_only_affected_date_partitions(spark, tmp_path, warehouse):
    events = [hit(1, "2023-01-20"), hit(1, "2023-01-21"), hit(2, "2023-01-21", late=10)]
    source_dir = write_tables(tmp_path, web_events=events)
    first_result = collect_sorted(
        activity.activity_days_replace(spark, source_dir, warehouse=warehouse)
    )
    assert first_result == [
        (date(2023, 1, 20), 1, 1, 1, False),
        (date(2023, 1, 21), 2, 2, 1, True),
    ]
    before = get_file_mtimes(warehouse)
    rerun_result = activity.activity_days_replace(
        spark, source_dir, warehouse=warehouse
    )
    assert collect_sorted(rerun_result) == first_result
    assert rewritten(before, warehouse) == {"user_daily_hits/activity_date=2023-01-21"}


def test_daily_run_resumes_at_first_incomplete_day(spark, awkward_dir, warehouse):
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        fail_on_publish(monkeypatch, "hosts_cumulated", date(2023, 1, 30))
        daily_run.web_daily_run(spark, awkward_dir, warehouse=warehouse)
    before = get_file_mtimes(warehouse)
    assert_job_matches_sql(
        daily_run.web_daily_run, spark, awkward_dir, warehouse=warehouse
    )
    assert {partition[-5:] for partition in rewritten(before, warehouse)} == {
        "01-30",
        "01-31",
    }

    before, day_after_gap = get_file_mtimes(warehouse), date(2023, 2, 2)
    with pytest.raises(MissingPartition):
        daily_run.web_daily_run(
            spark,
            awkward_dir,
            first_day=day_after_gap,
            last_day=day_after_gap,
            warehouse=warehouse,
        )
    assert not rewritten(before, warehouse)


def test_graph_build_loads_only_missing_partitions(
    spark, awkward_dir, empty_dir, warehouse
):
    graph_loads.graph_plays_in_load(spark, awkward_dir, warehouse=warehouse)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        fail_on_publish(monkeypatch, "edges", "plays_for")
        graph_loads.graph_build(spark, awkward_dir, warehouse=warehouse)
    before = get_file_mtimes(warehouse)
    assert_job_matches_sql(
        graph_loads.graph_build, spark, awkward_dir, warehouse=warehouse
    )
    assert before.items() < get_file_mtimes(warehouse).items()
    for query in graph_queries.JOBS:
        result = query(spark, empty_dir, warehouse=warehouse)
        assert_matches_sql(result, expected_sql(query), awkward_dir)


def test_rejects_unknown_edge_type(spark, awkward_dir, monkeypatch):
    build_edges = graph_model.plays_in_edges
    monkeypatch.setattr(
        graph_model,
        "plays_in_edges",
        lambda df: build_edges(df).withColumn("edge_type", F.lit("x")),
    )
    with pytest.raises(ConstraintViolation, match="unexpected value"):
        graph_loads.graph_plays_in_load(spark, awkward_dir)


def test_season_merge_is_idempotent(spark, awkward_dir, warehouse):
    job = graph_loads.graph_pairs_season_merge
    with stopped_midway("edges", after=1):
        job(spark, awkward_dir, warehouse=warehouse)
    totals = collect_sorted(job(spark, awkward_dir, warehouse=warehouse).drop("action"))
    before = get_file_mtimes(warehouse)
    assert_job_matches_sql(job, spark, awkward_dir, warehouse=warehouse)
    next_season_df = job(spark, awkward_dir, season=2023, warehouse=warehouse)
    assert collect_sorted(next_season_df) == [(*edge, "unchanged") for edge in totals]
    assert not rewritten(before, warehouse)


def test_season_merge_updates_stored_graph(
    spark, awkward_dir, empty_dir, tmp_path, warehouse
):
    def write_source(name: str, operator: str) -> str:
        subquery = "(SELECT game_id FROM games WHERE season = 2022)"
        game_details = sql_rows(
            f"FROM game_details WHERE game_id {operator} {subquery}", awkward_dir
        )
        games = sql_rows("FROM games", awkward_dir)
        return write_tables(tmp_path / name, game_details=game_details, games=games)

    graph_loads.graph_build(spark, write_source("old", "NOT IN"), warehouse=warehouse)
    merged = graph_loads.graph_pairs_season_merge(
        spark, write_source("new", "IN"), warehouse=warehouse
    )
    assert_matches_sql(
        merged, expected_sql(graph_loads.graph_pairs_season_merge), awkward_dir
    )
    graph_loads.graph_vertices_load(spark, awkward_dir, warehouse=warehouse)
    profile = graph_queries.graph_pair_profile(spark, empty_dir, warehouse=warehouse)
    assert_matches_sql(
        profile, expected_sql(graph_queries.graph_pair_profile), awkward_dir
    )

    with stopped_midway("edges"):
        graph_loads.graph_player_pairs_load(spark, awkward_dir, warehouse=warehouse)
    with pytest.raises(MissingPartition, match="was stopped"):
        graph_loads.graph_pairs_season_merge(spark, awkward_dir, warehouse=warehouse)
    graph_loads.graph_build(spark, awkward_dir, warehouse=warehouse)
    merged = graph_loads.graph_pairs_season_merge(
        spark, awkward_dir, warehouse=warehouse
    )
    assert collect_sorted(merged.select("action").distinct()) == [("unchanged",)]


def test_incremental_batches_match_full_rebuild(
    spark, awkward_dir, empty_dir, tmp_path, warehouse
):
    def merge_batch(batch_id: int, start_day: int, end_day: int | None = None):
        bounds = {"received_from": start_day, "received_until": end_day}
        timestamps = {
            name: day and datetime(2023, 1, day) for name, day in bounds.items()
        }
        return devices.device_dashboard_merge(
            spark, awkward_dir, delivery=batch_id, warehouse=warehouse, **timestamps
        )

    early_events = sql_rows(
        "FROM web_events WHERE received_at < '2023-01-05'", awkward_dir
    )
    device_rows = sql_rows("FROM devices", awkward_dir)
    early_dir = write_tables(
        tmp_path / "early", web_events=early_events, devices=device_rows
    )
    devices.device_dashboard_build(spark, early_dir, warehouse=warehouse)
    first_result = collect_sorted(merge_batch(1, 5, 20))
    for invalid_args, message in [
        ((2, 5), "already"),
        ((2, 30), "not counted"),
        ((1, 20), "was that"),
    ]:
        with pytest.raises(ConstraintViolation, match=message):
            merge_batch(*invalid_args)
    with stopped_midway("device_hits_dashboard"):
        merge_batch(2, 20)

    slice_df = devices.device_dashboard_slice(spark, empty_dir, warehouse=warehouse)
    assert_matches_sql(
        slice_df, expected_sql(devices.device_dashboard_slice), awkward_dir
    )
    before = get_file_mtimes(warehouse)
    totals = merge_batch(2, 20).drop("previous_hits", "added_hits")
    assert_matches_sql(
        totals, expected_sql(devices.device_dashboard_build), awkward_dir
    )
    assert collect_sorted(merge_batch(1, 5, 20)) == first_result
    assert not rewritten(before, warehouse)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("web_events_import", "web_events"),
        ("activity_days_replace", "user_daily_hits"),
        ("growth_late_repair", "users_growth_accounting"),
        ("device_dashboard_slice", "device_hits_dashboard"),
        ("device_dashboard_merge", "device_hits_dashboard"),
    ],
)
def test_rerun_completes_interrupted_initial_load(
    spark, awkward_dir, warehouse, name, table
):
    job = discover_jobs()[name]
    with stopped_midway(table):
        job(spark, awkward_dir, warehouse=warehouse)
    assert len(rewritten({}, warehouse)) == 1
    assert_job_matches_sql(job, spark, awkward_dir, warehouse=warehouse)
    assert len(rewritten({}, warehouse)) >= 4


@pytest.mark.parametrize(
    ("backfill", "job"),
    [
        (careers.players_cumulative_backfill, histories.players_scd_backfill),
        (actors.actors_cumulative_backfill, actors.actors_scd_backfill),
    ],
)
def test_builds_scd_from_stored_snapshots(
    spark, awkward_dir, empty_dir, warehouse, backfill, job
):
    backfill(spark, awkward_dir, warehouse=warehouse)
    assert_matches_sql(
        job(spark, empty_dir, warehouse=warehouse), expected_sql(job), awkward_dir
    )


def test_season_run_resumes_at_first_incomplete_season(spark, awkward_dir, warehouse):
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        fail_on_publish(monkeypatch, "player_flat_history", 2021)
        season_run.players_season_run(spark, awkward_dir, warehouse=warehouse)
    before = get_file_mtimes(warehouse)
    assert_job_matches_sql(
        season_run.players_season_run, spark, awkward_dir, warehouse=warehouse
    )
    assert {partition[-4:] for partition in rewritten(before, warehouse)} == {
        "2021",
        "2022",
    }


def test_interrupted_purge_resumes_without_source_events(
    spark, tmp_path, empty_dir, warehouse
):
    events = [hit(1, "2023-01-28"), hit(2, "2023-01-29"), hit(3, "2023-01-31")]
    source_dir = write_tables(tmp_path, web_events=events)
    with stopped_midway("users_growth_accounting", after=1):
        purge.web_user_purge(spark, source_dir, user_ids=(1,), warehouse=warehouse)
    expected = [(1, 0, 1, 0, 0), (1, 1, 1, 1, 1), (1, 1, 1, 1, 0), (1, 2, 1, 2, 1)]
    for _ in range(2):
        report = purge.web_user_purge(
            spark, empty_dir, user_ids=(1,), warehouse=warehouse
        )
        assert [row[1:] for row in collect_sorted(report)] == expected

    before = get_file_mtimes(warehouse)
    purge.web_user_purge(spark, empty_dir, user_ids=(3,), warehouse=warehouse)
    assert {name[-5:] for name in rewritten(before, warehouse) if "2023-" in name} == {
        "01-31"
    }
    all_user_ids = spark.read.schema("user_id string").parquet(
        warehouse, recursiveFileLookup=True
    )
    assert collect_sorted(all_user_ids.dropna().distinct()) == [("2",)]


def test_purge_adds_no_partitions_before_table_start_date(spark, tmp_path, warehouse):
    source_dir = write_tables(
        tmp_path, web_events=[hit(1, "2023-01-05"), hit(2, "2023-01-31")]
    )
    daily_run.web_daily_run(
        spark, source_dir, first_day=date(2023, 1, 31), warehouse=warehouse
    )
    report = purge.web_user_purge(spark, source_dir, user_ids=(1,), warehouse=warehouse)
    retained_counts = collect_sorted(report, "date", "growth_kept")
    assert retained_counts == [(date(2023, 1, 30), 0), (date(2023, 1, 31), 1)]


def test_stored_sketches_persist_after_source_events_expire(spark, tmp_path, warehouse):
    old_events = [hit(1, "2023-01-20"), hit(2, "2023-01-20")]
    new_events = [hit(1, "2023-01-30")]
    job = estimates.approx_weekly_retention
    job(
        spark,
        write_tables(tmp_path / "old", web_events=old_events),
        warehouse=warehouse,
    )
    recent_dir = write_tables(tmp_path / "new", web_events=new_events)
    result = job(spark, recent_dir, refresh_from=date(2023, 1, 31), warehouse=warehouse)
    assert collect_sorted(result) == [(date(2023, 1, 16), date(2023, 1, 30), 2, 1)]


def test_import_deduplicates_events(spark, tmp_path, warehouse):
    # The last record is deliberately malformed.
    records = [
        (1, "1", "1", "/", "2023-01-05T10:00:00"),
        (2, "02", "", None, "2023-01-05 10:00:00"),
        (3, " 2", None, None, "2023-01-05 10:00:00.0"),
        (4, " undefined ", "1", "/", "yesterday"),
    ]
    existing_events = [hit(1, "2023-01-05 10:00")]
    source_dir = write_tables(
        tmp_path, web_events=existing_events, web_event_imports=records
    )
    tables = Warehouse(spark, warehouse)
    for batch_id, duplicate_statuses in [(1, ["inserted", "repeat"])] * 2 + [
        (2, ["known", "known"])
    ]:
        result = imports.web_events_import(
            spark, source_dir, delivery=batch_id, warehouse=warehouse
        )
        assert [row[-1] for row in collect_sorted(result)] == [
            "known",
            *duplicate_statuses,
            "bad_user_id",
        ]
        assert collect_sorted(tables.table(imports.WEB_EVENTS).read(), "user_id") == [
            (1,),
            (2,),
        ]
    assert collect_sorted(tables.table(imports.QUARANTINE).read(1)) == [
        (*records[-1], "bad_user_id", 1)
    ]
