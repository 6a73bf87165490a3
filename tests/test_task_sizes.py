"""Tests that task count scales with input size, keeping task size bounded and results unchanged."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from snapweave.catalog import discover_jobs
from snapweave.operators.sizing import with_sized_shuffle
from snapweave.operators.timeline import aggregate_later_events
from snapweave.plans.web.inputs import HIT, read_hits
from tests.compare import plan_of, collect_sorted
from tests.tables import hit, write_tables
from tests.test_job_results import assert_correct

JOBS = discover_jobs()


def _session(spark: SparkSession, rows_per_task: int) -> SparkSession:
    """Return a session with the given task size and a default of one shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.snapweave.rowsPerTask", rows_per_task)
    return session


def _checked(
    job_name: str, session: SparkSession, source_dir: str, **options
) -> DataFrame:
    result = JOBS[job_name](session, source_dir, **options)
    assert_correct(job_name, result.toArrow(), source_dir)
    return result


def _shuffle_partition_counts(key: str, *dfs: DataFrame) -> list[int]:
    """Return the partition count of each shuffle that hash-partitions on the given column."""
    # Use a fresh plan, since an already executed DataFrame lists each shuffle twice.
    plans = "".join(plan_of(df.select("*")) for df in dfs)
    return [
        int(n) for n in re.findall(rf"hashpartitioning\(.*\b{key}#.*, (\d+)\)", plans)
    ]


def _join_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle that feeds a sort-merge join."""
    plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    _, subplan = plan.split("SortMergeJoin", 1)
    return [
        int(n)
        for n in re.findall(
            r"Sort .*\n.*Exchange hashpartitioning\(.*, (\d+)\)", subplan
        )
    ]


def _files(warehouse: str, table: str) -> list[Path]:
    return list(Path(warehouse, table).glob("*/*.parquet"))


def _max_files_per_partition(warehouse: str, table: str) -> int:
    return max(Counter(file.parent for file in _files(warehouse, table)).values())


def _max_rows_per_file(warehouse: str, table: str) -> int:
    return max(pq.read_metadata(file).num_rows for file in _files(warehouse, table))


@pytest.fixture
def written(monkeypatch) -> list[tuple[str, DataFrame]]:
    """Record the output directory name and DataFrame of each Parquet write during a test."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        writes.append((Path(path).name, writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return writes


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("signup_funnel_narrowed", 2),
        ("signup_funnel_report", 2),
        ("web_sessions", 2),
        ("approx_time_to_signup", 1),
        ("event_sequence_pairs", 2),
        ("page_signup_probability", 1),
    ],
)
def test_user_shuffles_scale_with_hit_count(
    spark, awkward_dir, written, name, n_shuffles
):
    result = _checked(name, _session(spark, 30), awkward_dir)
    partition_counts = _shuffle_partition_counts(
        "user_id", result, *(df for _, df in written)
    )
    assert (
        sum(n > spark.sparkContext.defaultParallelism for n in partition_counts)
        == n_shuffles
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_day_close_run", "hit_deliveries"),
        ("user_datelist_backfill", "user_devices_cumulated"),
        ("warehouse_sql_report", "user_devices_cumulated"),
        ("closed_days_late_repair", "closed_user_devices_cumulated"),
        ("players_cumulative_backfill", "players"),
        ("growth_accounting_backfill", "users_growth_accounting"),
        ("actors_cumulative_backfill", "actors"),
    ],
)
def test_large_partition_is_written_in_parallel(
    spark, awkward_dir, warehouse, name, table
):
    _checked(name, _session(spark, 20), awkward_dir, warehouse=warehouse)
    assert _max_files_per_partition(warehouse, table) > 1
    assert _max_rows_per_file(warehouse, table) <= 2 * 20


def test_purge_rewrites_large_partition_in_parallel(spark, tmp_path, warehouse):
    source_dir = write_tables(
        tmp_path, web_events=[hit(user, "2023-01-30") for user in range(200)]
    )
    purge = JOBS["web_user_purge"]
    report = purge(_session(spark, 40), source_dir, user_ids=(7,), warehouse=warehouse)
    assert collect_sorted(report, "growth_removed", "growth_kept") == [(1, 199)] * 2
    assert _max_rows_per_file(warehouse, "users_growth_accounting") <= 2 * 40


def test_repair_rewrites_large_partition_in_parallel(spark, tmp_path, warehouse):
    on_time = [hit(user, "2023-01-30") for user in range(200)]
    late = [hit(user, "2023-01-29", late=2) for user in (7, 300)]
    source_dir = write_tables(tmp_path, web_events=on_time + late)
    _checked("growth_late_repair", _session(spark, 40), source_dir, warehouse=warehouse)
    assert (
        spark.read.parquet(f"{warehouse}/users_growth_accounting").count()
        == 2 + 2 * 201
    )
    assert _max_rows_per_file(warehouse, "users_growth_accounting") <= 2 * 40


def test_initial_scd_load_scales_with_snapshot_size(spark, awkward_dir, written):
    _checked("players_season_run", _session(spark, 20), awkward_dir)
    initial_df = next(df for table, df in written if table == "players_scd")
    assert min(_shuffle_partition_counts("player_name", initial_df)) > 1


def test_pair_edges_are_aggregated_and_merged_in_parallel(spark, awkward_dir, written):
    _checked("graph_pairs_season_merge", _session(spark, 60), awkward_dir)
    for name in ("edges", "pair_edge_merges"):
        initial_df = next(df for table, df in written if table == name)
        assert min(_shuffle_partition_counts("subject_identifier", initial_df)) > 1


def test_skewed_day_avoids_sorting_hits_in_scan_stage(spark, awkward_dir):
    session = _session(spark, 200)
    session.conf.set("spark.snapweave.rowsPerPart", 50)
    input_files = _checked("signup_funnel_report", session, awkward_dir).inputFiles()
    (folder,) = {Path(file).parent.name for file in input_files}
    assert folder.startswith("snapweave-")


@pytest.mark.parametrize(
    ("name", "table", "key"),
    [
        ("user_datelist_backfill", "user_devices_cumulated", "user_id"),
        ("players_cumulative_backfill", "players", "player_name"),
        ("growth_accounting_backfill", "users_growth_accounting", "user_id"),
        ("actors_cumulative_backfill", "actors", "actorid"),
    ],
)
def test_facts_are_replicated_in_bounded_tasks(
    spark, awkward_dir, warehouse, written, name, table, key
):
    _checked(name, _session(spark, 40), awkward_dir, warehouse=warehouse)
    (num_partitions,) = _shuffle_partition_counts(key, dict(written)[table])
    assert num_partitions > _max_files_per_partition(warehouse, table)


def test_weekly_report_joins_in_parallel(spark, awkward_dir, written):
    session = _session(spark, 60)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    _checked("warehouse_sql_report", session, awkward_dir)
    browser_partitions, state_partitions = _join_partition_counts(written[-1][1])
    assert browser_partitions == state_partitions > 1


def test_revisions_are_computed_written_and_read_in_parallel(
    spark, tmp_path, warehouse, written
):
    on_time = [hit(user, "2023-01-27", device=None) for user in range(200)] + [
        hit(1, "2023-01-30")
    ]
    late = [hit(user, "2023-01-28", device=None, late=3) for user in range(200)]
    source_dir = write_tables(tmp_path, web_events=on_time + late)
    session = _session(spark, 60)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    report = _checked(
        "closed_days_late_repair", session, source_dir, warehouse=warehouse
    )
    assert min(_join_partition_counts(report)) > spark.sparkContext.defaultParallelism
    for base_table in (
        "closed_user_devices_cumulated",
        "closed_users_growth_accounting",
    ):
        table = f"{base_table}_revisions"
        assert (
            min(_join_partition_counts(dict(written)[table]))
            > spark.sparkContext.defaultParallelism
        )
        assert _max_rows_per_file(warehouse, table) <= 2 * 60


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("players_cumulative_backfill", "player_name"),
        ("actors_cumulative_backfill", "actorid"),
    ],
)
def test_raw_facts_are_aggregated_in_one_sized_shuffle(
    spark, awkward_dir, written, name, key
):
    _checked(name, _session(spark, 100), awkward_dir)
    (num_partitions,) = _shuffle_partition_counts(key, written[0][1])
    assert num_partitions > 1


@pytest.mark.parametrize("name", ["approx_time_to_signup", "page_signup_probability"])
def test_highly_compressed_input_gets_enough_partitions(spark, tmp_path, written, name):
    pages = {"2023-01-30 08:00": "/", "2023-01-30 08:05": "/signup"}
    visits = [hit(user, time, url) for user in range(50) for time, url in pages.items()]
    source_dir = write_tables(tmp_path, web_events=visits * 200)
    session = _session(spark, 1000)
    session.conf.set("spark.snapweave.rowsPerPart", 2000)
    result = _checked(name, session, source_dir)
    assert (
        max(_shuffle_partition_counts("user_id", result, *(df for _, df in written)))
        >= 16
    )


def _task_row_counts(df: DataFrame) -> list[int]:
    """Return the output row count of each non-empty task in the final stage."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize(
    "name", ["growth_accounting_backfill", "user_datelist_backfill"]
)
def test_hits_are_aggregated_to_active_days_in_bounded_tasks(
    spark, tmp_path, written, name
):
    hits = [hit(user, "2023-01-30", device=None) for user in range(600)]
    source_dir = write_tables(tmp_path, web_events=hits + hits[:1] * 600)
    session = _session(spark, 40)
    assert _checked(name, session, source_dir).sparkSession is session
    active_days = next(df for _, df in written if "activity_date" in df.columns)
    row_counts = _task_row_counts(active_days)
    assert sum(row_counts) == 600
    assert max(row_counts) <= 3 * 40
    assert "HashAggregate" in plan_of(active_days).split("Exchange")[1]


def test_sized_shuffle_inherits_conf_without_modifying_original_session(spark):
    session = _session(spark, 10)
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = session.conf.getAll
    df = session.range(100).cache()
    sized_df = with_sized_shuffle(df, 100)
    assert sized_df.schema == df.schema
    assert (
        len(_task_row_counts(sized_df.groupBy(sized_df.id.cast("string")).count()))
        == 10
    )
    assert sized_df.sparkSession.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sized_df.sparkSession.conf.get("spark.snapweave.rowsPerTask") == "10"
    assert session.conf.getAll == original_conf
    assert not session.catalog.listTables("global_temp")
    assert df.storageLevel.useMemory
    df.unpersist()


def test_signup_probability_handles_many_pages_in_bounded_tasks(
    spark, tmp_path, written
):
    landings = [hit(user, "2023-01-30 08:00", f"/item/{user}") for user in range(600)]
    signups = [hit(user, "2023-01-30 08:05", "/signup") for user in range(0, 600, 2)]
    source_dir = write_tables(tmp_path, web_events=landings + signups)
    session = _session(spark, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = _checked("page_signup_probability", session, source_dir)
    assert result.sparkSession is session
    transitions = next(df for _, df in written if "next_step" in df.columns)
    assert max(_task_row_counts(transitions)) <= 2 * 100
    assert (
        min(_shuffle_partition_counts("step", result, *(df for _, df in written)))
        >= 600 / 100
    )


def test_aggregate_later_events_uses_one_sort_and_no_aggregate_operator(
    spark, tmp_path
):
    visit = [("08:00", "/"), ("08:00", None), ("08:00", "/pricing"), ("08:05", "/")]
    hits = [hit(1, f"2023-01-30 {time}", url) for time, url in visit * 3]
    events = read_hits(spark, write_tables(tmp_path, web_events=hits))
    for tie_breakers, expected in {
        (): [None, 1, 1, 1],
        ("url",): [None, 1, 2, 3],
    }.items():
        counts_df = aggregate_later_events(
            events, HIT, tie_breakers, later=(F.sum, F.lit(1))
        )
        plan = counts_df._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"Sort |Aggregate", plan) == ["Sort "]
        assert Counter(row.later for row in counts_df.collect()) == Counter(expected)
