"""Physical plan structure and result ordering."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from snapweave.catalog import discover_jobs
from snapweave.operators.activity import datelist_step
from snapweave.operators.combine import union_all
from snapweave.operators.constraints import enforce_constraints
from snapweave.plans.games.graph_model import EDGE_TYPES, EDGES, derive
from snapweave.plans.web.activity import (
    BROWSER_DATES,
    USER_DEVICES_CUMULATED,
    daily_user_activity,
    flagged_bitmaps,
)
from snapweave.plans.web.inputs import with_string_user_id
from snapweave.settings import ROWS_PER_PART
from tests.compare import assert_matches_sql, expected_sql, plan_of, count_shuffles
from tests.tables import get_file_mtimes, make_df

JOBS = discover_jobs()


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the DataFrames written to Parquet during a test, keyed by output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        dfs_by_path[path] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return dfs_by_path


@pytest.fixture
def date_lists(spark):
    day = date(2023, 1, 30)
    return make_df(spark, USER_DEVICES_CUMULATED.schema, [("1", None, day, [day])])


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "device_dashboard_cube",
            {"device_id", "os_type", "device_type", "browser_type"},
        ),
        ("cohort_retention_report", {"user_id", "event_time"}),
        ("signup_funnel_report", {"user_id", "url", "event_time"}),
        ("players_scd_census", {"player_name", "season", "pts"}),
        ("actors_scd_backfill", {"actorid", "filmid", "release_year", "rating"}),
        ("graph_integrity_check", {"game_id", "team_id", "player_id"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(JOBS[name](spark, sample_dir)))
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("player_first_latest_season", "StringContains(player_name,or)"),
        ("star_scoring_growth", "LessThanOrEqual(season,2001)"),
        ("actors_scd_backfill", "LessThanOrEqual(release_year,2006)"),
        ("growth_daily_summary", "LessThan(event_time,2023-02-01"),
        ("funnel_ordered_steps", "In(url"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, written, name, pushed):
    result = JOBS[name](spark, sample_dir)
    assert any(pushed in plan_of(df) for df in [result, *written.values()])


@pytest.mark.parametrize(
    "name",
    [
        "signup_funnel_report",
        "signup_funnel_narrowed",
        "event_sequence_pairs",
        "funnel_ordered_steps",
        "web_sessions",
    ],
)
@pytest.mark.parametrize("rows_per_part", [50, 500_000])
def test_web_events_are_scanned_at_most_twice(
    spark, awkward_dir, written, name, rows_per_part
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_PART.name, rows_per_part)
    result = JOBS[name](session, awkward_dir)
    plans = "".join(map(plan_of, [result, *written.values()]))
    assert 1 <= plans.count("web_events.parquet") <= 2


@pytest.mark.parametrize(
    "name",
    [
        "players_cumulative_backfill",
        "actors_cumulative_backfill",
        "user_datelist_backfill",
        "growth_accounting_backfill",
    ],
)
def test_backfill_does_not_shuffle_after_explode(
    spark, awkward_dir, warehouse, written, name
):
    JOBS[name](spark, awkward_dir, warehouse=warehouse)
    ((path, snapshots),) = [
        entry for entry in written.items() if entry[0].startswith(warehouse)
    ]
    post_explode_plan, _ = plan_of(snapshots).split("Generate", 1)
    assert "Exchange" not in post_explode_plan
    files_per_partition = Counter(name.split("/")[0] for name in get_file_mtimes(path))
    assert max(files_per_partition.values()) == 1


def test_graph_key_validation_adds_no_shuffle(spark, awkward_dir, warehouse, written):
    JOBS["graph_build"](spark, awkward_dir, warehouse=warehouse)
    unvalidated_df = union_all(derive(spark, awkward_dir, EDGES, EDGE_TYPES))
    assert count_shuffles(written[f"{warehouse}/edges"]) == count_shuffles(
        unvalidated_df
    )


def test_scoring_rates_avoid_collect_aggregations(spark, sample_dir):
    assert "collect_" not in plan_of(
        JOBS["graph_team_scoring_rates"](spark, sample_dir)
    )


def test_career_queries_on_stored_snapshot_shuffle_only_to_sort(
    spark, awkward_dir, empty_dir, warehouse
):
    JOBS["players_cumulative_backfill"](spark, awkward_dir, warehouse=warehouse)
    expected_shuffles = {
        "star_scoring_growth": 1,
        "player_first_latest_season": 0,
        "player_history_unnest": 0,
    }
    for name, expected in expected_shuffles.items():
        result = JOBS[name](spark, empty_dir, warehouse=warehouse)
        assert count_shuffles(result) == expected
        assert_matches_sql(result, expected_sql(JOBS[name]), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "signup_funnel_narrowed",
        "event_sequence_pairs",
        "actor_costar_edges",
        "graph_pair_profile",
        "credits_point_in_time_class",
        "rolling_active_users",
        "player_team_stints",
    ],
)
def test_no_cross_joins_python_udfs_or_single_partitions(
    strained_spark, sample_dir, name
):
    plan = plan_of(JOBS[name](strained_spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|SinglePartition", plan)


def test_small_dimension_uses_broadcast_join(spark, sample_dir):
    enriched = JOBS["web_events_enrich"](spark, sample_dir)
    assert "BroadcastHashJoin" in plan_of(enriched)
    assert count_shuffles(enriched) == 1


def test_bitmaps_need_no_shuffle(date_lists):
    assert count_shuffles(flagged_bitmaps(date_lists)) == 0


def test_datelist_step_reads_one_day_and_validates_key_without_extra_shuffle(
    spark, sample_dir, date_lists
):
    activity = with_string_user_id(daily_user_activity(spark, sample_dir))
    snapshot = datelist_step(date_lists, activity, BROWSER_DATES, date(2023, 1, 31))
    assert "GreaterThanOrEqual(event_time,2023-01-31" in plan_of(snapshot)
    assert count_shuffles(
        enforce_constraints(snapshot, unique=BROWSER_DATES.keys)
    ) == count_shuffles(snapshot)


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("star_scoring_growth", ["growth_ratio"], True),
        ("graph_player_max_points", ["max_points"], True),
        ("device_dashboard_build", ["number_of_hits"], True),
        ("actors_scd_backfill", ["actorid", "streak_identifier"], False),
        ("cohort_retention_report", ["date", "cohort_dow"], False),
    ],
)
def test_nulls_sort_as_largest_value(spark, awkward_dir, name, columns, descending):
    rows = JOBS[name](spark, awkward_dir).collect()
    keys = [[(row[column] is None, row[column]) for column in columns] for row in rows]
    assert len(keys) > 1
    assert keys == sorted(keys, reverse=descending)


def test_web_graph_scans_events_once(spark, awkward_dir, written):
    JOBS["web_graph_profile"](spark, awkward_dir)
    event_dfs = [
        df for df in written.values() if "web_events" in " ".join(df.inputFiles())
    ]
    assert [plan_of(df).count("ReadSchema") for df in event_dfs] == [1]
