"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

from snapweave.catalog import discover_jobs
from snapweave.cli import build_parser, main
from tests.compare import collect_sorted
from tests.tables import hit, write_tables


def test_option_types_match_job_keyword_arguments():
    parser = build_parser(discover_jobs())
    assert "signup_funnel_report" in parser.format_help()
    command = "retention_by_first_device in --last-day 2023-01-09 --ages 2 3"
    args = parser.parse_args(command.split())
    assert (args.last_day, args.ages) == (date(2023, 1, 9), [2, 3])
    assert parser.parse_args("graph_build in --rebuild".split()).rebuild


def test_job_writes_result_to_output_path(spark, tmp_path):
    events = [hit(1, "2023-01-01 10:00", "/a"), hit(1, "2023-01-01 11:00", "/b")]
    source_dir = write_tables(tmp_path, web_events=events)
    output_path = str(tmp_path / "out")
    main(
        [
            "funnel_ordered_steps",
            source_dir,
            "--steps",
            "/b",
            "/a",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_path), "step", "n_users") == [
        (1, 1),
        (2, 0),
    ]
