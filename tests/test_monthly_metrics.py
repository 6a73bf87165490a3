"""Daily counts stored as monthly arrays."""

from __future__ import annotations

from datetime import date

import pytest

from snapweave.plans.web.monthly import MonthlyMetrics
from snapweave.sources.raw import SCHEMAS
from snapweave.sources.warehouse import MissingPartition, Warehouse
from tests.compare import collect_sorted
from tests.tables import get_file_mtimes, make_df, hit


def test_load_overwrites_its_date_range_and_preserves_other_months(spark, warehouse):
    def make_metrics(*events: tuple) -> MonthlyMetrics:
        events_df = make_df(spark, SCHEMAS["web_events"], events)
        return MonthlyMetrics(Warehouse(spark, warehouse), events_df)

    leap_day = date(2024, 2, 29)
    march_first = date(2024, 3, 1)
    make_metrics(hit(1, "2024-01-31"), hit(1, "2024-02-01")).start(date(2024, 2, 28))
    table = make_metrics().table
    january_mtimes = get_file_mtimes(table.partition_folder(date(2024, 1, 1)).path)
    with pytest.raises(MissingPartition, match="2024-02-29"):
        make_metrics().load(march_first, march_first)

    make_metrics(hit(1, "2024-02-29", "/signup"), hit(2, "2024-02-29")).load(
        leap_day, leap_day
    )
    make_metrics(hit(1, "2024-02-29"), hit(1, "2024-02-29"), hit(1, "2024-03-01")).load(
        leap_day, march_first
    )
    assert collect_sorted(table.read(), "user_id", "metric_name", "daily_counts") == [
        ("1", "hits", [0] * 30 + [1]),
        ("1", "hits", [1] + [0] * 30),
        ("1", "hits", [1] + [0] * 27 + [2]),
    ]
    assert (
        get_file_mtimes(table.partition_folder(date(2024, 1, 1)).path) == january_mtimes
    )
