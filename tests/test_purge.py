"""A purge deletes users from every cumulative user history table."""

from __future__ import annotations

from datetime import date
from functools import partial

from snapweave.parallel import run_concurrently
from snapweave.plans.web.long_history import (
    activity_long_history_load,
    history_table_spec,
)
from snapweave.plans.web.monthly import USER_MONTHLY_METRICS, user_monthly_metrics_load
from snapweave.plans.web.purge import web_user_purge
from snapweave.sources.warehouse import Warehouse
from snapweave.streaming.day_close import CLOSED_DATE_LISTS, CLOSED_LIFECYCLE
from snapweave.streaming.day_repair import (
    DATE_LIST_REVISIONS,
    LIFECYCLE_REVISIONS,
    closed_days_late_repair,
)
from tests.compare import collect_sorted
from tests.tables import hit, write_tables


def test_purge_deletes_users_from_bitmaps_metrics_and_closed_days(
    spark, tmp_path, warehouse
):
    events = [hit(user, f"2023-01-{day}") for user in (1, 2) for day in (29, 31)]
    events += [hit(user, "2023-01-27", late=4) for user in (1, 2)]
    source_dir = write_tables(tmp_path, web_events=events)
    last_day = date(2023, 1, 31)
    specs = (
        history_table_spec(90),
        USER_MONTHLY_METRICS,
        CLOSED_DATE_LISTS,
        CLOSED_LIFECYCLE,
    )
    specs += DATE_LIST_REVISIONS, LIFECYCLE_REVISIONS

    def bind_job(job, **options):
        return partial(job, spark, source_dir, warehouse=warehouse, **options)

    def read_tables() -> list[list[tuple]]:
        return [
            collect_sorted(Warehouse(spark, warehouse).table(spec).read())
            for spec in specs
        ]

    run_concurrently(
        spark,
        bind_job(activity_long_history_load, first_day=last_day, as_of=last_day),
        bind_job(user_monthly_metrics_load, first_day=last_day),
        bind_job(closed_days_late_repair),
    )
    before = read_tables()
    assert all({row[0] for row in rows} == {"1", "2"} for rows in before)
    bind_job(web_user_purge, user_ids=(1,))()
    assert read_tables() == [[row for row in rows if row[0] == "2"] for rows in before]
    assert collect_sorted(
        bind_job(activity_long_history_load)(), "user_id", "active_days"
    ) == [(2, 3)]
