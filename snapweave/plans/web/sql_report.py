"""A Spark SQL report over warehouse tables registered in the catalog."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapweave.catalog import discover_tables
from snapweave.operators.sizing import required_task_count
from snapweave.parallel import run_concurrently
from snapweave.plans.web.activity import daily_user_activity, date_list_loader
from snapweave.plans.web.growth import lifecycle_loader
from snapweave.plans.web.inputs import LATEST_DAY, read_hits, user_activity
from snapweave.settings import get_shuffle_partitions
from snapweave.sources.sql_catalog import SqlCatalog
from snapweave.sources.warehouse import Warehouse

CALENDAR_SQL = """
SELECT date, dayofweek(date) - 1 AS weekday FROM explode(sequence(:first, :last)) AS days(date)
"""

REPORT_ROW_COUNT_SQL = """
SELECT count(*) FROM {database}.user_devices_cumulated WHERE dayofweek(active_dt) - 1 = :weekday
"""

# Join each table directly to the filtered calendar to enable dynamic partition pruning.
WEEKLY_BROWSER_STATES_SQL = """
WITH browsers AS (
    SELECT /*+ BROADCAST(calendar), REPARTITION(date, user_id) */
        date, user_id, browser_type, size(dates_active) AS days, array_max(dates_active) AS latest
    FROM {database}.user_devices_cumulated JOIN {database}.calendar ON active_dt = date
    WHERE weekday = :weekday
), states AS (
    SELECT /*+ BROADCAST(calendar), REPARTITION(date, user_id) */ date, user_id, weekly_active_state
    FROM {database}.users_growth_accounting JOIN {database}.calendar USING (date)
    WHERE weekday = :weekday
)
SELECT date, browser_type, weekly_active_state,
    count(*) AS n_users,
    count_if(latest > date - 7) AS n_recent_users,
    sum(days) AS browser_days
FROM browsers JOIN states USING (date, user_id)
GROUP BY date, browser_type, weekly_active_state
"""


def _build_report_sql(spark: SparkSession, row_count: int) -> str:
    """Return ``WEEKLY_BROWSER_STATES_SQL`` with its join sized for ``row_count`` date-list rows."""
    if (task_count := required_task_count(spark, row_count)) == 1:
        return WEEKLY_BROWSER_STATES_SQL
    num_partitions = max(task_count, get_shuffle_partitions(spark))
    return WEEKLY_BROWSER_STATES_SQL.replace(
        "REPARTITION(", f"REPARTITION({num_partitions}, "
    )


def warehouse_sql_report(
    spark: SparkSession,
    source_dir: str,
    *,
    last_day: date = LATEST_DAY,
    weekday: int = 0,
    database: str | None = None,
    more_tables: tuple[str, ...] = (),
    warehouse: str | None = None,
) -> DataFrame:
    """Register warehouse tables in the catalog and report end-of-week lifecycle states by browser.

    The date-list and lifecycle tables are backfilled first, then registered in ``database`` along
    with ``more_tables``. The report is saved there as ``weekly_browser_states``. Weeks end on
    ``weekday`` (Sunday is 0). A user is counted under every browser they have used to date, and
    as a recent user under those they used that week.
    """
    specs_by_name = discover_tables()
    store = Warehouse(spark, warehouse)
    if unknown_tables := set(more_tables) - specs_by_name.keys():
        raise ValueError(f"there is no table {', '.join(sorted(unknown_tables))}")
    loaders = [
        date_list_loader(store, daily_user_activity(spark, source_dir)),
        lifecycle_loader(store, user_activity(read_hits(spark, source_dir))),
    ]
    run_concurrently(spark, *(partial(loader.complete, last_day) for loader in loaders))

    catalog = SqlCatalog(store, database)
    catalog.register(
        *(loader.table.spec for loader in loaders), *map(specs_by_name.get, more_tables)
    )
    first_day = min(last_day, *(loader.table.origin() for loader in loaders))
    catalog.store("calendar", catalog.sql(CALENDAR_SQL, first=first_day, last=last_day))
    row_count = catalog.sql(REPORT_ROW_COUNT_SQL, weekday=weekday).first()[0]
    report_df = catalog.sql(_build_report_sql(spark, row_count), weekday=weekday)
    return catalog.store("weekly_browser_states", report_df)


JOBS = (warehouse_sql_report,)
