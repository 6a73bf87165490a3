"""Running aggregates of page hits, held in the state store and upserted as they change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.text import join_with_commas
from snapweave.functions.times import day_of
from snapweave.operators.activity import ACTIVITY_DATE, DATES_ACTIVE, datelist_bitmap
from snapweave.operators.dashboard import dashboard_grouping_sets, enrich_events
from snapweave.operators.growth import with_lifecycle
from snapweave.plans.web.activity import BROWSER_DATES, MONTH_LAYOUT
from snapweave.plans.web.devices import CELL, CELL_SCHEMA, GRAINS
from snapweave.plans.web.inputs import (
    DEVICE_COLUMNS,
    HIT,
    LATEST_DAY,
    dated,
    read_devices,
    with_browser,
)
from snapweave.sources.warehouse import TableSpec
from snapweave.streaming.hits import stream_hits
from snapweave.streaming.runner import BATCHES, StreamRunner
from snapweave.streaming.sinks import UpsertTable

CURRENT_DATE_LISTS = TableSpec(
    "current_date_lists",
    """
    user_id bigint, browser_type string, dates_seen array<date>,
    active_dt date, dates_active array<date>, bitmap bigint, version int
    """,
    partition_by=("version",),
)

CURRENT_LIFECYCLE = TableSpec(
    "current_lifecycle",
    """
    user_id bigint, dates_seen array<date>, date date, first_active_date date,
    last_active_date date, active_days bigint, daily_active_state string,
    weekly_active_state string, version int
    """,
    partition_by=("version",),
)

DAILY_DEVICE_HITS = TableSpec(
    "daily_device_hits",
    f"event_date date, {CELL_SCHEMA}, number_of_hits bigint, version int",
    partition_by=("version",),
)


def _collect_active_dates(
    hits: DataFrame, keys: Sequence[str], newest_first: bool
) -> DataFrame:
    """Collect all active dates per key. The state is reusable across different as-of dates."""
    dates = F.sort_array(F.collect_set(ACTIVITY_DATE), asc=not newest_first)
    return dated(hits).groupBy(*keys).agg(dates.alias("dates_seen"))


def _snapshot_as_of(df: DataFrame, date_col: str, day: date) -> DataFrame:
    active_dates = F.filter("dates_seen", lambda active_date: active_date <= day)
    return df.withColumns({date_col: F.lit(day), DATES_ACTIVE: active_dates})


def stream_user_datelist(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain the active dates and 32-bit bitmap for each user and browser, as of ``day``."""
    runner = StreamRunner(spark, "user_datelist", warehouse)
    table = UpsertTable(runner.tables.table(CURRENT_DATE_LISTS), BROWSER_DATES.keys)

    def build_snapshot(df: DataFrame) -> DataFrame:
        return datelist_bitmap(
            _snapshot_as_of(df, BROWSER_DATES.day, day), BROWSER_DATES, MONTH_LAYOUT
        )

    hits = with_browser(
        stream_hits(runner, source_dir, batches), read_devices(spark, source_dir)
    )
    runner.run(
        build_snapshot(
            _collect_active_dates(hits, BROWSER_DATES.keys, newest_first=True)
        ),
        table.upsert,
    )
    table.roll_forward(BROWSER_DATES.day, day, build_snapshot)
    active_df = table.read().where(F.size(DATES_ACTIVE) > 0)
    dates = join_with_commas(DATES_ACTIVE).alias(DATES_ACTIVE)
    return active_df.select(*BROWSER_DATES.keys, dates, "bitmap")


def stream_growth_accounting(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain each user's lifecycle state as of ``day``, including long-inactive users."""
    runner = StreamRunner(spark, "growth_accounting", warehouse)
    table = UpsertTable(runner.tables.table(CURRENT_LIFECYCLE), [HIT.user])

    def build_snapshot(df: DataFrame) -> DataFrame:
        users = with_lifecycle(
            _snapshot_as_of(df.select(HIT.user, "dates_seen"), "date", day)
        )
        return users.withColumn("active_days", F.size(DATES_ACTIVE))

    hits = stream_hits(runner, source_dir, batches)
    runner.run(
        build_snapshot(_collect_active_dates(hits, [HIT.user], newest_first=False)),
        table.upsert,
    )
    table.roll_forward("date", day, build_snapshot)
    return table.read().where(F.col("active_days") > 0).drop("dates_seen")


def stream_device_dashboard(
    spark: SparkSession,
    source_dir: str,
    *,
    batches: int = BATCHES,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain a dashboard of hits per day and device. Late hits count toward their event date."""
    runner = StreamRunner(spark, "device_dashboard", warehouse)
    table = UpsertTable(runner.tables.table(DAILY_DEVICE_HITS), [HIT.day, *CELL])
    hits = stream_hits(runner, source_dir, batches).where(F.col(HIT.time).isNotNull())
    hits = hits.select("device_id", day_of(HIT.time).alias(HIT.day))
    hits = enrich_events(
        hits, read_devices(spark, source_dir), "device_id", DEVICE_COLUMNS
    )
    counts = dashboard_grouping_sets(
        hits, GRAINS, within=[HIT.day], number_of_hits=F.count("*")
    )
    runner.run(counts, table.upsert)
    return table.read()


JOBS = (stream_user_datelist, stream_growth_accounting, stream_device_dashboard)
