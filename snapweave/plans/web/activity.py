"""Activity per user and browser: daily counts, cumulative date lists and bitmaps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapweave.functions.bitmaps import MAX_WIDTH, BitmapLayout, longest_streak
from snapweave.functions.numbers import sum_where
from snapweave.functions.text import join_with_commas
from snapweave.functions.times import timestamp_ntz_lit
from snapweave.operators.activity import (
    ACTIVITY_DATE,
    DATES_ACTIVE,
    DateListModel,
    activity_bitmaps,
    activity_flags,
    activity_mask_all,
    daily_activity,
    datelist_bitmap,
    datelist_snapshot,
)
from snapweave.operators.periods import collect_distinct_days
from snapweave.plans.cumulative_tables import DATE_LIST_OPERATORS, Loader
from snapweave.plans.web.inputs import (
    HIT,
    LATEST_DAY,
    LATEST_DELIVERY,
    browser_activity,
    dated,
    read_devices,
    read_hits,
    received_before,
    exclude_purged_users,
    with_browser,
)
from snapweave.sources.snapshots import SnapshotTable
from snapweave.sources.warehouse import TableSpec, Warehouse

BROWSER_DATES = DateListModel(
    ("user_id", "browser_type"), day="active_dt", newest_first=True
)

# Encodes the last 30 days in the high-order bits of a 32-bit word.
MONTH_LAYOUT = BitmapLayout(width=32, lookback=30)

# added_events is the portion of n_events that arrived in the batch starting at received_from.
USER_DAILY_HITS = TableSpec(
    "user_daily_hits",
    """
    user_id bigint, activity_date date, n_events bigint, added_events bigint,
    received_from timestamp_ntz
    """,
    partition_by=("activity_date",),
    key=("user_id", "activity_date"),
)

USER_DEVICES_CUMULATED = TableSpec(
    "user_devices_cumulated",
    "user_id string, browser_type string, active_dt date, dates_active array<date>",
    partition_by=("active_dt",),
    key=("user_id", "browser_type", "active_dt"),
    nullable_key=("browser_type",),
)

HOSTS_CUMULATED = TableSpec(
    "hosts_cumulated",
    """
    user_id string, browser_type string, host_activity_datelist bigint, dim_is_active_l30 boolean,
    dim_is_weekly_active boolean, dim_is_yesterday_active boolean, active_dt date
    """,
    partition_by=("active_dt",),
    key=("user_id", "browser_type", "active_dt"),
    nullable_key=("browser_type",),
)

# Lookback window of each activity flag, in days before the as-of date.
_FLAGS = {
    "dim_is_active_l30": 30,
    "dim_is_weekly_active": 7,
    "dim_is_yesterday_active": 1,
}


def date_list_loader(warehouse: Warehouse, activity: DataFrame) -> Loader:
    """Build the ``user_devices_cumulated`` loader from one row per user, browser and active day."""
    table = SnapshotTable(warehouse, USER_DEVICES_CUMULATED)
    return Loader(
        table,
        exclude_purged_users(activity, warehouse),
        DATE_LIST_OPERATORS,
        BROWSER_DATES,
    )


def flagged_bitmaps(date_lists: DataFrame) -> DataFrame:
    """Convert ``user_devices_cumulated`` rows to ``hosts_cumulated`` bitmaps and activity flags."""
    bitmaps = datelist_bitmap(
        date_lists, BROWSER_DATES, MONTH_LAYOUT, into="host_activity_datelist"
    )
    return activity_flags(bitmaps, MONTH_LAYOUT, "host_activity_datelist", **_FLAGS)


def _bitmaps(
    spark: SparkSession, source_dir: str, day: date, **layouts: BitmapLayout
) -> DataFrame:
    hits = dated(read_hits(spark, source_dir).select(HIT.user, HIT.time, "device_id"))
    enriched_hits = with_browser(hits, read_devices(spark, source_dir))
    return activity_bitmaps(enriched_hits, BROWSER_DATES.keys, day, **layouts)


def daily_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits per user, browser and day."""
    return browser_activity(
        read_hits(spark, source_dir), read_devices(spark, source_dir)
    )


def user_datelist_load(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Incrementally load one day of active date lists and return that day's snapshot."""
    loader = date_list_loader(
        Warehouse(spark, warehouse), daily_user_activity(spark, source_dir)
    )
    return loader.load(day).withColumn(DATES_ACTIVE, join_with_commas(DATES_ACTIVE))


def user_datelist_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date | None = None,
    last_day: date = LATEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill the active date lists for every day in one pass and return the table."""
    loader = date_list_loader(
        Warehouse(spark, warehouse), daily_user_activity(spark, source_dir)
    )
    return loader.backfill(first_day, last_day).withColumn(
        DATES_ACTIVE, join_with_commas(DATES_ACTIVE)
    )


def activity_bitmap_load(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Write one day's 32-bit activity bitmaps with monthly, weekly and yesterday flags.

    Reuses that day's stored date lists if the partition exists.
    """
    catalog = Warehouse(spark, warehouse)
    date_list_table = catalog.table(USER_DEVICES_CUMULATED)
    hosts_table = catalog.table(HOSTS_CUMULATED)
    activity = exclude_purged_users(daily_user_activity(spark, source_dir), catalog)
    snapshot = date_list_table.read_or(
        day, lambda: datelist_snapshot(activity, BROWSER_DATES, day)
    )
    hosts_table.publish(
        flagged_bitmaps(snapshot), day, known_unique=date_list_table.has(day)
    )
    bitmap = F.col("host_activity_datelist")
    return hosts_table.read(day).select(
        *BROWSER_DATES.keys, bitmap, MONTH_LAYOUT.digits(bitmap).alias("bits"), *_FLAGS
    )


def activity_bitmap_custom(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    width: int = MAX_WIDTH,
    orders: tuple[str, ...] = ("recent_high", "recent_low"),
) -> DataFrame:
    """Encode ``width`` days of history per user and browser, in the chosen bit orders."""
    is_recent_high = {"recent_high": True, "recent_low": False}
    if not orders or not set(orders) <= set(is_recent_high):
        raise ValueError(f"orders must be among {list(is_recent_high)}, not {orders}")
    layouts = {
        f"{name}_bitmap": BitmapLayout(width, width, is_recent_high[name])
        for name in orders
    }
    bitmaps = _bitmaps(spark, source_dir, day, **layouts)
    return bitmaps.withColumn("active_days", F.bit_count(f"{orders[0]}_bitmap"))


def activity_full_week(
    spark: SparkSession,
    source_dir: str,
    *,
    day: date = LATEST_DAY,
    first_age: int = 1,
    last_age: int = 7,
) -> DataFrame:
    """Flag users active on every day from ``first_age`` to ``last_age`` days before ``day``."""
    layout = BitmapLayout(width=last_age, lookback=last_age)
    bitmaps = _bitmaps(spark, source_dir, day, bitmap=layout)
    return activity_mask_all(bitmaps, layout, first_age, last_age).select(
        *BROWSER_DATES.keys,
        F.col("days_active").alias("days_active_last_week"),
        F.col("active_every_day").alias("active_all_week"),
    )


def activity_days_histogram(
    spark: SparkSession, source_dir: str, *, day: date = LATEST_DAY
) -> DataFrame:
    """Count users per browser by number of active days in the 30 days before ``day``."""
    total_users = F.sum("n_users").over(Window.partitionBy("browser_type"))
    return (
        _bitmaps(spark, source_dir, day, bitmap=MONTH_LAYOUT)
        .groupBy("browser_type", F.bit_count("bitmap").alias("active_days"))
        .agg(
            F.count("*").alias("n_users"),
            F.avg(longest_streak("bitmap")).alias("streak"),
        )
        .withColumns(
            {
                "share": F.col("n_users") / total_users,
                "avg_longest_streak": F.col("streak"),
            }
        )
        .drop("streak")
    )


def activity_days_replace(
    spark: SparkSession,
    source_dir: str,
    *,
    received_from: datetime = LATEST_DELIVERY,
    warehouse: str | None = None,
) -> DataFrame:
    """Overwrite the ``user_daily_hits`` partitions affected by new hits and summarize all days.

    Each affected partition is fully recomputed rather than incremented, so reruns are idempotent.
    """
    hits = read_hits(spark, source_dir)
    table = Warehouse(spark, warehouse).table(USER_DAILY_HITS)
    is_new = ~received_before(received_from)
    batch_start = timestamp_ntz_lit(received_from)

    def count_daily_hits(df: DataFrame) -> DataFrame:
        audit_cols = {"added_events": F.count_if(is_new), "received_from": batch_start}
        return daily_activity(df, HIT.user, HIT.time, **audit_cols)

    table.load_once(lambda: count_daily_hits(hits.where(~is_new)))
    affected_days = collect_distinct_days(dated(hits.where(is_new)), ACTIVITY_DATE)
    is_affected = F.col(ACTIVITY_DATE).isin(affected_days)
    if affected_days:
        # The range filter is logically redundant, but it is pushed down to the file scan.
        in_range = F.col(ACTIVITY_DATE).between(affected_days[0], affected_days[-1])
        table.publish(
            count_daily_hits(hits).where(in_range & is_affected), *affected_days
        )
    added_events = sum_where(F.col("received_from") == batch_start, "added_events")
    return (
        table.read()
        .groupBy(ACTIVITY_DATE)
        .agg(
            F.count("*").alias("active_users"),
            F.sum("n_events").alias("n_events"),
            (F.sum("n_events") - added_events).alias("previous_events"),
        )
        .withColumn("rewritten", is_affected)
    )


JOBS = (
    daily_user_activity,
    user_datelist_load,
    user_datelist_backfill,
    activity_bitmap_load,
    activity_bitmap_custom,
    activity_full_week,
    activity_days_histogram,
    activity_days_replace,
)
