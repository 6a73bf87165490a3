"""Shared readers and transformations for the page hits and devices used by the web jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.times import day_of, timestamp_ntz_lit
from snapweave.operators.activity import ACTIVITY_DATE, daily_activity
from snapweave.operators.skew import lookup_join
from snapweave.operators.timeline import EventModel
from snapweave.sources.raw import read_source
from snapweave.sources.warehouse import TableSpec, Warehouse

ONE_DAY = timedelta(days=1)

# Default run date and the start time of that day's delivery.
LATEST_DAY = date(2023, 1, 31)
LATEST_DELIVERY = datetime(2023, 1, 31)

HOME = "/"
SIGNUP = "/signup"

HIT = EventModel(user="user_id", step="url", time="event_time", day="event_date")
DEVICE_COLUMNS = ("os_type", "device_type", "browser_type")

PURGED_USERS = TableSpec(
    "purged_users", "id_digest binary, request string", ("request",)
)


def read_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all page hits, including duplicates."""
    return read_source(spark, source_dir, "web_events")


def read_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read one row per device. Duplicates in the source are exact copies."""
    return read_source(spark, source_dir, "devices").distinct()


def received_before(cutoff: datetime) -> Column:
    return F.col("received_at") < timestamp_ntz_lit(cutoff)


def is_late() -> Column:
    """Return a predicate for late-arriving hits, received after their event date."""
    return day_of("received_at") > day_of(HIT.time)


def dated(hits: DataFrame) -> DataFrame:
    """Drop hits with a null user ID or event time, and add ``activity_date``."""
    valid_hits = hits.where(F.col(HIT.user).isNotNull() & F.col(HIT.time).isNotNull())
    return valid_hits.withColumn(ACTIVITY_DATE, day_of(HIT.time))


def with_browser(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``browser_type`` with normalized bot names, or null for unknown devices."""
    browser = F.replace("browser_type", F.lit(") Bot"), F.lit("Bot")).alias(
        "browser_type"
    )
    return lookup_join(
        hits, devices.select("device_id", browser), ["device_id"], "left"
    )


def user_activity(hits: DataFrame) -> DataFrame:
    """Aggregate hits to one row per user and active day."""
    return daily_activity(hits, HIT.user, HIT.time)


def browser_activity(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate hits to one row per user, browser and active day."""
    projected = hits.select(HIT.user, HIT.time, "device_id")
    return daily_activity(
        with_browser(projected, devices), HIT.user, HIT.time, by=["browser_type"]
    )


def with_string_user_id(activity: DataFrame) -> DataFrame:
    """Cast the user ID to string to match the cumulative table schemas."""
    return activity.withColumn(HIT.user, F.col(HIT.user).cast("string"))


def id_digest() -> Column:
    """Return the SHA-256 digest of the string user ID, which is retained for purged users."""
    return F.unhex(F.sha2(F.col(HIT.user).cast("string"), 256)).alias("id_digest")


def exclude_purged_users(activity: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply ``with_string_user_id`` and filter out users purged from the warehouse.

    ``activity`` is already aggregated by day, so the join is not skewed by high-volume users.
    """
    purged_users = warehouse.table(PURGED_USERS)
    df = with_string_user_id(activity)
    if purged_users.is_empty():
        return df
    return df.join(purged_users.read(), id_digest() == F.col("id_digest"), "left_anti")
