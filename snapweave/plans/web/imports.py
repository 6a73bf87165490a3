"""Ingest hits delivered as raw text by a secondary collector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.text import parse_id, parse_timestamp
from snapweave.functions.times import day_of
from snapweave.operators.combine import union_all
from snapweave.operators.periods import collect_distinct_days
from snapweave.operators.skew import lookup_join
from snapweave.plans.web.inputs import read_hits
from snapweave.scratch import materialize
from snapweave.sources.raw import SCHEMAS, read_source
from snapweave.sources.warehouse import TableSpec, Warehouse

# Each delivery has its own partition within a date, so a rerun overwrites only its own rows.
WEB_EVENTS = TableSpec(
    "web_events",
    f"{SCHEMAS['web_events']}, event_date date, delivery int",
    partition_by=("event_date", "delivery"),
)

QUARANTINE = TableSpec(
    "web_event_quarantine",
    f"{SCHEMAS['web_event_imports']}, reason string, delivery int",
    partition_by=("delivery",),
    key=("line_id", "delivery"),
)

_HIT_COLUMNS = ["user_id", "device_id", "url", "event_time"]
_FIRST_COPY = 0


def _rejection_reason() -> Column:
    """Return a line's rejection reason, or null if valid. IDs are optional; event time is not."""

    def is_invalid_id(col_name: str) -> Column:
        return (F.trim(col_name) != "") & parse_id(col_name).isNull()

    return (
        F.when(is_invalid_id("user_id"), "bad_user_id")
        .when(is_invalid_id("device_id"), "bad_device_id")
        .when(parse_timestamp("event_time").isNull(), "bad_event_time")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into typed columns, recording any validation error in ``fault``."""
    return lines.select(
        "line_id",
        parse_id("user_id").alias("user_id"),
        parse_id("device_id").alias("device_id"),
        "url",
        parse_timestamp("event_time").alias("event_time"),
        _rejection_reason().alias("fault"),
    ).withColumn("event_date", day_of("event_time"))


def classify_lines(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Add each line's ``outcome``: its validation error, ``known``, ``repeat`` or ``inserted``."""
    valid = parsed.where(F.col("fault").isNull())
    # A single aggregation over both inputs finds each hit's first line and whether it is stored.
    dedupe_lookup = (
        union_all(
            [valid.select(*_HIT_COLUMNS, "line_id"), existing.select(*_HIT_COLUMNS)]
        )
        .groupBy(*_HIT_COLUMNS)
        .agg(
            F.min("line_id").alias("first_line"),
            F.bool_or(F.col("line_id").isNull()).alias("is_stored"),
        )
        .where(F.col("first_line").isNotNull())
    )
    dedupe_status = (
        F.when(F.col("is_stored"), "known")
        .when(F.col("line_id") > F.col("first_line"), "repeat")
        .otherwise("inserted")
    )
    joined = lookup_join(valid, dedupe_lookup, _HIT_COLUMNS, match_nulls=True)
    lines = union_all([joined, parsed.where(F.col("fault").isNotNull())])
    return lines.select(
        *parsed.columns, F.coalesce("fault", dedupe_status).alias("outcome")
    )


def web_events_import(
    spark: SparkSession,
    source_dir: str,
    *,
    delivery: int = 1,
    warehouse: str | None = None,
) -> DataFrame:
    """Insert a delivery's new hits into ``web_events`` and return each line's outcome.

    Malformed lines are written unchanged to ``web_event_quarantine``. Hits are deduplicated against
    existing rows for the same dates, excluding this delivery's own, so reruns are idempotent.
    """
    if delivery <= _FIRST_COPY:
        raise ValueError("deliveries are numbered from 1")
    catalog = Warehouse(spark, warehouse)
    events = catalog.table(WEB_EVENTS)
    quarantine = catalog.table(QUARANTINE)
    metadata_cols = {"event_date": day_of("event_time"), "delivery": F.lit(_FIRST_COPY)}
    events.load_once(lambda: read_hits(spark, source_dir).withColumns(metadata_cols))

    lines = read_source(spark, source_dir, "web_event_imports")
    rejected = lines.withColumn("reason", _rejection_reason()).where(
        F.col("reason").isNotNull()
    )
    quarantine.publish(rejected.withColumn("delivery", F.lit(delivery)), delivery)

    parsed = parse_lines(lines)
    existing = events.read_any(collect_distinct_days(parsed, "event_date")).where(
        F.col("delivery") != delivery
    )
    outcomes = materialize(classify_lines(parsed, existing)).rows
    metadata_cols = {"received_at": F.localtimestamp(), "delivery": F.lit(delivery)}
    events.publish(
        outcomes.where(F.col("outcome") == "inserted").withColumns(metadata_cols)
    )
    return outcomes.select("line_id", *_HIT_COLUMNS, "outcome")


JOBS = (web_events_import,)
