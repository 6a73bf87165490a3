"""Dashboard of hit counts by operating system, device type and browser."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.times import timestamp_ntz_lit
from snapweave.operators.combine import union_all
from snapweave.operators.dashboard import (
    LEVEL,
    Grain,
    cube,
    dashboard_grouping_sets,
    enrich_events,
    level_name,
    rollup,
    together_and_alone,
)
from snapweave.plans.web.inputs import (
    DEVICE_COLUMNS,
    LATEST_DELIVERY,
    read_devices,
    read_hits,
    received_before,
)
from snapweave.scratch import materialize
from snapweave.sources.warehouse import ConstraintViolation, Table, TableSpec, Warehouse

GRAINS = together_and_alone(DEVICE_COLUMNS)
LEVELS = tuple(map(level_name, GRAINS))
CELL = (LEVEL, *DEVICE_COLUMNS)
CELL_SCHEMA = ", ".join(f"{name} string" for name in CELL)

# last_received is the arrival time of each cell's latest hit and gives the table's high-water mark.
DEVICE_HITS_DASHBOARD = TableSpec(
    "device_hits_dashboard",
    f"{CELL_SCHEMA}, number_of_hits bigint, last_received timestamp_ntz",
    partition_by=(LEVEL,),
    key=CELL,
    labels={LEVEL: LEVELS},
)

# Incrementing counts in place is not idempotent, so each merge is staged here first.
DEVICE_HITS_BY_DELIVERY = TableSpec(
    "device_hits_by_delivery",
    f"{DEVICE_HITS_DASHBOARD.schema}, previous_hits bigint, span string, delivery int",
    partition_by=("delivery",),
    key=(*CELL, "delivery"),
    labels={LEVEL: LEVELS},
)


def hits_by_device(
    hits: DataFrame, devices: DataFrame, grains: Sequence[Grain] = GRAINS
) -> DataFrame:
    """Compute ``number_of_hits`` and first and last arrival times for known devices at each grain.

    Hits are pre-aggregated, so the join and grouping sets process only one row per device.
    """
    agg_funcs = {"first_received": F.min, "last_received": F.max}
    time_aggs = {name: agg_func("received_at") for name, agg_func in agg_funcs.items()}
    counts = hits.groupBy("device_id").agg(
        F.count("*").alias("count"), *alias_columns(time_aggs)
    )
    return dashboard_grouping_sets(
        enrich_events(counts, devices, "device_id", DEVICE_COLUMNS),
        grains,
        number_of_hits=F.sum("count"),
        **{name: agg_func(name) for name, agg_func in agg_funcs.items()},
    )


def _dashboard_from_sources(
    spark: SparkSession, source_dir: str, grains: Sequence[Grain]
) -> DataFrame:
    return hits_by_device(
        read_hits(spark, source_dir), read_devices(spark, source_dir), grains
    )


def _select_hit_counts(df: DataFrame) -> DataFrame:
    return df.select(*CELL, "number_of_hits")


def _serve(catalog: Warehouse, delivery: int) -> None:
    staging = catalog.table(DEVICE_HITS_BY_DELIVERY)
    catalog.table(DEVICE_HITS_DASHBOARD).publish(
        staging.read(delivery), *LEVELS, known_unique=True
    )
    staging.mark(f"served_{delivery}")


def _recover_dashboard(catalog: Warehouse) -> Table:
    """Complete any interrupted merge and return the dashboard table."""
    staging = catalog.table(DEVICE_HITS_BY_DELIVERY)
    for delivery in staging.partitions():
        if not staging.is_marked(f"served_{delivery}"):
            _serve(catalog, int(delivery))
    return catalog.table(DEVICE_HITS_DASHBOARD)


def web_events_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich hits from known devices with operating system, device type and browser."""
    hits = read_hits(spark, source_dir).drop("received_at")
    return enrich_events(
        hits, read_devices(spark, source_dir), "device_id", DEVICE_COLUMNS
    )


def device_dashboard_build(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write hit counts by all three device columns and by each alone; return them highest first."""
    dashboard = _recover_dashboard(Warehouse(spark, warehouse))
    dashboard.publish(_dashboard_from_sources(spark, source_dir, GRAINS), *LEVELS)
    return _select_hit_counts(dashboard.read()).orderBy(F.desc("number_of_hits"))


def device_dashboard_slice(
    spark: SparkSession,
    source_dir: str,
    *,
    level: str = LEVELS[0],
    warehouse: str | None = None,
) -> DataFrame:
    """Read one grain of the stored dashboard, building the table first if it is incomplete."""
    dashboard = _recover_dashboard(Warehouse(spark, warehouse))
    if not all(map(dashboard.has, LEVELS)):
        dashboard.publish(_dashboard_from_sources(spark, source_dir, GRAINS), *LEVELS)
    return _select_hit_counts(dashboard.read(level))


def device_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits for all eight combinations of the three device columns."""
    return _select_hit_counts(
        _dashboard_from_sources(spark, source_dir, cube(DEVICE_COLUMNS))
    )


def device_dashboard_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up hit counts by operating system, device type and browser, with subtotals."""
    return _select_hit_counts(
        _dashboard_from_sources(spark, source_dir, rollup(DEVICE_COLUMNS))
    )


def _aggregate_new_hits(
    existing: DataFrame, hits: DataFrame, devices: DataFrame, received_from: datetime
) -> DataFrame:
    """Aggregate the ``hits`` received after the high-water mark of ``existing``.

    The new hits must start at ``received_from``, with no overlap or gap.
    """
    per_level = existing.groupBy(LEVEL).agg(F.max("last_received").alias("end"))
    watermarks = [row["end"] for row in per_level.select("end").distinct().collect()]
    if len(watermarks) > 1:
        raise ConstraintViolation(
            "a build of the dashboard was stopped; run it again first"
        )
    if watermarks and watermarks[0] >= received_from:
        raise ConstraintViolation(
            f"the dashboard already counts hits received up to {watermarks[0]}"
        )
    if watermarks:
        hits = hits.where(F.col("received_at") > timestamp_ntz_lit(watermarks[0]))
    has_gap = F.min("first_received") < timestamp_ntz_lit(received_from)
    new_counts = materialize(hits_by_device(hits, devices), gap=has_gap)
    if new_counts.figures["gap"]:
        raise ConstraintViolation(
            f"hits received before {received_from} are not counted yet"
        )
    return new_counts.rows


def device_dashboard_merge(
    spark: SparkSession,
    source_dir: str,
    *,
    delivery: int = 1,
    received_from: datetime = LATEST_DELIVERY,
    received_until: datetime | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Merge a batch of hits into the stored dashboard without recomputing earlier batches.

    The batch spans ``received_from`` (inclusive) to ``received_until`` (exclusive). It is rejected
    if it overlaps hits already counted or would leave a gap. Replaying the same ``delivery`` number
    is idempotent and returns the same rows.
    """
    hits = read_hits(spark, source_dir)
    devices = read_devices(spark, source_dir)
    catalog = Warehouse(spark, warehouse)
    dashboard = _recover_dashboard(catalog)
    staging = catalog.table(DEVICE_HITS_BY_DELIVERY)
    span = F.lit(f"{received_from} to {received_until or 'the end'}").alias("span")
    if not staging.has(delivery):
        if not all(map(dashboard.has, LEVELS)):
            earlier_hits = hits.where(received_before(received_from))
            dashboard.publish(hits_by_device(earlier_hits, devices), *LEVELS)
        if received_until is not None:
            hits = hits.where(received_before(received_until))
        existing = dashboard.read().withColumn("previous_hits", F.col("number_of_hits"))
        merged = (
            union_all(
                [existing, _aggregate_new_hits(existing, hits, devices, received_from)]
            )
            .groupBy(*CELL)
            .agg(
                F.sum("number_of_hits").alias("number_of_hits"),
                F.zeroifnull(F.sum("previous_hits")).alias("previous_hits"),
                F.max("last_received").alias("last_received"),
            )
        )
        staging.publish(
            merged.select("*", span, F.lit(delivery).alias("delivery")), delivery
        )
        _serve(catalog, delivery)
    elif conflicting_row := staging.read(delivery).where(F.col("span") != span).first():
        raise ConstraintViolation(
            f"delivery {delivery} was that from {conflicting_row['span']}"
        )
    added_hits = (F.col("number_of_hits") - F.col("previous_hits")).alias("added_hits")
    return staging.read(delivery).select(
        *CELL, "previous_hits", added_hits, "number_of_hits"
    )


JOBS = (
    web_events_enrich,
    device_dashboard_build,
    device_dashboard_slice,
    device_dashboard_cube,
    device_dashboard_rollup,
    device_dashboard_merge,
)
