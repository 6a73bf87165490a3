"""Web traffic as a property graph of users, devices and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.functions.times import MICROS_PER_SECOND, micros_of_day
from snapweave.operators.activity import ACTIVITY_DATE
from snapweave.operators.graph import (
    Endpoint,
    edges_from_facts,
    graph_edge_profile,
    graph_edge_rates,
    unpack_properties,
    vertices_from_dimension,
    vertices_from_facts,
)
from snapweave.operators.skew import lookup_join
from snapweave.parallel import run_concurrently
from snapweave.plans.web.inputs import HIT, dated, read_devices, read_hits
from snapweave.scratch import MaterializedResult, materialize
from snapweave.sources.warehouse import Warehouse, graph_table_specs

USER = Endpoint("user", "user_id")
DEVICE = Endpoint("device", "device_id")
PAGE = Endpoint("page", "url")

VERTEX_TYPES = (USER.type, DEVICE.type, PAGE.type)
EDGE_TYPES = USES, VISITS = ("uses", "visits")
WEB_VERTICES, WEB_EDGES = graph_table_specs("web_", VERTEX_TYPES, EDGE_TYPES)


def _daily_links(hits: DataFrame) -> MaterializedResult:
    """Aggregate each user's daily hits by device and by page, with one ``edge_type`` per grouping.

    This is the only scan of ``hits``. ``micros`` is the time from a group's first hit to its last.
    """
    user_day_keys = [HIT.user, ACTIVITY_DATE]
    event_micros = micros_of_day(HIT.time)
    grouping_sets = [[*user_day_keys, DEVICE.id], [*user_day_keys, PAGE.id]]
    grouped = dated(hits).groupingSets(
        grouping_sets, *user_day_keys, DEVICE.id, PAGE.id
    )
    agg_exprs = (
        F.when(F.grouping(PAGE.id) == 0, VISITS).otherwise(USES).alias("edge_type"),
        F.count("*").alias("n_events"),
        (F.max(event_micros) - F.min(event_micros)).alias("micros"),
    )
    return materialize(grouped.agg(*agg_exprs), ["edge_type"])


def _vertices(
    uses: DataFrame, visits: DataFrame, devices: DataFrame
) -> list[DataFrame]:
    n_hits = F.sum("n_events")
    device_label = F.concat("os_type", F.lit(" "), "browser_type")
    daily_hits = uses.groupBy(HIT.user, ACTIVITY_DATE).agg(n_hits.alias("n_events"))
    user_aggs = {"n_hits": n_hits, "active_days": F.count("*")}
    return [
        vertices_from_facts(daily_hits, USER, label=F.max(HIT.user), **user_aggs),
        vertices_from_dimension(devices, DEVICE, label=device_label),
        vertices_from_facts(
            visits, PAGE, label=F.col("url").cast("string"), n_hits=n_hits
        ),
    ]


def _edges(daily_links: DataFrame, edge_type: str, target: Endpoint) -> DataFrame:
    """Build user-to-``target`` edges, summing daily first-to-last-hit spans as exact seconds."""
    return edges_from_facts(
        daily_links,
        USER,
        edge_type,
        target,
        n_hits=F.sum("n_events"),
        active_days=F.count("*"),
        seconds=F.sum("micros").cast("decimal(19,0)") / MICROS_PER_SECOND,
    )


def web_graph_profile(
    spark: SparkSession, source_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write the graph of user-device and user-page edges, and return each edge's hit rates.

    Rates are computed only from the stored graph, using the same queries as the player graph.
    """
    hits = read_hits(spark, source_dir)
    devices = read_devices(spark, source_dir)
    catalog = Warehouse(spark, warehouse)
    vertices = catalog.table(WEB_VERTICES)
    edges = catalog.table(WEB_EDGES)
    daily_links = _daily_links(hits)
    uses, visits = (
        daily_links.rows.where(F.col("edge_type") == kind) for kind in EDGE_TYPES
    )
    valid_uses = lookup_join(
        uses, devices.select("device_id"), ["device_id"], "left_semi"
    )
    valid_visits = visits.where(F.col("url").isNotNull())
    edge_dfs = [_edges(valid_uses, USES, DEVICE), _edges(valid_visits, VISITS, PAGE)]
    run_concurrently(
        spark,
        lambda: vertices.publish_parts(
            _vertices(uses, valid_visits, devices), *VERTEX_TYPES
        ),
        lambda: edges.publish_parts(edge_dfs, *EDGE_TYPES),
    )
    daily_links.discard()

    props = "label", "n_hits", "active_days"
    rates = graph_edge_rates(
        vertices.read(DEVICE.type, PAGE.type), edges.read(), *props, "seconds"
    )
    profile = graph_edge_profile(vertices.read(USER.type), rates, *props)
    return unpack_properties(profile, "n_hits bigint, active_days bigint").select(
        "edge_type",
        "subject_identifier",
        "object_identifier",
        "object_label",
        "n_hits",
        "active_days",
        F.col("per_count").alias("hits_per_day"),
        F.col("per_minute").alias("hits_per_min"),
        F.col("subject_average").alias("user_hits_per_day"),
    )


JOBS = (web_graph_profile,)
