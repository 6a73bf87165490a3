"""A property graph stored as a vertex table and an edge table.

Vertices are ``(identifier, type, properties)`` and edges are ``(subject_identifier,
subject_type, object_identifier, object_type, edge_type, properties)``. Identifiers are strings and
unique only within a type. Properties are a JSON object, so each type can have its own schema.

The builders cast identifiers to strings before grouping, so a key check can reuse their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions import ColumnOrName, alias_columns
from snapweave.functions.numbers import (
    ratio_zero_as_one,
    rounded_divide,
    integer_divide,
)
from snapweave.operators.combine import union_all
from snapweave.operators.dedupe import dedupe_by_key
from snapweave.operators.pairs import tiled_pairs
from snapweave.operators.sizing import repartition_by_size, estimated_rows

VERTEX_KEY = ("identifier", "type")
EDGE_KEY = (
    "subject_identifier",
    "subject_type",
    "object_identifier",
    "object_type",
    "edge_type",
)
_IDENTIFIERS = ("subject_identifier", "object_identifier")

# Estimated number of pairs per fact row. Only affects the partition count.
_PAIRS_PER_FACT = 16


class Endpoint(NamedTuple):
    """A vertex type and the column that holds the identifier."""

    type: str
    id: str

    def identifier(self, prefix: str = "") -> Column:
        return F.col(self.id).cast("string").alias(f"{prefix}identifier")


def _pack_properties(properties: dict[str, ColumnOrName]) -> Column:
    as_json = F.to_json(
        F.struct(*alias_columns(properties)), {"ignoreNullFields": "false"}
    )
    return as_json.alias("properties")


def unpack_properties(df: DataFrame, schema: str) -> DataFrame:
    """Replace ``properties`` with the typed columns of ``schema``; missing properties are null."""
    parsed = df.withColumn("properties", F.from_json("properties", schema))
    return parsed.select(
        *(name for name in df.columns if name != "properties"), "properties.*"
    )


def _select_vertices(df: DataFrame, vertex: Endpoint) -> DataFrame:
    return df.select("identifier", F.lit(vertex.type).alias("type"), "properties")


def vertices_from_rows(
    df: DataFrame, vertex: Endpoint, **properties: ColumnOrName
) -> DataFrame:
    """Build one vertex per row."""
    return _select_vertices(
        df.select(vertex.identifier(), _pack_properties(properties)), vertex
    )


def vertices_from_facts(
    facts: DataFrame, vertex: Endpoint, **aggregates: Column
) -> DataFrame:
    """Build one vertex per identifier, aggregating its facts into properties."""
    return _select_vertices(
        facts.groupBy(vertex.identifier()).agg(_pack_properties(aggregates)), vertex
    )


def vertices_from_dimension(
    dimension: DataFrame, vertex: Endpoint, **properties: ColumnOrName
) -> DataFrame:
    """Build one vertex per identifier in a dimension, keeping the duplicate that sorts first."""
    deduped = dedupe_by_key(dimension.select(vertex.identifier(), "*"), ["identifier"])
    return _select_vertices(
        deduped.select("identifier", _pack_properties(properties)), vertex
    )


def _endpoint_columns(subject: Endpoint, object_: Endpoint) -> list[Column]:
    return [subject.identifier("subject_"), object_.identifier("object_")]


def _edges(
    df: DataFrame, subject: Endpoint, edge_type: Column, object_: Endpoint
) -> DataFrame:
    type_columns = {
        "subject_type": F.lit(subject.type),
        "object_type": F.lit(object_.type),
    }
    return df.withColumns({**type_columns, "edge_type": edge_type}).select(
        *EDGE_KEY, "properties"
    )


def edges_from_facts(
    facts: DataFrame,
    subject: Endpoint,
    edge_type: str,
    object_: Endpoint,
    **aggregates: Column,
) -> DataFrame:
    """Build one edge per subject-object pair, aggregating all its facts into properties."""
    aggregated = facts.groupBy(*_endpoint_columns(subject, object_)).agg(
        _pack_properties(aggregates)
    )
    return _edges(aggregated, subject, F.lit(edge_type), object_)


def edges_participation(
    facts: DataFrame,
    subject: Endpoint,
    edge_type: str,
    object_: Endpoint,
    **properties: ColumnOrName,
) -> DataFrame:
    """Build one edge per subject-object pair, with properties from the fact that sorts first."""
    keyed = facts.select(*_endpoint_columns(subject, object_), "*")
    deduped = dedupe_by_key(keyed, ["subject_identifier", "object_identifier"])
    return _edges(
        deduped.select("*", _pack_properties(properties)),
        subject,
        F.lit(edge_type),
        object_,
    )


def edges_membership(
    facts: DataFrame,
    subject: Endpoint,
    edge_type: str,
    object_: Endpoint,
    context: str,
    **aggregates: Column,
) -> DataFrame:
    """Build one edge per subject-object pair, aggregating its minimum fact row per ``context``."""
    deduped = dedupe_by_key(facts, [subject.id, object_.id, context])
    return edges_from_facts(deduped, subject, edge_type, object_, **aggregates)


def edges_cooccurrence(
    facts: DataFrame,
    context: str,
    vertex: Endpoint,
    fields: Sequence[str],
    edge_type: Column,
    where: Column,
    **aggregates: Column,
) -> DataFrame:
    """Build one edge per type between vertices that share a context, from higher id to lower.

    Facts are deduplicated by context and vertex, keeping the ``fields`` of the row that sorts
    first. ``edge_type``, ``where`` and ``aggregates`` are expressions over those fields, as
    returned by ``tiled_pairs``.
    """
    members = dedupe_by_key(facts, [context, vertex.id]).select(
        context, vertex.id, *fields
    )
    subject, object_ = (Endpoint(vertex.type, f"{side}.{vertex.id}") for side in "ab")
    pairs = tiled_pairs(members, [context], vertex.id, sized_by=facts).where(where)
    keyed = pairs.select(
        "*", *_endpoint_columns(subject, object_), edge_type.alias("edge_type")
    )
    aggregated = (
        repartition_by_size(
            keyed, _IDENTIFIERS, _PAIRS_PER_FACT * estimated_rows(facts)
        )
        .groupBy(*_IDENTIFIERS, "edge_type")
        .agg(_pack_properties(aggregates))
    )
    return _edges(aggregated, subject, F.col("edge_type"), object_)


def merge_additive_edges(
    existing: DataFrame, incoming: DataFrame, measures: Sequence[str], n_edges: int = 0
) -> DataFrame:
    """Upsert edges whose properties are integer ``measures`` that are summed across loads.

    ``action`` says whether an edge was ``inserted``, ``updated`` or left ``unchanged``.
    ``n_edges`` is the combined row count of both inputs and only affects the partition count.
    """
    combined = union_all(
        [existing.withColumn("_new", F.lit(0)), incoming.withColumn("_new", F.lit(1))]
    )
    action = (
        F.when(F.min("_new") == 1, "inserted")
        .when(F.max("_new") == 1, "updated")
        .otherwise("unchanged")
    )
    # Edges are unique within each input, so map-side aggregation would only waste memory.
    repartitioned = repartition_by_size(combined, EDGE_KEY, n_edges)
    return (
        unpack_properties(
            repartitioned, ", ".join(f"{name} bigint" for name in measures)
        )
        .groupBy(*EDGE_KEY)
        .agg(
            _pack_properties({name: F.sum(name) for name in measures}),
            action.alias("action"),
        )
    )


def with_vertex(
    edges: DataFrame, endpoint: str, vertices: DataFrame, schema: str
) -> DataFrame:
    """Join each edge to its ``subject`` or ``object`` vertex, adding the properties in ``schema``.

    Edges with no matching vertex are dropped. Both join inputs come directly from a shuffle,
    which lets the AQE skew join optimization split a high-degree vertex's edges across tasks.
    """
    join_keys = {name: f"{endpoint}_{name}" for name in VERTEX_KEY}
    lookup = unpack_properties(vertices, schema).withColumnsRenamed(join_keys)
    return edges.join(lookup, list(join_keys.values()))


def graph_max_edge_property(
    vertices: DataFrame, edges: DataFrame, label: str, measure: str, measure_type: str
) -> DataFrame:
    """Return the maximum outgoing edge ``measure`` per value of the vertex property ``label``."""
    max_measure = F.max(measure).alias(measure)
    per_subject = (
        unpack_properties(edges, f"{measure} {measure_type}")
        .groupBy("subject_identifier", "subject_type")
        .agg(max_measure)
    )
    labelled = with_vertex(per_subject, "subject", vertices, f"{label} string")
    return labelled.groupBy(label).agg(max_measure)


def graph_edge_profile(
    vertices: DataFrame, edges: DataFrame, label: str, total: str, count: str
) -> DataFrame:
    """Enrich each edge using the named properties of its subject vertex.

    Adds ``subject_label`` and ``subject_average`` (``total`` / ``count``, treating a count of 0
    as 1).
    """
    schema = f"{label} string, {total} long, {count} long"
    enriched = with_vertex(edges, "subject", vertices, schema)
    average = ratio_zero_as_one(total, count).alias("subject_average")
    return enriched.select(*edges.columns, F.col(label).alias("subject_label"), average)


def graph_edge_rates(
    vertices: DataFrame,
    edges: DataFrame,
    label: str,
    total: str,
    count: str,
    seconds: str,
) -> DataFrame:
    """Compute rates from the named edge properties and look up the object vertex's ``label``.

    Adds ``object_label`` and two rates of ``total``: ``per_count`` (truncated) and ``per_minute``
    (exact to two decimals). Division by zero returns null.
    """
    edge_props = F.from_json(
        "properties", f"{total} long, {count} long, {seconds} decimal(38,9)"
    )
    return with_vertex(edges, "object", vertices, f"{label} string").select(
        *edges.columns,
        F.col(label).alias("object_label"),
        integer_divide(edge_props[total], edge_props[count]).alias("per_count"),
        rounded_divide(edge_props[total] * 60, edge_props[seconds]).alias("per_minute"),
    )


def check_edge_targets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag unknown edge targets (``missing_vertex``) and zero in-degree (``isolated_vertex``)."""
    vertex_refs = union_all(
        [
            vertices.select(*VERTEX_KEY, F.lit(False).alias("_by_edge")),
            edges.select(
                *(F.col(f"object_{name}").alias(name) for name in VERTEX_KEY),
                F.lit(True).alias("_by_edge"),
            ),
        ]
    )
    problem = F.when(F.bool_and("_by_edge"), "missing_vertex").when(
        ~F.bool_or("_by_edge"), "isolated_vertex"
    )
    return (
        vertex_refs.groupBy("type", "identifier")
        .agg(problem.alias("problem"), F.count_if("_by_edge").alias("n_edges"))
        .where(F.col("problem").isNotNull())
    )
