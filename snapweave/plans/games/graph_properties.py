"""Property catalog for the stored graph edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapweave.plans.games.graph_loads import store_missing
from snapweave.plans.games.graph_model import EDGE_TYPES, EDGES
from snapweave.sources.property_columns import PropertyColumns
from snapweave.sources.warehouse import Warehouse


def graph_property_catalog(
    spark: SparkSession,
    source_dir: str,
    *,
    private: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Profile the properties of each edge type, reporting their types, counts and ranges.

    Missing edge types are loaded first. Each property is also written to its own column for
    ``PropertyColumns.read``. If ``private`` is true, the catalog includes internal properties,
    whose names start with an underscore.
    """
    tables = Warehouse(spark, warehouse)
    store_missing(tables, source_dir, EDGES, EDGE_TYPES)
    return (
        PropertyColumns(tables, EDGES)
        .catalog(private)
        .withColumnRenamed("n_rows", "n_edges")
    )


JOBS = (graph_property_catalog,)
