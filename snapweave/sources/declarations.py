"""Register Parquet folders in the Spark catalog, as table names, bucketing and statistics require.

All tables registered here are external: dropping one removes its metadata but keeps its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql.types import StructType

from snapweave.folders import Folder
from snapweave.operators.combine import Buckets


def _location_comment(folder: Folder) -> str:
    return f"Stored in {folder.uri}/"


def register_table(
    name: str,
    folder: Folder,
    schema: StructType,
    partition_by: Sequence[str] = (),
    buckets: Buckets | None = None,
) -> None:
    """Register ``folder`` as an external table that uses dynamic partition overwrite."""
    layout = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    if buckets:
        bucket_cols = ", ".join(buckets.by)
        layout += f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {buckets.count} BUCKETS"
    folder.spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {layout} "
        "OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {path} COMMENT {comment}",
        path=folder.uri,
        comment=_location_comment(folder),
    )


@contextmanager
def declared(folder: Folder, schema: StructType, **layout) -> Iterator[str]:
    """Register a table under a temporary name. DataFrames created from it stay valid after exit."""
    name = f"snapweave_{uuid.uuid4().hex}"
    register_table(name, folder, schema, **layout)
    try:
        yield name
    finally:
        folder.spark.sql(f"DROP TABLE {name}")


def is_registered(name: str, folder: Folder) -> bool:
    """Return whether ``register_table`` registered ``name`` at ``folder`` or a subfolder of it."""
    catalog = folder.spark.catalog
    comment = catalog.getTable(name).description if catalog.tableExists(name) else None
    return (comment or "").startswith(_location_comment(folder))


def refresh(name: str, folder: Folder, partitioned: bool = True) -> None:
    """Refresh a table's partition metadata and size statistics without scanning its rows."""
    if partitioned:
        folder.spark.sql(f"REPAIR TABLE {name}")
    folder.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
