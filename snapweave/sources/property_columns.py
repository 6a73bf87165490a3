"""A copy of a graph table with its JSON properties also flattened into columns, plus their catalog.

Each vertex or edge type has its own properties, and therefore its own files and schema. A type is
materialized on first access and rebuilt on the next access after its source rows change.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.folders import Folder
from snapweave.operators.properties import (
    PRIVATE_PREFIX,
    PROPERTIES,
    column_name,
    property_catalog,
    get_property,
    with_property_columns,
)
from snapweave.parallel import run_concurrently
from snapweave.sources.editions import VersionedFolder
from snapweave.sources.warehouse import TableSpec, Warehouse

# Parquet is slow with very wide schemas. Less frequent properties are read from the JSON instead.
MOST_COLUMNS = 500


class PropertyColumns:
    """Flattened properties of the vertex or edge table ``spec``, stored in ``<table>_properties``."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._table = warehouse.table(spec)
        self._spark = warehouse.folder.spark
        self._folder = warehouse.folder / f"{spec.name}_properties"

    def catalog(self, private: bool = False) -> DataFrame:
        """Return the ``property_catalog`` of all stored types. ``private`` adds private properties."""
        empty_df = property_catalog(
            self._table.read_any([]), self._table.spec.partition_by
        )
        if not (kinds := self._table.partitions()):
            return empty_df
        version_dirs = run_concurrently(
            self._spark, *(partial(self._current, kind) for kind in kinds)
        )
        paths = [(version_dir / "catalog").path for version_dir in version_dirs]
        catalog_df = self._spark.read.schema(empty_df.schema).parquet(*paths)
        return (
            catalog_df
            if private
            else catalog_df.where(~F.col("property").startswith(PRIVATE_PREFIX))
        )

    def read(self, kind: str, /, **property_types: str) -> DataFrame:
        """Read only the keys of ``kind`` and the properties requested as ``name=data_type``.

        A value is null if the property is missing or cannot be cast to the requested type.
        """
        df = self._spark.read.parquet((self._current(kind) / "rows").path)

        def resolve_property(name: str) -> Column:
            if (column := column_name(name)) in df.columns:
                return F.col(column)
            return get_property(F.parse_json(PROPERTIES), name)

        property_cols = (
            resolve_property(name).try_cast(data_type).alias(name)
            for name, data_type in property_types.items()
        )
        return df.select(*self._table.spec.key, *property_cols)

    def _current(self, kind: str) -> Folder:
        versions = VersionedFolder(self._folder / kind)
        source_marker = f"_from_{self._table.partition_folder(kind).digest()}"
        if not (versions.exists() and (versions.latest() / source_marker).exists()):
            with versions.new() as version_dir:
                self._copy(self._table.read(kind), version_dir)
                (version_dir / source_marker).create()
        return versions.latest()

    def _copy(self, rows: DataFrame, version_dir: Folder) -> None:
        catalog_df = property_catalog(rows, self._table.spec.partition_by)
        catalog_df.write.parquet(path := (version_dir / "catalog").path)
        by_property = (
            self._spark.read.schema(catalog_df.schema).parquet(path).groupBy("property")
        )
        ranked_df = by_property.agg(F.sum("n_rows").alias("n")).orderBy(
            F.desc("n"), "property"
        )
        top_properties = [name for name, _ in ranked_df.take(MOST_COLUMNS)]
        with_property_columns(rows, top_properties).write.parquet(
            (version_dir / "rows").path
        )
