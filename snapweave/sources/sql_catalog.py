"""Catalog registration of warehouse tables for Spark SQL.

Tables are registered in the session catalog. Entries persist in the metastore if there is one, and
otherwise last for the lifetime of the application. A registered table has a marker in its folder,
so every later load refreshes its partitions and size statistics in the catalog.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame

from snapweave.folders import Folder
from snapweave.sources.declarations import register_table, is_registered, refresh
from snapweave.sources.editions import VersionedFolder
from snapweave.sources.warehouse import (
    REGISTERED_MARKER_PREFIX,
    ConstraintViolation,
    TableSpec,
    Warehouse,
)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a letter and then letters, digits or _, in lower case"
        )
    return name


class SqlCatalog:
    """A database of one warehouse's tables, named by default from a hash of the warehouse URI."""

    def __init__(self, warehouse: Warehouse, database: str | None = None):
        self._warehouse = warehouse
        self._spark = warehouse.folder.spark
        digest = hashlib.sha256(warehouse.folder.uri.encode()).hexdigest()
        self.database = _validate_identifier(database or f"warehouse_{digest[:12]}")
        # Dropping a database deletes its location, so keep it separate from the table data.
        location = warehouse.folder / f"_databases/{self.database}"
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{path}}"
        self._spark.sql(statement, path=location.uri)

    def register(self, *specs: TableSpec) -> None:
        """Register tables with their partitions and size statistics. The tables may be empty."""
        for spec in specs:
            table = self._warehouse.table(spec)
            qualified_name = self._claim(spec.name, table.folder)
            table.mark(f"{REGISTERED_MARKER_PREFIX}{qualified_name}")
            register_table(
                qualified_name, table.folder, table.schema, spec.partition_by
            )
            refresh(qualified_name, table.folder)

    def sql(self, statement: str, **params: object) -> DataFrame:
        """Run a statement, substituting ``{database}`` and binding ``:name`` from ``params``."""
        return self._spark.sql(statement.replace("{database}", self.database), params)

    def store(self, table_name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from ``df``, which may read from the table being replaced.

        The catalog entry is updated only after the write completes, so a failed write leaves the
        previous version in place.
        """
        versions = VersionedFolder(
            self._warehouse.folder / f"_results/{_validate_identifier(table_name)}"
        )
        with versions.new() as version:
            df.write.parquet(version.path)
        qualified_name = self._claim(table_name, versions.folder)
        register_table(qualified_name, version, df.schema.toNullable())
        refresh(qualified_name, version, partitioned=False)
        return self._spark.table(qualified_name)

    def _claim(self, table_name: str, folder: Folder) -> str:
        """Return the qualified table name, dropping its entry if it is registered to ``folder``.

        Raise ``ConstraintViolation`` if the name belongs to a table stored elsewhere.
        """
        name = f"{self.database}.{_validate_identifier(table_name)}"
        if is_registered(name, folder):
            self._spark.sql(f"DROP TABLE {name}")
        elif self._spark.catalog.tableExists(name):
            raise ConstraintViolation(
                f"{name} already names a table outside {folder.path}"
            )
        return name
