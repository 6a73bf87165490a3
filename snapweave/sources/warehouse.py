"""Warehouse tables, stored as partitioned Parquet folders and published per partition.

Spark stages a write and then moves each finished partition into place, so any visible partition is
complete and a failed job publishes nothing. This requires a single writer per table and a file
system with atomic directory renames. An application can still crash between partition commits, so
a multi-partition load writes a *marker* on completion.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapweave.folders import Folder
from snapweave.operators.combine import union_all
from snapweave.operators.constraints import enforce_constraints
from snapweave.operators.graph import EDGE_KEY, VERTEX_KEY
from snapweave.operators.sizing import TASK, repartition_by_value
from snapweave.scratch import ScratchFolder
from snapweave.sources.declarations import is_registered, refresh

log = logging.getLogger(__name__)

PartitionValue = int | str | date

# Each task writes one file per partition. Above this many partitions, rebalance before writing.
_FEW_PARTITIONS = 4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Markers for a table with full history, and for one deliberately initialized at a later period.
_LOADED_MARKER = "loaded"
_STARTED_MARKER = "started"

# A registered table's marker is this prefix followed by its name in the SQL catalog.
REGISTERED_MARKER_PREFIX = "named_"


class ConstraintViolation(ValueError):
    """Rows violated a constraint, such as a key or allowed values, so none were published."""


class MissingPartition(LookupError):
    """A job needs a partition that has not been published."""


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table.

    The first ``partition_by`` column is the period, version or type that jobs read and write by.
    ``key`` must be unique and, except for the ``nullable_key`` columns, non-null. ``labels`` maps
    columns to their allowed non-null values.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...]
    key: tuple[str, ...] = ()
    nullable_key: tuple[str, ...] = ()
    labels: Mapping[str, Collection] = field(default_factory=dict)


def graph_table_specs(
    prefix: str, vertex_types: Collection[str], edge_types: Collection[str]
) -> tuple[TableSpec, TableSpec]:
    """Define a property graph's ``<prefix>vertices`` and ``<prefix>edges``, partitioned by type."""

    def build_spec(
        name: str, key: tuple[str, ...], **labels: Collection[str]
    ) -> TableSpec:
        schema = ", ".join(f"{column} string" for column in (*key, "properties"))
        return TableSpec(
            prefix + name, schema, partition_by=key[-1:], key=key, labels=labels
        )

    endpoint_types = {"subject_type": vertex_types, "object_type": vertex_types}
    return (
        build_spec("vertices", VERTEX_KEY, type=vertex_types),
        build_spec("edges", EDGE_KEY, **endpoint_types, edge_type=edge_types),
    )


class Table:
    """A table in a warehouse. A table that does not exist yet reads as empty."""

    def __init__(self, folder: Folder, spec: TableSpec):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self._partition_column = spec.partition_by[0]

    def partitions(self) -> dict[str, str]:
        """Return the path of each stored partition, keyed by its value as a string."""
        prefix = f"{self._partition_column}="
        return {
            unquote(name.removeprefix(prefix)): f"{self.folder.path}/{name}"
            for name in self.folder.names()
            if name.startswith(prefix)
        }

    def partition_folder(self, value: PartitionValue) -> Folder:
        return self.folder / f"{self._partition_column}={value}"

    def is_empty(self) -> bool:
        return not self.partitions()

    def has(self, value: PartitionValue) -> bool:
        return str(value) in self.partitions()

    def require(self, *values: PartitionValue) -> None:
        """Raise ``MissingPartition`` unless all of the given partitions exist."""
        if missing := sorted(set(map(str, values)) - set(self.partitions())):
            raise MissingPartition(
                f"{self.spec.name} has no {self._partition_column} {', '.join(missing)}"
            )

    def read(self, *values: PartitionValue) -> DataFrame:
        """Read the given partitions, which must all exist, or the whole table if none are given."""
        if values:
            self.require(*values)
            return self.read_any(values)
        return self._scan([] if self.is_empty() else [self.folder.path])

    def read_any(self, values: Collection[PartitionValue | None]) -> DataFrame:
        """Read the given partitions that exist. Unlike a filter, this lists no other files."""
        existing = self.partitions()
        requested = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        return self._scan(
            [existing[name] for name in sorted(requested & existing.keys())]
        )

    def read_or(
        self, value: PartitionValue, fallback: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a partition if it exists, and otherwise compute it with ``fallback``."""
        return self.read(value) if self.has(value) else fallback()

    def start(self, value: PartitionValue, build: Callable[[], DataFrame]) -> None:
        """Initialize an empty table with its first partition. Do nothing if it has partitions."""
        if self.is_empty():
            self.publish(build(), value)
            self.mark_started()

    def mark_started(self) -> None:
        self.mark(_STARTED_MARKER)

    def is_begun(self) -> bool:
        """Return whether an initial load of any kind has completed."""
        return self.is_marked(_LOADED_MARKER) or self.is_marked(_STARTED_MARKER)

    def mark(self, name: str) -> None:
        """Create a marker in the table's folder to record an operation."""
        (self.folder / f"_{name}").create()

    def is_marked(self, name: str) -> bool:
        return (self.folder / f"_{name}").exists()

    def marks(self, prefix: str) -> list[str]:
        """Return the suffixes of the markers that start with ``prefix``."""
        full_prefix = f"_{prefix}"
        return [
            name.removeprefix(full_prefix)
            for name in self.folder.names()
            if name.startswith(full_prefix)
        ]

    def load_once(self, build: Callable[[], DataFrame]) -> None:
        """Load the table's full history, unless that load has already completed.

        Existing partitions are skipped, so an interrupted load can be resumed.
        """
        if self.is_marked(_LOADED_MARKER):
            return
        rows = build()
        if existing := list(self.partitions()):
            name = F.coalesce(
                F.col(self._partition_column).cast("string"), F.lit(_NULL_PARTITION)
            )
            rows = rows.where(~name.isin(existing))
        self.publish(rows)
        self.mark(_LOADED_MARKER)

    def publish_parts(self, dfs: Iterable[DataFrame], *values: PartitionValue) -> None:
        """Publish DataFrames with disjoint partitions, checking key uniqueness before the union."""
        unique_df = union_all(
            enforce_constraints(df, unique=self.spec.key) for df in dfs
        )
        self.publish(unique_df, *values, known_unique=True)

    def publish_sized(
        self,
        rows: DataFrame,
        row_counts: Mapping[PartitionValue, int],
        known_unique: bool = False,
    ) -> None:
        """Publish the partitions in ``row_counts``, which maps each to its expected row count.

        Each task sorts all the rows it writes, so large partitions are salted across several tasks.
        """
        # A keyless table may have many exact duplicates, so include the source partition ID.
        salt = F.xxhash64(
            *(self.spec.key or (*self.schema.names, F.spark_partition_id()))
        )
        repartitioned_df = repartition_by_value(
            rows, self._partition_column, row_counts, salt
        )
        if self.spec.key and not known_unique:
            repartitioned_df = enforce_constraints(
                repartitioned_df, unique=[*self.spec.key, TASK]
            )
        self.publish(repartitioned_df, *row_counts, regroup=False, known_unique=True)

    def publish(
        self,
        rows: DataFrame,
        *values: PartitionValue,
        regroup: bool = True,
        known_unique: bool = False,
        write: Callable[[DataFrame], None] | None = None,
    ) -> list[PartitionValue]:
        """Validate ``rows``, overwrite only their partitions, and return those partition values.

        ``values`` lists the target partitions. If given, rows for other partitions are rejected,
        and a target with no rows is stored as empty, since a day without data still counts as
        loaded.

        ``regroup`` rebalances writes that span many partitions to reduce the file count.
        ``known_unique`` skips the duplicate key check for rows that have already passed it.
        ``write`` replaces the default Parquet writer and receives the validated rows.
        """
        rows = self._checked(rows, values, known_unique)
        many_partitions = (
            not 0 < len(values) <= _FEW_PARTITIONS or len(self.spec.partition_by) > 1
        )
        if regroup and many_partitions:
            rows = rows.hint("rebalance", *self.spec.partition_by)
        metrics = Observation()
        partitions = F.collect_set(self._partition_column).alias("values")
        rows = rows.observe(metrics, partitions, F.count("*").alias("rows"))
        try:
            (write or self._replace)(rows)
        except PySparkException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            message = error.getMessageParameters()["errorMessage"]
            raise ConstraintViolation(f"{self.spec.name}: {message}") from error
        written = sorted(metrics.get["values"])
        for value in set(values) - set(written):
            self._publish_empty(value)
        self.refresh_names()
        log.info(
            "%s: wrote %d rows to %d partitions",
            self.spec.name,
            metrics.get["rows"],
            len(written),
        )
        return written

    def append(
        self, rows: DataFrame, known_unique: bool = False
    ) -> list[PartitionValue]:
        """Publish in append mode. Keys are not checked against existing rows."""

        def write_append(validated_df: DataFrame) -> None:
            writer = validated_df.write.mode("append")
            writer.partitionBy(*self.spec.partition_by).parquet(self.folder.path)

        return self.publish(rows, known_unique=known_unique, write=write_append)

    def refresh_names(self) -> None:
        """Refresh the partition metadata of the table's entries in the current catalog."""
        for name in self.marks(REGISTERED_MARKER_PREFIX):
            if is_registered(name, self.folder):
                refresh(name, self.folder)

    def _replace(self, rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.spec.partition_by).parquet(self.folder.path)

    def _checked(
        self, rows: DataFrame, values: tuple[PartitionValue, ...], known_unique: bool
    ) -> DataFrame:
        allowed_values = dict(self.spec.labels)
        unique_key = [] if known_unique else list(self.spec.key)
        if values:
            allowed_values[self._partition_column] = values
        if len(values) == 1 and len(unique_key) > 1:
            unique_key = [name for name in unique_key if name != self._partition_column]
        return enforce_constraints(
            rows.select(*self.schema.names).to(self.schema),
            unique=unique_key,
            required=[
                name for name in self.spec.key if name not in self.spec.nullable_key
            ],
            labels=allowed_values,
        )

    def _publish_empty(self, value: PartitionValue) -> None:
        path = self.partitions().get(str(value))
        if path is None:
            self.partition_folder(value).create()
        else:
            empty_df = self._no_rows().drop(self._partition_column)
            writer = empty_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*self.spec.partition_by[1:]).parquet(path)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        nulls = [
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.schema
        ]
        return self.spark.range(1).select(*nulls).where(F.lit(False))


class Warehouse:
    """The root folder for a set of tables.

    If no path is given, it uses a new scratch folder that lasts for the lifetime of the
    application, which suits one-off runs.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.folder = ScratchFolder(spark) if path is None else Folder(spark, path)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.folder / spec.name, spec)
