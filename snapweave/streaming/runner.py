"""Utilities for reading raw tables as streams and writing streams to sinks."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from snapweave.folders import Folder
from snapweave.functions import ColumnOrName
from snapweave.settings import BYTES_PER_BATCH
from snapweave.sources.raw import SCHEMAS, read_source, source_path
from snapweave.sources.warehouse import ConstraintViolation, Table, TableSpec, Warehouse

# Target number of micro-batches per run. More are used if they would exceed the batch size limit.
BATCHES = 3

_FILE_BYTES = 8 * 2**20
_LANDED_MARKER = "_landed"

# A foreachBatch callback that takes a micro-batch and its batch ID.
Sink = Callable[[DataFrame, int], None]


class StreamRunner:
    """Runs a named stream, checkpointing it in the same warehouse as its output tables."""

    def __init__(self, spark: SparkSession, name: str, warehouse: str | None):
        self._spark = spark
        self.tables = Warehouse(spark, warehouse)
        self._folder = self.tables.folder / f"_streams/{name}"

    def read(
        self, source_dir: str, table_name: str, batches: int, arrival: ColumnOrName
    ) -> DataFrame:
        """Read a raw table as a stream using its declared schema.

        A directory is streamed in place, so the next run picks up new files. A single file cannot
        be streamed directly, so it is staged once, range-partitioned by ``arrival`` into at least
        one file per batch. ``ConstraintViolation`` is raised if that file later changes.
        """
        if batches < 1:
            raise ValueError("batches must be positive")
        input_path = Folder(self._spark, source_path(source_dir, table_name))
        if input_path.is_file():
            num_partitions = max(batches, input_path.size() // _FILE_BYTES)
            source_df = read_source(self._spark, source_dir, table_name)
            input_path = self._land_once(
                input_path, source_df.repartitionByRange(num_partitions, arrival)
            )
        return self._files(
            input_path, SCHEMAS[table_name], math.ceil(input_path.size() / batches)
        )

    def own_table(self, spec: TableSpec) -> Table:
        """Return a table private to this stream, stored next to its checkpoint."""
        return Table(self._folder / spec.name, spec)

    def follow(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read an append-only table as a stream.

        If ``days`` is given, only those partitions are read. Later runs may add more days.
        """
        table.folder.create()
        if days is None:
            return self._files(table.folder, table.spec.schema, math.inf)
        partition_glob = table.partition_folder("{" + ",".join(map(str, days)) + "}")
        return self._files(
            partition_glob, table.spec.schema, math.inf, basePath=table.folder.path
        )

    def _files(
        self, folder: Folder, schema: str, batch_bytes: float, **options: str
    ) -> DataFrame:
        return (
            self._spark.readStream.schema(schema)
            .options(**options)
            .option(
                "maxBytesPerTrigger",
                min(batch_bytes or 1, BYTES_PER_BATCH.get(self._spark)),
            )
            # By default, Spark skips files more than a week older than the newest file.
            .option("maxFileAge", "36500d")
            .parquet(folder.path)
        )

    def _land_once(self, source_file: Folder, df: DataFrame) -> Folder:
        """Return a completed landing directory, writing ``df`` to a new one if none exists."""
        landing_root = self._folder / "landing"
        expected_marker = (
            f"{_LANDED_MARKER}_{source_file.size()}_{source_file.modified()}"
        )
        for name in landing_root.names():
            markers = [
                entry
                for entry in (landing_root / name).names()
                if entry.startswith(_LANDED_MARKER)
            ]
            if markers == [expected_marker]:
                return landing_root / name
            if markers:
                raise ConstraintViolation(
                    f"{source_file.path} has changed since it was streamed; deliver rows as new files in "
                    "a folder, or use a new warehouse"
                )
        landing_dir = landing_root / uuid.uuid4().hex
        df.write.parquet(landing_dir.path)
        (landing_dir / expected_marker).create()
        return landing_dir

    def run(self, stream_df: DataFrame, sink: Sink) -> None:
        """Run the stream in update mode, passing each micro-batch and its ID to ``sink``."""
        self.drain(stream_df, sink, "update")

    def drain(
        self, stream_df: DataFrame, sink: Sink, output_mode: str
    ) -> list[StreamingQueryProgress]:
        """Process all available data and return progress reports for the recent micro-batches."""
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .option("checkpointLocation", (self._folder / "checkpoint").path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return [
            progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
