"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapweave.folders import Folder


@cache
def _create_local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='snapweave-')}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_root()


class ScratchFolder(Folder):
    """A new, uniquely named folder under ``spark.checkpoint.dir``.

    It lasts until it is discarded or the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_shared_root(spark)}/snapweave-{uuid.uuid4().hex}"
        )
        self.create()
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame backed by a scratch table, with the metrics observed while writing it."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: ScratchFolder

    def discard(self) -> None:
        """Delete the scratch files. ``rows`` must not be read afterwards."""
        self.folder.discard()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> MaterializedResult:
    """Truncate the lineage of ``rows`` by writing it to a scratch table and reading it back.

    ``metrics`` are aggregates observed during the write, so a loop can check for convergence
    without an extra job. Unlike a checkpoint, a written table also gives the optimizer the actual
    size instead of an estimate whose error compounds across iterations.
    """
    folder = ScratchFolder(rows.sparkSession)
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, F.count("*").alias("_count"), *metric_cols)
    observed_df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    metric_values = dict(observation.get)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    if partition_by:
        materialized_df = materialized_df.select(*rows.columns)
    return MaterializedResult(
        materialized_df, metric_values.pop("_count"), metric_values, folder
    )


def discard(*tables: MaterializedResult) -> None:
    """Delete the files of the given scratch tables."""
    for table in tables:
        table.discard()


def read_scratch_tables(tables: Sequence[MaterializedResult]) -> DataFrame:
    """Read scratch tables that share a schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(t.folder.path for t in tables)
    )
