"""Performance settings read from the Spark session config. They do not affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer that can be set like any Spark option, for example with ``--conf``."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.name} must be positive, not {value}")
        return value


# Maximum rows per join key in one task. Skewed keys above this are split across tasks.
ROWS_PER_PART = Setting("spark.snapweave.rowsPerPart", 500_000)

# Target rows per task for sorts and aggregations. Larger inputs use more tasks.
ROWS_PER_TASK = Setting("spark.snapweave.rowsPerTask", 500_000)

# Maximum group size for generating pairs in one task. Larger groups are split into tiles.
ROWS_PER_TILE = Setting("spark.snapweave.rowsPerTile", 256)

# Target size of a snapshot file, in bytes. Each file is also one bucket.
BYTES_PER_FILE = Setting("spark.snapweave.bytesPerFile", 128 * 2**20)

# Maximum bytes of new files that a stream reads per micro-batch.
BYTES_PER_BATCH = Setting("spark.snapweave.bytesPerBatch", 64 * 2**30)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return a shuffle partition count large enough to use the whole cluster."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(configured_partitions, spark.sparkContext.defaultParallelism)
