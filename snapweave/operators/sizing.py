"""Scale the number of shuffle partitions with the data to keep task sizes bounded.

Adaptive query execution (AQE) never splits a sort or an aggregation beyond the session's shuffle
partitions, and it coalesces those by compressed size. Highly compressible rows can then take many
times that size in memory.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.scratch import MaterializedResult, materialize
from snapweave.settings import ROWS_PER_TASK

TASK = "_task"

# Approximate Parquet size of a row with a few short columns. A wider row counts as several rows.
STORED_ROW_BYTES = 16

# The default size that Spark reports for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimated_rows(df: DataFrame) -> int:
    """Estimate the row count of ``df``'s source tables from their known sizes. Triggers no job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES) // STORED_ROW_BYTES


def required_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the minimum number of tasks needed to process ``n_rows`` rows."""
    return max(1, math.ceil(n_rows / ROWS_PER_TASK.get(spark)))


def repartition_by_size(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` into partitions of bounded size.

    If several partitions are needed, their count is rounded up to a multiple of the core count.
    """
    spark = df.sparkSession
    if (n_tasks := required_task_count(spark, n_rows)) == 1:
        return df.repartition(*keys)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(math.ceil(n_tasks / n_cores) * n_cores, *keys)


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to another session of the same application, to run with that session's config."""
    if df.sparkSession is spark:
        return df
    temp_name = f"snapweave_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan. The dummy column changes the plan so ``df`` stays cached.
    df.withColumn(temp_name, F.lit(True)).createGlobalTempView(temp_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{temp_name}"
        ).drop(temp_name)
    finally:
        spark.catalog.dropGlobalTempView(temp_name)


def with_sized_shuffle(df: DataFrame, n_rows: int) -> DataFrame:
    """Return ``df`` in a session with enough shuffle partitions for about ``n_rows`` rows.

    Unlike ``repartition_by_size``, this allows partial aggregation before the shuffle, so a skewed
    key does not overload a task. A session with too few partitions is cloned rather than modified,
    since other jobs may be running in it.
    """
    spark = df.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    n_tasks = required_task_count(spark, n_rows)
    if n_tasks <= min(
        int(spark.conf.get(partitions_key)), spark.sparkContext.defaultParallelism
    ):
        return df
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    shuffle_conf = {
        partitions_key: n_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    for option, value in (inherited_conf | shuffle_conf).items():
        new_session.conf.set(option, value)
    return bind_to_session(df, new_session)


def save_sized(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize ``df`` with shuffles sized for its sources, and bind the result to its session."""
    materialized = materialize(with_sized_shuffle(df, estimated_rows(df)), **metrics)
    return replace(
        materialized, rows=bind_to_session(materialized.rows, df.sparkSession)
    )


def repartition_by_value(
    df: DataFrame, column: str, row_counts: Mapping[object, int], salt: Column
) -> DataFrame:
    """Add a ``_task`` column and repartition by it, given the row count per value of ``column``.

    Rare values share a partition. A frequent value is spread over several by the integer ``salt``.
    """
    spark = df.sparkSession
    rows_per_core = sum(row_counts.values()) / spark.sparkContext.defaultParallelism
    task_capacity = min(ROWS_PER_TASK.get(spark), rows_per_core)
    task_offsets = []
    task_counts = []
    n_tasks = 0
    rows_in_task = math.inf
    for row_count in row_counts.values():
        task_counts.append(required_task_count(spark, row_count))
        rows_in_task += row_count
        if rows_in_task > task_capacity:
            n_tasks = n_tasks + task_counts[-1]
            rows_in_task = row_count
        task_offsets.append(n_tasks - task_counts[-1])
    value_index = (
        F.array_position(F.lit(list(row_counts)), F.col(column)).cast("int") - 1
    )
    task_id = F.get(F.lit(task_offsets), value_index) + F.pmod(
        salt, F.get(F.lit(task_counts), value_index)
    )
    return df.withColumn(TASK, task_id.cast("int")).repartitionById(n_tasks, TASK)
