"""Tests for partitioning documents across Spark tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapweave.llm.documents import (
    GROUPS_PER_TASK,
    partition_by_group,
    distribute_texts,
)
from snapweave.settings import get_shuffle_partitions


@pytest.mark.parametrize("groups", [8, 1000])
def test_partition_by_group_uses_full_parallelism_and_caps_groups_per_task(
    spark, groups
):
    df = spark.range(7, 7 + groups).select(F.col("id").cast("int").alias("group"))
    partition_ids_df = (
        partition_by_group(df, groups).count().select(F.spark_partition_id())
    )
    groups_per_partition = Counter(partition_ids_df.collect())
    assert groups_per_partition.total() == groups
    assert len(groups_per_partition) >= get_shuffle_partitions(spark)
    assert max(groups_per_partition.values()) <= GROUPS_PER_TASK


def test_distributes_duplicates_evenly_and_consistently_across_sessions(
    spark, strained_spark
):
    def count_group_assignments(session, num_partitions: int) -> Counter:
        df = session.range(0, 10_000, numPartitions=num_partitions)
        df = df.selectExpr(
            "if(id < 100, id div 2, NULL) AS doc_id", "'the same' AS text"
        )
        return Counter(distribute_texts(df, 16).select("group", "doc_id").collect())

    counts = count_group_assignments(spark, 1)
    assert counts == count_group_assignments(strained_spark, 7)
    assert counts.total() == 10_000
    assert all(400 < counts[group, None] < 850 for group in range(16))
    assert {count for (_, doc_id), count in counts.items() if doc_id is not None} == {2}
