"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored with a hash of the shard index and the record's key, and the record goes to the
shard with the highest score. Scores are independent of other shards, so adding a shard only moves
records into it, and disabling one only moves that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapweave.llm.documents import uniform, normalized_text
from snapweave.operators.skew import BROADCAST_ROWS, find_skewed_keys, with_salt_counts
from snapweave.scratch import materialize
from snapweave.settings import BYTES_PER_FILE, ROWS_PER_PART, get_shuffle_partitions


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the zero-based shard index for a stable ``key``. All null keys map to the same shard.

    A shard's expected share of keys is proportional to its weight. A weight of 0 disables it.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        return F.struct(
            (weight / -F.log(uniform(key, shard))).alias("bid"), shard.alias("shard")
        )

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def _with_shuffle_key(rows: DataFrame) -> DataFrame:
    """Add ``draw``, the pseudorandom sort key within a shard.

    A heavily skewed id would overload one range partition. Its rows are salted with their text
    digest and source partition id, and the result is materialized so that every later pass sees
    the same sort keys.
    """
    if (skewed_keys := find_skewed_keys(rows, ["doc_id"])) is None:
        return rows.withColumn("draw", uniform("doc_id"))
    salt = F.when(F.col("_parts") > 1, F.struct("digest", F.spark_partition_id()))
    salted_df = with_salt_counts(rows, ["doc_id"], skewed_keys).withColumn(
        "draw", uniform("doc_id", salt)
    )
    return materialize(salted_df).rows


def _count_ranges_per_shard(sharded_df: DataFrame, shards: int) -> list[int]:
    """Return how many ``draw`` ranges each shard needs to meet per-task row and byte targets."""
    spark = sharded_df.sparkSession
    range_counts = [0] * shards
    shard_sizes = (
        sharded_df.groupBy("shard")
        .agg(F.count("*").alias("rows"), F.sum("bytes"))
        .collect()
    )
    rows_per_partition = (
        sum(size["rows"] for size in shard_sizes) // get_shuffle_partitions(spark) + 1
    )
    max_rows = min(ROWS_PER_PART.get(spark), rows_per_partition)
    max_bytes = BYTES_PER_FILE.get(spark)
    for shard, num_rows, size in shard_sizes:
        range_counts[shard] = math.ceil(max(num_rows / max_rows, size / max_bytes))
    return range_counts


def assign_shards(
    documents: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` by ``key``, and its ``slot``, a gapless zero-based index within it.

    Slots are ordered by a hash of the id, giving each shard a reproducible shuffled order.
    Duplicate rows share a shard but get distinct slots. Each shard is numbered in range partitions
    (``stripe``), one per task, and only their row counts are combined, so shards can be any size.
    The counts are computed in advance, so the input must return the same keys and ids on every
    read. Full rows are shuffled once.

    All rows and other columns are preserved, regardless of text. Empty input gives empty output.
    """
    rows = documents.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(normalized_text()).alias("digest"),
        F.zeroifnull(F.octet_length("text")).alias("bytes"),
        rendezvous_shard(key, weights).alias("shard"),
    )
    keyed_df = _with_shuffle_key(rows)
    range_counts = _count_ranges_per_shard(keyed_df, len(weights))
    range_index = F.floor(F.col("draw") * F.lit(range_counts)[F.col("shard")]).cast(
        "int"
    )
    ranged_df = keyed_df.withColumn(
        "stripe", F.lit([0, *accumulate(range_counts)])[F.col("shard")] + range_index
    )

    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - F.col("count")
    offsets_df = (
        ranged_df.groupBy("shard", "stripe")
        .count()
        .select("stripe", preceding_rows.alias("start"))
    )
    if sum(range_counts) <= BROADCAST_ROWS:
        offsets_df = F.broadcast(offsets_df)
    row_number = F.row_number().over(
        Window.partitionBy("stripe").orderBy("draw", "doc_id", "digest")
    )
    input_columns = [
        F.col("row")[name].alias(name)
        for name in documents.drop("shard", "slot").columns
    ]
    partitioned_df = ranged_df.join(offsets_df, "stripe").repartitionById(
        max(1, sum(range_counts)), "stripe"
    )
    return partitioned_df.select(
        *input_columns, "shard", (F.col("start") + row_number - 1).alias("slot")
    )


def write_shards(
    documents: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Assign shards, write Parquet partitioned by shard to a new ``path``, and read it back."""
    sharded_df = assign_shards(documents, weights, key)
    sharded_df.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)
