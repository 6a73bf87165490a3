"""Skew-aware joins that stay balanced when one key has a large share of the rows.

Skewed keys are detected by a job that reads only the key columns and runs eagerly when the plan is
built. If there are none, a regular join is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.operators.combine import join_on
from snapweave.operators.sizing import required_task_count
from snapweave.scratch import MaterializedResult, materialize
from snapweave.settings import ROWS_PER_PART, get_shuffle_partitions

# Row limit for broadcasting a table of a few numeric columns. Larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000


def repartition_for_fan_out(
    rows: DataFrame, keys: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count before a fan-out step.

    Adaptive query execution sizes tasks by their input, so it would allocate too few for a step
    that multiplies rows. The count is raised further if the expected output, ``n_rows``, needs it.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(get_shuffle_partitions(spark), required_task_count(spark, n_rows)), *keys
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def save_lookup_table(lookup: DataFrame) -> DataFrame | None:
    """Materialize a narrow numeric lookup, with a broadcast hint if small. Return None if empty."""
    materialized = materialize(lookup)
    if not materialized.count:
        materialized.discard()
        return None
    return (
        F.broadcast(materialized.rows)
        if materialized.count <= BROADCAST_ROWS
        else materialized.rows
    )


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], bucket_size: int, size: Column | None = None
) -> DataFrame | None:
    """Return the groups larger than ``bucket_size``, or None if there are none.

    A group's size is its row count, or the aggregate ``size`` if given. ``_parts`` is the number of
    salt buckets it needs. ``_group`` is a hash of the key, which keeps the result narrow for any
    key. On a hash collision, both keys are salted.
    """
    return save_lookup_table(
        rows.groupBy(F.xxhash64(*keys).alias("_group"))
        .agg((F.count("*") if size is None else size).alias("size"))
        .where(F.col("size") > bucket_size)
        .select("_group", F.ceil(F.col("size") / bucket_size).alias("_parts"))
    )


def find_skewed_keys(
    rows: DataFrame | MaterializedResult, keys: Sequence[str]
) -> DataFrame | None:
    """Run ``find_skewed_groups`` with ``ROWS_PER_PART``, skipping small materialized inputs."""
    df = rows.rows if isinstance(rows, MaterializedResult) else rows
    bucket_size = ROWS_PER_PART.get(df.sparkSession)
    if isinstance(rows, MaterializedResult) and rows.count <= bucket_size:
        return None
    return find_skewed_groups(df, keys, bucket_size)


def with_salt_counts(
    rows: DataFrame, keys: Sequence[str], heavy: DataFrame | None
) -> DataFrame:
    """Add the salt bucket count ``_parts`` from ``find_skewed_groups``, or 1 if not skewed."""
    if heavy is None:
        return rows.withColumn("_parts", F.lit(1))
    joined_df = rows.join(heavy, F.xxhash64(*keys) == F.col("_group"), "left")
    return joined_df.drop("_group").withColumn("_parts", F.coalesce("_parts", F.lit(1)))


def flag_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_heavy`` flag for keys with too many rows for one task.

    If no key is skewed, the optimizer prunes the plan branches that handle skewed rows.
    """
    with_counts_df = with_salt_counts(rows, keys, find_skewed_keys(rows, keys))
    return with_counts_df.withColumn("_heavy", F.col("_parts") > 1).drop("_parts")


def hash_salt(columns: Sequence[Column | str]) -> Column:
    """Compute a row's salt from a hash, so that it is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), "_parts")


def explode_salts() -> Column:
    """Explode a row into one row per salt value of its group."""
    return F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))


def _salt_rows(rows: DataFrame, keys: Sequence[str], heavy: DataFrame) -> DataFrame:
    # Hash the partition ID to spread exact duplicates. Unlike row order, it is stable on retry.
    salt = hash_salt([*rows.columns, F.spark_partition_id()]).alias("_part")
    return with_salt_counts(rows, keys, heavy).select(*rows.columns, salt)


def _replicate_lookup(
    lookup: DataFrame, keys: Sequence[str], heavy: DataFrame
) -> DataFrame:
    return with_salt_counts(lookup, keys, heavy).select(
        *lookup.columns, explode_salts().alias("_part")
    )


def _require_same_types(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> None:
    if any(dict(rows.dtypes)[key] != dict(lookup.dtypes)[key] for key in keys):
        raise TypeError(
            f"both sides must have the same types for {list(keys)} to hash alike"
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
    sized_by: DataFrame | MaterializedResult | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise only the skewed keys are salted: their
    rows are spread across salt buckets and their lookup rows are replicated to each bucket. Skew is
    measured on ``sized_by`` if given, which avoids computing an expensive ``rows`` twice; inaccurate
    counts affect only load balancing. See ``join_on`` for the other arguments.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    options = {"where": where, "match_nulls": match_nulls}
    if fits_broadcast(lookup):
        return join_on(rows, F.broadcast(lookup), keys, how, **options)
    _require_same_types(rows, lookup, keys)
    skewed_keys = (
        None
        if rows.isStreaming
        else find_skewed_keys(rows if sized_by is None else sized_by, keys)
    )
    if skewed_keys is None:
        return join_on(rows, lookup, keys, how, **options)
    salted_df = _salt_rows(rows, keys, skewed_keys)
    replicated_lookup = _replicate_lookup(lookup, keys, skewed_keys)
    return join_on(salted_df, replicated_lookup, [*keys, "_part"], how, **options).drop(
        "_part"
    )


class RepeatedJoin(AbstractContextManager):
    """An inner ``lookup_join`` for joining the same rows to a new lookup on each iteration.

    The rows are salted, shuffled and sorted once and then cached, so each iteration shuffles only
    its lookup. If an executor is lost, its partitions are recomputed from the materialized table.
    """

    def __init__(self, materialized: MaterializedResult, keys: Sequence[str]):
        self._saved = materialized
        self.keys = list(keys)
        self._heavy: DataFrame | None = None
        self._placed: DataFrame | None = None

    def join(self, lookup: DataFrame) -> DataFrame:
        df, keys = self._saved.rows, self.keys
        if fits_broadcast(lookup):
            return join_on(df, F.broadcast(lookup), keys)
        if self._placed is None:
            self._place()
        if self._heavy is None:
            return join_on(self._placed, lookup, keys)
        _require_same_types(df, lookup, keys)
        replicated_lookup = _replicate_lookup(lookup, keys, self._heavy)
        return join_on(self._placed, replicated_lookup, [*keys, "_part"]).drop("_part")

    def _place(self) -> None:
        df, keys = self._saved.rows, self.keys
        self._heavy = find_skewed_keys(self._saved, keys)
        if self._heavy is not None:
            df = _salt_rows(df, keys, self._heavy)
            keys = [*keys, "_part"]
        self._placed = (
            repartition_for_fan_out(df, keys)
            .sortWithinPartitions(*keys)
            .hint("merge")
            .persist()
        )

    def __exit__(self, *error) -> None:
        if self._placed is not None:
            self._placed.unpersist()
