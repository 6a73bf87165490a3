"""Helpers for creating, unioning and joining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapweave.operators.constraints import enforce_constraints


def literal_rows(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner or left-sided join on shared key names, keeping the left key columns.

    ``where`` is an additional join condition. ``match_nulls`` enables null-safe key equality.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec that hashes the ``by`` columns into ``count`` buckets."""

    by: tuple[str, ...]
    count: int

    def place(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if already bucketed."""
        return rows.repartition(self.count, *self.by)

    def full_join(
        self, keys: Sequence[str], left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Perform a bucketed full outer join on unique ``keys``. Keys not in ``by`` may be null."""
        left, right = (
            enforce_constraints(self.place(side), unique=keys) for side in (left, right)
        )
        aliases = {key: f"_right_{key}" for key in keys}

        def match_key(key: str, alias: str) -> Column:
            equal = F.col(key) == F.col(alias)
            # Avoid eqNullSafe: Spark would treat it as a join key and shuffle both sides by it.
            return (
                equal
                if key in self.by
                else F.coalesce(equal, F.isnull(key) & F.isnull(alias))
            )

        conditions = [match_key(*pair) for pair in aliases.items()]
        joined = left.join(right.withColumnsRenamed(aliases), conditions, "full")
        coalesced_keys = {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        return joined.withColumns(coalesced_keys).drop(*aliases.values())


def align_by_key(
    keys: Sequence[str], buckets: Buckets | None = None, **sides: DataFrame
) -> DataFrame:
    """Return one row per key, with each side's non-key columns in a struct named after that side.

    The struct is null if the key is missing from that side. Null keys match, and duplicate keys
    within a side fail the job. This is equivalent to a full outer join, but the result stays
    partitioned by ``keys``. A native full outer join loses its output partitioning, so the primary
    key check would shuffle the whole snapshot again.

    With ``buckets`` on a subset of the keys, two sides are joined by bucket, and a side already
    bucketed that way is not shuffled. Input keys are validated, so the result needs no check.
    """
    packed = [
        df.select(
            *keys, F.struct(*(c for c in df.columns if c not in keys)).alias(side)
        )
        for side, df in sides.items()
    ]
    if buckets is not None:
        return buckets.full_join(keys, *packed)
    agg_exprs = [
        F.when(
            F.count(side) > 1,
            F.raise_error(f"the {side} rows repeat a key of {list(keys)}"),
        )
        .otherwise(F.first(side, ignorenulls=True))
        .alias(side)
        for side in sides
    ]
    # Keys are unique per side, so partial aggregation before the shuffle would only add a sort.
    return union_all(packed).repartition(*keys).groupBy(*keys).agg(*agg_exprs)
