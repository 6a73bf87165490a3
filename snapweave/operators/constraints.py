"""Primary key and enum constraints, which databases enforce but Parquet files do not."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(
        operator.or_, (F.col(name).isNull() for name in columns), F.lit(False)
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` that are duplicated or contain nulls, with ``n_rows`` and ``has_null``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("has_null", _any_null(keys))
        .where((F.col("n_rows") > 1) | F.col("has_null"))
    )


def check_enum_domain(df: DataFrame, column: str, allowed: Collection) -> DataFrame:
    """Return ``bad_value`` and ``n_rows`` for each non-null ``column`` value not in ``allowed``."""
    return (
        df.where(~F.col(column).isin(list(allowed)))
        .groupBy(F.col(column).cast("string").alias("bad_value"))
        .agg(F.count("*").alias("n_rows"))
    )


def enforce_constraints(
    df: DataFrame,
    *,
    unique: Sequence[str] = (),
    required: Sequence[str] = (),
    labels: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Return the same rows with lazy checks that fail the job on the first constraint violation.

    Validating within the write job avoids a second pass or a cache. No shuffle is needed if the
    input is already partitioned by a subset of ``unique``.
    """
    columns = df.columns
    rules = [(_any_null(required), "null in key", required)]
    for name, allowed in (labels or {}).items():
        rules.append((~F.col(name).isin(list(allowed)), "unexpected value", [name]))
    if unique:
        key_window = Window.partitionBy(*unique).orderBy(*unique)
        df = df.withColumn("_copy", F.row_number().over(key_window))
        rules.append((F.col("_copy") > 1, "repeated key", unique))

    is_valid = F.lit(True)
    for is_violated, message, error_cols in reversed(rules):
        values = F.to_json(F.struct(*error_cols), {"ignoreNullFields": "false"})
        error = F.raise_error(F.concat(F.lit(f"{message} "), values))
        is_valid = F.when(is_violated, error).otherwise(is_valid)
    return df.where(is_valid).select(*columns)
