"""Deterministic deduplication by key, independent of input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.functions import alias_columns
from snapweave.functions.ordering import nulls_last


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by`` and then the other columns, nulls last.

    ``aggs`` are additional aggregates over all rows for the key. Also supports streaming input,
    where a later row updates the result if it sorts first.
    """
    sort_cols = [
        *order_by,
        *(c for c in df.columns if c not in keys and c not in order_by),
    ]
    min_row = F.min(nulls_last(*sort_cols)).alias("_least")
    output_cols = [c if c in keys else F.col("_least")[c].alias(c) for c in df.columns]
    return (
        df.groupBy(*keys).agg(min_row, *alias_columns(aggs)).select(*output_cols, *aggs)
    )


def dedupe_with_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``dedupe_by_key``, adding total (``n_rows``) and distinct (``n_versions``) counts."""
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    deduped = dedupe_by_key(
        versions, keys, n_rows=F.sum("_copies"), n_versions=F.count("*")
    )
    return deduped.drop("_copies")
