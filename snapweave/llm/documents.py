"""Column expressions and joins shared by all corpus operators."""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from snapweave.operators.skew import (
    repartition_for_fan_out,
    find_skewed_groups,
    lookup_join,
    with_salt_counts,
)
from snapweave.scratch import MaterializedResult
from snapweave.settings import get_shuffle_partitions

# Only ASCII whitespace separates words.
WHITESPACE = " \t\n\v\f\r"

# A group takes seconds to process. Capping groups per task limits a task retry to minutes.
GROUPS_PER_TASK = 32

# This many copies of a row share a salt, so the few created by source mixing stay co-located.
COPIES_PER_SALT = 4

_COPIES_PER_RANGE = 4096


def normalized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this is independent of the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return F.regexp_count(normalized_text(), F.lit(f"[^{WHITESPACE}]+")).cast("bigint")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def document_key() -> Column:
    """Build a non-null document key that sorts by ``doc_id`` with nulls last."""
    fields = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(normalized_text()))
    # Match the type read back from Parquet, so joins add no implicit cast that hides the join keys.
    return fields.cast("struct<no_id: boolean, doc_id: bigint, digest: bigint>")


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index. Duplicates are counted and regenerated to avoid skew."""
    range_start = F.col("first")
    last_index = F.col("count") - 1
    range_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RANGE)))
    ranges = df.groupBy(*df.columns).count().withColumn("first", range_starts)
    copy_index = F.explode(
        F.sequence(
            range_start, F.least(range_start + (_COPIES_PER_RANGE - 1), last_index)
        )
    )
    return repartition_for_fan_out(ranges, ranges.columns).select(
        *df.columns, copy_index.alias("copy")
    )


def distribute_texts(documents: DataFrame, num_groups: int) -> DataFrame:
    """Return ``doc_id`` and ``text`` with a hash (``draw``) and a uniform zero-based ``group``.

    Duplicate rows are salted in batches of ``COPIES_PER_SALT``, with the first batch unsalted. The
    result depends only on the input rows, and only ids that exceed one batch need copy indexes.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), normalized_text().alias("text")
    )
    indexed = texts.withColumn("copy", F.lit(0))
    if (
        skewed_ids := find_skewed_groups(texts, ["doc_id"], COPIES_PER_SALT)
    ) is not None:
        annotated = with_salt_counts(indexed, ["doc_id"], skewed_ids)
        is_skewed = F.col("_parts") > 1
        skewed_rows = _with_copy_numbers(
            annotated.where(is_skewed).select("doc_id", "text")
        )
        indexed = skewed_rows.unionByName(annotated.where(~is_skewed).drop("_parts"))
    salt = F.nullifzero(F.floor(F.col("copy") / COPIES_PER_SALT))
    hashed = indexed.select(
        "doc_id", "text", F.xxhash64("doc_id", "text", salt).alias("draw")
    )
    return hashed.withColumn("group", F.pmod("draw", F.lit(num_groups)).cast("int"))


def partition_by_group(df: DataFrame, num_groups: int) -> GroupedData:
    """Repartition and group by ``group``, sizing the shuffle for ``num_groups`` consecutive ids.

    Groups are assigned to partitions round-robin, since hash partitioning would cause skew.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(num_groups / GROUPS_PER_TASK)
    )
    return df.repartitionById(num_partitions, "group").groupBy("group")


def wrap_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def join_annotations(
    df: DataFrame,
    key: Column,
    annotations_df: DataFrame,
    sized_by: MaterializedResult | None = None,
) -> DataFrame:
    """Left join ``annotations_df``, which has at most one row per ``key``, onto ``df``.

    Skewed keys are salted. ``sized_by`` is an optional materialized table used to count the keys.
    """
    annotation_cols = [name for name in annotations_df.columns if name != "key"]
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in df.drop(*annotation_cols).columns
    ]
    joined = lookup_join(
        wrap_rows(df, key), annotations_df, ["key"], "left", sized_by=sized_by
    )
    return joined.select(*passthrough_cols, *annotation_cols)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def apply_preserving_columns(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return its rows and text with exactly the columns of ``documents``.

    Only ``doc_id``, ``text`` and ``source`` are exposed, so it cannot overwrite other columns.
    """
    input_cols = [
        name for name in documents.columns if name in ("doc_id", "text", "source")
    ]
    result = operator(documents.select(*input_cols, F.struct("*").alias("original")))
    updated_row = F.col("original").withField("text", F.col("text"))
    return result.select(updated_row.alias("row")).select("row.*")
