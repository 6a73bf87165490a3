"""Mix sources to target weights by upsampling and downsampling their documents.

Uses only the DataFrame API. The mixing plan is itself a DataFrame, so it scales to any number of
sources; as long as the plan is small, the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapweave.functions.numbers import sum_where
from snapweave.llm.documents import (
    join_annotations,
    uniform,
    normalized_text,
    word_count,
)
from snapweave.operators.skew import lookup_join
from snapweave.scratch import materialize


def source_sizes(documents: DataFrame) -> DataFrame:
    """Return the word count per ``source`` as ``source_size``. Null counts as its own source."""
    return documents.groupBy("source").agg(F.sum(word_count()).alias("source_size"))


def with_cycling_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column, assigning ``weights`` round-robin to the sorted sources.

    Sources are sorted by code point, nulls last. Rows are numbered within each range partition, so
    only per-partition summaries pass through the global window.
    """
    ordered = sources.orderBy(F.asc_nulls_last("source")).select(
        F.struct("*").alias("row"),
        F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = materialize(ordered)
    partition_stats = numbered.rows.groupBy("range").agg(
        F.count("*").alias("n"), F.min("serial").alias("low")
    )
    offset = F.sum("n").over(Window.orderBy("range")) - F.col("n") - F.col("low")
    partition_offsets = partition_stats.select("range", offset.alias("shift"))
    weight_index = ((F.col("serial") + F.col("shift")) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    joined = lookup_join(numbered.rows, partition_offsets, ["range"], sized_by=numbered)
    return joined.select(F.col("row").withField("weight", weight).alias("row")).select(
        "row.*"
    )


def plan_mix(sources: DataFrame, scale: float, max_repeats: float) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``target`` word count and sampling ``rate``.

    ``sources`` has one row per source. A budget of ``scale`` times their total size is allocated in
    proportion to ``weight``. Each target is capped at ``max_repeats`` times its source's size, and
    the excess is redistributed until no target exceeds its cap. A source with no words or without
    a positive weight gets a target of 0.
    """
    if scale < 0 or max_repeats <= 0:
        raise ValueError("need scale >= 0 and max_repeats > 0")
    size = F.col("source_size")
    weight = F.col("weight")
    clamped_weight = F.greatest(weight.cast("double"), F.lit(0.0)).alias("weight")
    materialized = materialize(
        sources.select("source", size, clamped_weight), total=F.sum(size)
    )
    budget = scale * (materialized.figures["total"] or 0)
    cap = size * float(max_repeats)

    # Water-filling: each iteration caps at least one more source, or is the last.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * weight
        num_capped, capped_words, uncapped_weight = materialized.rows.agg(
            F.count_if(is_capped),
            sum_where(is_capped, cap),
            sum_where(~is_capped, weight),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(cap, words_per_weight * weight)
    rate = F.zeroifnull(F.try_divide(target, size))
    return materialized.rows.select(
        "source", size, target.alias("target"), rate.alias("rate")
    )


def mix_documents(
    documents: DataFrame, plan: DataFrame, seed: int = 0, keep_unused: bool = False
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    Adds the source's ``plan`` columns, the number of ``copies`` and a 1-based ``copy`` index. The
    extra copy is decided by a hash of ``seed``, id and text, so sampling is deterministic and
    duplicate rows are treated identically. Each source meets its target word count in expectation.
    Sources missing from the plan are dropped. With ``keep_unused``, a document that would be
    dropped appears once, with a null ``copy``.

    A null or empty text has no words but is sampled like any other. All other columns are
    preserved; empty input yields empty output.
    """
    join_key = F.struct(F.col("source").cast("string").alias("name"))
    joined = join_annotations(
        documents, join_key, plan.withColumn("key", join_key).drop("source")
    )
    rate = F.col("rate")
    has_extra = uniform(F.lit(seed), "doc_id", normalized_text()) < rate - F.floor(rate)
    with_copies = joined.withColumn(
        "copies", F.zeroifnull(F.floor(rate) + has_extra.cast("int"))
    )
    copies = F.col("copies")
    explode_fn = F.explode_outer if keep_unused else F.explode
    return with_copies.withColumn(
        "copy", explode_fn(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )
