"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. All but
the last return the same columns as ``docs``. Intermediate results are materialized as Parquet, so
losing an executor only requires recomputing part of one stage.

In every stage, null text is treated as empty, text is never truncated, null ids sort last, and
empty input produces empty output. Extra columns pass through unchanged until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm import jobs
from snapweave.llm.documents import apply_preserving_columns
from snapweave.llm.line_dedup import dedup_lines
from snapweave.llm.mixing import mix_documents
from snapweave.llm.packing import pack_documents
from snapweave.llm.quality_classifier import score_quality
from snapweave.llm.simhash import drop_near_duplicates
from snapweave.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the source tables.

    Each row is scored on its text only. If there are no training labels, all rows are kept.
    """
    model = jobs.quality_model(spark, sf_dir)

    def filter_by_quality(df: DataFrame) -> DataFrame:
        scored = score_quality(df, model)
        return scored.where(scored["score"] >= jobs.QUALITY_THRESHOLD)

    return apply_preserving_columns(docs, filter_by_quality)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id.

    Rows are kept even if all their lines are removed. ``n_chars`` is updated to the new length.
    """
    deduped = apply_preserving_columns(docs, dedup_lines)
    if "n_chars" not in docs.columns:
        return deduped
    length = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return deduped.withColumn("n_chars", length)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts with no words form a single cluster. Identical rows are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights.

    Copies keep their id. A null source is treated as a separate source and sorts last.
    """
    plan = jobs.build_mix_plan(docs)
    return apply_preserving_columns(docs, lambda df: mix_documents(df, plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning the segments with their ids and positions.

    Every copy of a document is packed. Empty text produces only the end-of-text token.
    """
    return pack_documents(docs, jobs.tokenizer_path(), jobs.END_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES[:-1]:
        previous_checkpoint = checkpoint
        checkpoint = materialize(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
