"""Jobs that run each corpus operator on a full source table and return a report.

The source directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``,
``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapweave.llm.documents import ascii_lower, held_out, normalized_text, word_count
from snapweave.llm.exact_dedup import exact_duplicate_groups
from snapweave.llm.language_model import fit_and_score
from snapweave.llm.lexical_index import build_index
from snapweave.llm.lexical_search import search
from snapweave.llm.line_dedup import dedup_lines
from snapweave.llm.mixing import (
    mix_documents,
    plan_mix,
    source_sizes,
    with_cycling_weights,
)
from snapweave.llm.packing import pack_documents
from snapweave.llm.periodic_runs import find_periodic_runs
from snapweave.llm.quality_classifier import (
    AttentionModel,
    fit_quality_model,
    score_quality,
)
from snapweave.llm.quality_rules import apply_quality_rules, fit_language_profiles
from snapweave.llm.sharding import rendezvous_shard, write_shards
from snapweave.llm.simhash import near_duplicate_groups
from snapweave.llm.url_filter import ALLOW, BLOCK, extract_aliases, classify_urls
from snapweave.llm.vector_search import quantize, top_k
from snapweave.scratch import ScratchFolder
from snapweave.sources.raw import source_path

QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3

VECTOR_SCALE = 256
QUERY_SPACING = 50
NEIGHBOURS = 5

URL_RULES = (
    {"action": ALLOW, "host": "org", "path": "/"},
    {"action": BLOCK, "host": "example.org", "path": "/es/"},
    {"action": BLOCK, "host": "example.org", "path": "/en/1"},
    {"action": ALLOW, "host": "com", "path": "/fr/"},
    {"action": BLOCK, "host": "com", "path": "/de/"},
)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_REPEATS = 2

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

LANGUAGE_MODEL_FOLDS = 10

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1

MATCHES_PER_ITEM = 50


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table with all of its columns."""
    return spark.read.parquet(source_path(source_dir, table))


def quality_model(spark: SparkSession, source_dir: str) -> AttentionModel:
    """Train the classifier on the ``quality`` labels, excluding the held-out fold."""
    labels = read_table(spark, source_dir, "labels").where(~held_out(QUALITY_FOLDS))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_quality_model(read_table(spark, source_dir, "documents"), labels)


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Compute each source's target size, assigning ``SOURCE_WEIGHTS`` round-robin."""
    sources = with_cycling_weights(source_sizes(documents), SOURCE_WEIGHTS)
    return plan_mix(sources, MIX_SCALE, MAX_REPEATS)


def tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(directory, TOKENIZER_FILE)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the held-out labels."""
    documents = read_table(spark, source_dir, "documents")
    return score_quality(documents, quality_model(spark, source_dir)).select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; report line counts and a hash of the remaining text."""
    return dedup_lines(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("bigint").alias("n_dropped"),
        F.sha2(normalized_text(), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        quantize(F.col("embedding"), VECTOR_SCALE).alias("vector"),
    )
    queries = vectors.where(F.col("id") % QUERY_SPACING == 0)
    return top_k(queries, vectors, NEIGHBOURS).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` and the aliases that the pages declare."""
    pages = read_table(spark, source_dir, "pages")
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    classified = classify_urls(pages, rules, extract_aliases(pages))
    return classified.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", fingerprint, "component_id", "component_size")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words ``taken`` from each document.

    Every input row is reported, including duplicates, so ``taken`` sums to the mix's word count.
    """
    documents = read_table(spark, source_dir, "documents")
    with_size = documents.withColumn("size", word_count())
    copy_number = F.zeroifnull("copy")
    return (
        mix_documents(with_size, build_mix_plan(documents), keep_unused=True)
        .where(copy_number == F.col("copies"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * copy_number).alias("taken"),
        )
    )


def document_shards(
    spark: SparkSession, source_dir: str, *, path: str | None = None
) -> DataFrame:
    """Write the documents to equally weighted shards and report their shard assignments.

    ``path`` defaults to a scratch directory. ``law`` records that assignment depends only on the
    key, and ``grown_shard`` is the document's assignment if one more shard were added.
    """
    path = path or f"{ScratchFolder(spark).path}/shards"
    sharded = write_shards(
        read_table(spark, source_dir, "documents"), path, [1] * SHARDS
    )
    return sharded.select(
        "doc_id",
        (
            F.octet_length(normalized_text()).cast("bigint") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(normalized_text()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard("doc_id", [1] * (SHARDS + 1)).alias("grown_shard"),
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using language profiles fitted on the corpus."""
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return apply_quality_rules(documents, fit_language_profiles(documents)).drop(
        "text", "lang"
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a language model trained without the held-out fold."""
    documents = read_table(spark, source_dir, "documents")
    model, scored = fit_and_score(documents, held_out(LANGUAGE_MODEL_FOLDS))
    return scored.select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.head.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences; report each piece's position and token id checksum."""
    documents = read_table(spark, source_dir, "documents")
    pieces = pack_documents(documents, tokenizer_path(tokenizer_dir), END_ID)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's text hash and the maximum id in its exact-duplicate group."""
    groups = exact_duplicate_groups(read_table(spark, source_dir, "documents"))
    digest = F.sha2(ascii_lower(normalized_text()), 256).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the documents for each benchmark item to detect possible benchmark contamination."""
    index = build_index(read_table(spark, source_dir, "documents"))
    items = read_table(spark, source_dir, "benchmark")
    queries = items.select(F.col("item_id").alias("query_id"), "text")
    return search(index, queries, MATCHES_PER_ITEM).withColumnRenamed(
        "query_id", "item_id"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and run and collapsed-text hashes.

    Ties for the longest run are broken by smallest start, then smallest period.
    """
    fields = ("start", "length", "period")

    def format_run(run: Column) -> Column:
        return F.concat(F.concat_ws(",", *(run[name] for name in fields)), F.lit("\n"))

    by_length = F.transform(
        "runs", lambda run: F.struct(-run["length"], run.alias("run"))
    )
    longest = F.array_min(by_length)["run"]
    return (
        find_periodic_runs(documents)
        .select("doc_id", "runs", "collapsed", longest.alias("longest"))
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def periodic_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report where each document repeats a sequence of words four or more times in a row."""
    return run_report(read_table(spark, source_dir, "documents"))


JOBS = (
    quality_scores,
    deduplicated_lines,
    nearest_embeddings,
    url_verdicts,
    near_duplicates,
    source_mix,
    document_shards,
    rule_verdicts,
    language_model_scores,
    packed_pieces,
    exact_duplicates,
    benchmark_matches,
    periodic_runs,
)
