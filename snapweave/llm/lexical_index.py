"""An inverted index of a corpus, stored as a Parquet table.

Each task splits its documents into *segments* of a few megabytes and indexes them locally, so
building the index needs no shuffle. A term produces at most one row per segment, even if it occurs
in every document.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snapweave.llm.documents import normalized_text
from snapweave.llm.words import (
    Words,
    sizes_to_offsets,
    release_memory,
    split_words,
    text_slices,
    utf8_bytes,
)
from snapweave.scratch import ScratchFolder

SEGMENT_BYTES = 8 << 20

# Each row is a term's posting list in one segment: the segment-local numbers of the df documents
# that contain it, and its frequency in each. One extra row per segment has a null term and stores
# the ids and lengths (in terms) of all the segment's documents.
_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "df": pa.int64(),
        "numbers": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "n_terms": pa.int64(),
    }
)

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into ASCII-lowercased terms."""
    data, offsets = utf8_bytes(texts)
    buffers = map(
        pa.py_buffer, (offsets, data.tobytes().translate(_NORMALIZATION_TABLE))
    )
    return split_words(
        pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(pa.string())
    )


def _make_record_batch(
    n_rows: int, **columns: np.ndarray | pa.Array | list
) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(n_rows, f.type)) for f in _SCHEMA], _SCHEMA
    )


def _build_segment(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one segment's index rows, using its first document's ``position`` as the segment id."""
    segment_id = documents["position"][0]
    terms = split_terms(documents["text"])
    yield _make_record_batch(
        1,
        segment=[segment_id],
        df=[np.count_nonzero(terms.counts)],
        counts=[terms.counts.astype(np.int32)],
        doc_ids=pa.ListArray.from_arrays([0, len(documents)], documents["doc_id"]),
        n_terms=[len(terms.values)],
    )
    encoded_terms = terms.values.dictionary_encode()
    occurrences = encoded_terms.indices.to_numpy().astype(np.int64) << 32 | terms.owners
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    doc_freqs = np.bincount(postings >> 32)
    yield _make_record_batch(
        len(doc_freqs),
        segment=pa.repeat(segment_id, len(doc_freqs)),
        term=encoded_terms.dictionary,
        df=doc_freqs,
        numbers=pa.ListArray.from_arrays(
            sizes_to_offsets(doc_freqs), postings.astype(np.int32)
        ),
        counts=pa.ListArray.from_arrays(
            sizes_to_offsets(doc_freqs), term_freqs.astype(np.int32)
        ),
    )


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index.

    ``n_documents`` counts documents with at least one term; ``n_terms`` counts term occurrences.
    """

    postings: DataFrame
    segments: DataFrame
    n_segments: int
    n_documents: int
    n_terms: int


def open_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the index that ``build_index`` wrote to ``path``."""
    index_df = spark.read.parquet(path)
    segments = index_df.where(F.col("term").isNull())
    totals = segments.agg(F.count("*"), F.sum("df"), F.sum("n_terms")).first()
    return LexicalIndex(
        index_df.where(F.col("term").isNotNull()).select(
            "segment", "term", "df", "numbers", "counts"
        ),
        segments.select("segment", "counts", "doc_ids"),
        *(total or 0 for total in totals),
    )


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> LexicalIndex:
    """Write an index of all terms to the new directory ``path`` (default: a scratch directory).

    Each row is indexed as a document, including duplicates and rows with a null id. Null or empty
    texts have no terms, and long texts are not truncated. Columns other than ``doc_id`` and
    ``text`` are ignored. An empty input produces an index that matches nothing.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], segment_bytes):
                yield from _build_segment(batch[part])
            release_memory()

    spark = documents.sparkSession
    path = path or f"{ScratchFolder(spark).path}/index"
    texts = documents.select(
        F.monotonically_increasing_id().alias("position"),
        F.col("doc_id").cast("bigint"),
        normalized_text().alias("text"),
    )
    texts.mapInArrow(index_partition, from_arrow_schema(_SCHEMA)).write.parquet(path)
    return open_index(spark, path)
