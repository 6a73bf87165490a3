"""Working on texts inside tasks, a few megabytes at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.llm.documents import normalized_text

# Working arrays are many times the size of their texts, so a whole Arrow batch is too much.
CHUNK_BYTES = 1 << 20

# Longer words are never put in a vocabulary that is sent to every task, which bounds its size.
MAX_VOCAB_WORD_LENGTH = 64

# What lies before the next white space if that is near, and otherwise the rest of a character.
_SPLIT_BOUNDARY_PATTERN = re.compile(rb"\S{0,4096}(?=\s)|[\x80-\xbf]*")


class Words(NamedTuple):
    """The words of several texts in order, the text that each is from, and each text's number."""

    values: pa.Array
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    filled = pc.not_equal(pc.binary_length(parts.flatten()), 0)
    owners = pc.list_parent_indices(parts).filter(filled).to_numpy()
    return Words(
        parts.flatten().filter(filled),
        owners,
        np.bincount(owners, minlength=len(texts)),
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets from 0 to the total between which each one lies."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some adjoining stretches starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of some adjoining stretches."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of two arrays of 31-bit numbers from 0, in order of appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``pair_codes`` in ascending order. Sorting takes a fraction of a hash table's memory."""
    pairs = first.astype(np.int64) << 32 | second
    order = np.argsort(pairs)
    ranks = np.zeros(len(pairs), np.int32)
    pairs = pairs[order]
    ranks[order[1:]] = np.cumsum(pairs[1:] != pairs[:-1], dtype=np.int32)
    return ranks


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into stretches that hold at most ``limit`` in all beside their last item."""
    stretch = sizes_to_offsets(sizes)[:-1] // limit
    cuts = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(cuts) if start < end]


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Stretches of whole texts with about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def sections(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> tuple[list[pa.Array], np.ndarray]:
    """Cut texts about every ``limit`` bytes, between words if possible. Nothing is left out.

    Returns the sections in chunks of about that size, and the number of each text's first one.
    """
    data, offsets = utf8_bytes(texts)
    cuts = [
        cut
        for long in np.flatnonzero(np.diff(offsets) > limit)
        for near in range(offsets[long] + limit, offsets[long + 1], limit)
        if (
            cut := _SPLIT_BOUNDARY_PATTERN.match(
                data.data, near, offsets[long + 1]
            ).end()
        )
        < offsets[long + 1]
    ]
    bounds = np.sort(np.append(offsets, np.array(cuts, np.int64)))
    parts = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )
    chunks = [parts[chunk].cast(pa.string()) for chunk in text_slices(parts, limit)]
    return chunks, np.arange(len(texts)) + np.searchsorted(cuts, offsets[:-1])


def release_memory() -> None:
    """Hand freed memory back to the system.

    Arrow and the C library each keep theirs for later. A worker outlives its task and goes on to
    other kinds of work, so it would come to hold the peaks of both at once.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    function: Callable[..., pa.Array],
    result_type: str,
    *others: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column that ``function`` computes from chunks of the ``text`` and of ``others``."""

    def on_batch(*columns: pa.Array) -> pa.Array:
        parts = text_slices(columns[0], chunk_bytes)
        results = [function(*(column[part] for column in columns)) for part in parts]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(on_batch, result_type)(normalized_text(), *others)


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.record_batch(fields).to_struct_array()


def count_words(documents: DataFrame, group: Column) -> DataFrame:
    """The exact ``count`` of each ``word``, with A to Z in lower case, in each ``group``.

    Words are counted per chunk and again per task before they are shuffled.
    """

    def per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["group"].dictionary_encode(null_encoding="encode")
            for index, name in enumerate(groups.dictionary):
                texts = batch["text"].filter(pc.equal(groups.indices, index))
                for part in text_slices(texts, 8 * CHUNK_BYTES):
                    tally = split_words(
                        pc.ascii_lower(texts[part])
                    ).values.value_counts()
                    columns = [pa.repeat(name, len(tally)), *tally.flatten()]
                    yield pa.record_batch(columns, ["group", "word", "count"])
            release_memory()

    return (
        documents.select(
            group.cast("string").alias("group"), normalized_text().alias("text")
        )
        .mapInArrow(per_chunk, "group string, word string, count bigint")
        .groupBy("group", "word")
        .agg(F.sum("count").alias("count"))
    )
