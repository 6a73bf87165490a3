"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full-window chunks and a remainder.
Chunks are placed longest first, each into the open sequence with the least capacity that fits it.

Documents are hash-partitioned into pools of a few thousand, each tokenized and packed in one task.
A pool is a representative sample of document lengths, so it packs about as efficiently as the whole
corpus would. Text is shuffled once; token ids, which are larger, are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapweave.functions.arrays import collect_in_order
from snapweave.llm.documents import partition_by_group, distribute_texts
from snapweave.llm.tokenizing import TextEncoder
from snapweave.llm.words import positions_within_segments, release_memory, slice_by_size

WINDOW = 2048

# Token ids are stored as little-endian uint32, the format that trainers memory-map.
ID_TYPE = np.dtype("<u4")

# Per-document overhead added to the text size, so empty documents also count towards pool size.
_ROW_BYTES = 64

_IDS_PER_BATCH = 1 << 18

_PIECE_COLUMNS = """
    doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint,
    offset bigint
"""


class _OpenSequences:
    """Open sequences indexed by remaining capacity, with a segment tree for best-fit lookups."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and its capacity, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, window: int, keep_separate: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence index and offset. Ties are placed in input order.

    A chunk flagged in ``keep_separate`` never shares a sequence with the most recently placed
    unflagged chunk, or with any chunk placed between the two.
    """
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_sequences = _OpenSequences(window)
    num_sequences = 0
    excluded = []
    for chunk in np.argsort(-lengths, kind="stable").tolist():
        while excluded and (keep_separate is None or not keep_separate[chunk]):
            open_sequences.add(*excluded.pop())
        length = int(lengths[chunk])
        sequence, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence + 1)
        sequences[chunk], offsets[chunk] = sequence, window - capacity
        if capacity > length:
            excluded.append((sequence, capacity - length))
    return sequences, offsets


def _pack_pool(
    pool: pa.Table, encoder: TextEncoder, end_id: int, window: int
) -> pa.Table:
    release_memory()
    pool = pool.sort_by("draw")
    doc_tokens, packed = np.empty(len(pool), np.int64), []
    for row, ids in enumerate(encoder.encode(pool["text"].combine_chunks())):
        ids = np.append(ids, end_id).astype(ID_TYPE)
        packed += (
            ids[start : start + window].tobytes()
            for start in range(0, len(ids), window)
        )
        doc_tokens[row] = len(ids)
    num_chunks = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), num_chunks)
    starts = positions_within_segments(num_chunks) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    # Copies that share a draw have equal lengths, so they would be packed together unless separated.
    copy_indices = positions_within_segments(
        np.unique(pool["draw"], return_counts=True)[1]
    )
    sequences, offsets = best_fit_decreasing(
        lengths, window, copy_indices[doc_indices] > 0
    )
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": pa.chunked_array(
                packed[batch] for batch in slice_by_size(lengths, _IDS_PER_BATCH)
            ),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": (pool["group"][0].as_py() << 32) + sequences,
            "offset": offsets,
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    pool_bytes: int = 12 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the tokens into sequences of ``window`` ids.

    Returns one row per chunk: ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens,
    its ``length`` and ``ids``, and its ``offset`` within ``sequence_id``. Chunks are contiguous from
    offset 0, and sequence ids are unique but not consecutive. Other columns are dropped.

    An empty text yields one chunk containing only ``end_id``. Duplicate rows are all packed, and
    the few copies produced by mixing go to different sequences. The result depends on the input
    rows and ``pool_bytes`` (the text size per pool), but not on the cluster configuration.
    """
    if window < 1:
        raise ValueError("window must be positive")
    encoder = TextEncoder.from_file(tokenizer_path)
    doc_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint") + _ROW_BYTES
    num_pools = math.ceil(
        (documents.agg(F.sum(doc_bytes)).first()[0] or 1) / pool_bytes
    )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, encoder, end_id, window)

    return partition_by_group(
        distribute_texts(documents, num_pools), num_pools
    ).applyInArrow(pack, _PIECE_COLUMNS)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``: ``n_tokens``, ``ids`` and ``offsets``.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    n_tokens = F.sum("length")
    token_ids = F.aggregate(
        collect_in_order("ids", "offset"), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    num_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)
        * ID_TYPE.itemsize
    )
    padded = F.rpad(
        token_ids, num_bytes.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return chunks.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"),
        padded.alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )
