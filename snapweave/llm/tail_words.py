"""Training and scoring for a language model's tail: the rare words, which grow with the corpus.

Words are hash-partitioned into *blocks* of bounded size. Word vectors are never joined to the
texts. Instead, each occurrence is shuffled to its word's block along with its context ids, which
is all that training and scoring need. The occurrences from one chunk of texts for one block are
packed into a single row, a *packet*. Scoring produces one row of partial scores per packet, and
these are summed per chunk.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from snapweave.llm.documents import partition_by_group
from snapweave.llm.log_bilinear import (
    END,
    STORED,
    LogBilinear,
    TailBlock,
    stable_argsort,
    sum_rows,
)
from snapweave.llm.packed_ids import pack_ids, unpack_ids
from snapweave.llm.words import (
    Words,
    sizes_to_offsets,
    release_memory,
    struct_array,
    utf8_bytes,
)
from snapweave.operators.combine import union_all
from snapweave.operators.skew import (
    explode_salts,
    find_skewed_groups,
    hash_salt,
    with_salt_counts,
)
from snapweave.scratch import materialize

# Token id shared by all words outside the model's head vocabulary.
RARE = 1

# Additive smoothing constant for the base model's counts.
SMOOTHING = 0.1

PACKETS = """array<struct<
    block: int, chunk: bigint, n: int, words: string, around: binary, owners: binary
>>"""

_TRAINED_VECTORS_SCHEMA = (
    "block int, word string, count bigint, uses bigint, vectors binary"
)
_PARTIAL_SCORES_SCHEMA = "chunk bigint, block int, sums binary"
_SCORES_SCHEMA = "serial bigint, found bigint, gain double, tail_lift double"

# Partial scores for one text in a packet. ``owner`` is the offset from the chunk's first serial.
_SUMS_DTYPE = np.dtype(
    [("owner", "<i4"), ("found", "<i4"), ("gain", "<f8"), ("tail_lift", "<f8")]
)


class ModelTail(NamedTuple):
    """Tail vocabulary with each ``word``, its ``count`` and, once fitted, its ``vectors``.

    ``vectors`` is null for words that are too rare. Each of the ``blocks`` had about
    ``block_tokens`` occurrences in training.
    """

    words: DataFrame
    blocks: int
    block_tokens: int


def build_packets(
    words: Words,
    is_rare: np.ndarray,
    ids: np.ndarray,
    context_size: int,
    num_blocks: int,
    serials: np.ndarray,
) -> pa.ListArray:
    """Build packets for the rare words in a chunk of texts, attaching them all to the first text.

    ``serials`` must be ascending; the first is used as the ``chunk`` id. A packet's ``owners``
    holds the delta-encoded serial of the text that each word came from.
    """
    rare_words = words.values.filter(is_rare).cast(pa.string())
    hashes = np.fromiter(
        map(zlib.crc32, rare_words.cast(pa.binary()).to_numpy(False)), np.uint32
    )
    order = stable_argsort(hashes % num_blocks)
    block_ids, sizes = np.unique(hashes % num_blocks, return_counts=True)
    offsets = sizes_to_offsets(sizes)
    positions = np.flatnonzero(ids == RARE)[order, None]
    context_ids = np.pad(ids, context_size)[
        positions + np.delete(np.arange(2 * context_size, -1, -1), context_size)
    ]
    context_ids[:, context_size:] *= np.minimum.accumulate(
        context_ids[:, context_size:] != END, axis=1
    )
    owners = (serials - serials[0])[words.owners[is_rare][order]]
    deltas = np.diff(owners, prepend=0)
    deltas[offsets[:-1]] = owners[offsets[:-1]]
    packets = struct_array(
        block=block_ids.astype(np.int32),
        chunk=np.full(len(block_ids), serials[0]),
        n=sizes.astype(np.int32),
        words=pc.binary_join(
            pa.ListArray.from_arrays(offsets, rare_words.take(order)), " "
        ),
        around=pack_ids(context_ids.ravel(), 2 * context_size * sizes)[
            : len(block_ids)
        ],
        owners=pack_ids(deltas, sizes)[: len(block_ids)],
    )
    return pa.ListArray.from_arrays([0] + [len(block_ids)] * len(words.counts), packets)


def _group_words_and_packets(
    tail: ModelTail, texts: DataFrame
) -> tuple[GroupedData, bool]:
    """Group words and packets by block, and return whether any skewed block was split by salting."""
    packets = texts.select(F.inline("packets"))
    skewed_blocks = find_skewed_groups(
        packets, ["block"], 2 * tail.block_tokens, F.sum("n")
    )
    words = tail.words.withColumn("block", (F.crc32("word") % tail.blocks).cast("int"))
    packet_salt = hash_salt(["chunk"])
    salted = union_all(
        [
            with_salt_counts(words, ["block"], skewed_blocks).withColumn(
                "part", explode_salts()
            ),
            with_salt_counts(packets, ["block"], skewed_blocks).withColumn(
                "part", packet_salt
            ),
        ]
    )
    group_id = (F.col("part") * tail.blocks + F.col("block")).cast("int")
    rows = salted.withColumn("group", group_id).drop("part", "_parts", "block", "n")
    return partition_by_group(rows, tail.blocks), skewed_blocks is not None


class _BlockOccurrences(NamedTuple):
    """A block's ``words``, sorted by descending count, and their occurrences.

    ``members`` holds each occurrence's index in ``words``, or -1 if it is out of vocabulary.
    """

    words: pa.Table
    packets: pa.Table
    members: np.ndarray
    around: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _BlockOccurrences | None:
        """Unpack a block's rows, or return None if there are no occurrences."""
        words, packets = (
            rows.filter(rows[name].is_valid()) for name in ("word", "words")
        )
        if not len(packets):
            return None
        words = words.sort_by([("count", "descending"), ("word", "ascending")])
        tokens = pc.list_flatten(pc.split_pattern(packets["words"], " "))
        word_indices = (
            pc.index_in(tokens, words["word"].combine_chunks()).fill_null(-1).to_numpy()
        )
        context_ids = unpack_ids(packets["around"].combine_chunks()).reshape(
            len(word_indices), -1
        )
        return cls(words, packets, word_indices, context_ids)


def _numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    return utf8_bytes(vectors.combine_chunks())[0].view(STORED)


def _with_vectors(words: pa.Table, matrix: np.ndarray) -> pa.Table:
    rows = matrix.astype(STORED)
    packed = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    )
    return words.append_column("vectors", packed.cast(pa.binary()))


def _average_vectors(copies: pa.Table) -> pa.Table:
    """Average each word's vectors across the parts of a salted block, weighted by ``uses``."""
    word_indices = (
        copies["word"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    first_indices = np.unique(word_indices, return_index=True)[1]
    uses = copies["uses"].to_numpy()
    weights = (uses / np.bincount(word_indices, uses)[word_indices]).astype(np.float32)
    vectors = _numbers(copies["vectors"]).reshape(len(copies), -1)
    mean = sum_rows(word_indices, vectors * weights[:, None], len(first_indices))
    return _with_vectors(copies.drop_columns("vectors").take(first_indices), mean)


def fit_tail(
    tail: ModelTail,
    texts: DataFrame,
    load_head: Callable[[], LogBilinear],
    min_count: int,
) -> ModelTail:
    """Train vectors on the texts' ``packets`` for words with at least ``min_count`` occurrences.

    ``load_head`` is called inside a task to get the trained head model.
    """
    is_frequent = F.col("count") >= min_count
    num_blocks = tail.blocks

    def train_block(rows: pa.Table) -> pa.Table:
        if (occurrences := _BlockOccurrences.of(rows)) is None or not (
            in_vocab := occurrences.members >= 0
        ).any():
            return pa.table({})
        group_id = rows["group"][0].as_py()
        word_indices = occurrences.members[in_vocab]
        words = occurrences.words.select(["word", "count"])
        block = TailBlock(load_head(), RARE, words["count"].to_numpy() + SMOOTHING)
        vectors = block.learn(
            word_indices, occurrences.around[in_vocab], np.random.default_rng(group_id)
        )
        uses = np.bincount(word_indices, minlength=len(words))
        words = words.append_column(
            "block", [np.full(len(words), group_id % num_blocks, np.int32)]
        )
        release_memory()
        return _with_vectors(words.append_column("uses", [uses]), vectors).filter(
            uses > 0
        )

    groups, is_salted = _group_words_and_packets(
        tail._replace(words=tail.words.where(is_frequent)), texts
    )
    trained = groups.applyInArrow(train_block, _TRAINED_VECTORS_SCHEMA)
    if is_salted:
        trained = trained.groupBy("block").applyInArrow(
            _average_vectors, _TRAINED_VECTORS_SCHEMA
        )
    words = union_all([trained.drop("block", "uses"), tail.words.where(~is_frequent)])
    return tail._replace(words=materialize(words).rows)


def _aggregate_partial_scores(
    packets: pa.Table, block_id: int, **metrics: np.ndarray
) -> pa.Table:
    """Sum the per-occurrence ``metrics`` by text within each packet."""
    deltas = unpack_ids(packets["owners"].combine_chunks())
    sizes = pc.count_substring(packets["words"], " ").to_numpy() + 1
    offsets = sizes_to_offsets(sizes)
    prefix_sums = sizes_to_offsets(deltas)
    text_starts = np.union1d(np.flatnonzero(deltas), offsets[:-1])
    sums = np.empty(len(text_starts), _SUMS_DTYPE)
    sums["owner"] = (prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes))[
        text_starts
    ]
    for name, values in metrics.items():
        sums[name] = np.add.reduceat(values, text_starts, dtype=_SUMS_DTYPE[name])
    packed_sums = [
        part.tobytes()
        for part in np.split(sums, np.searchsorted(text_starts, offsets[1:-1]))
    ]
    block_ids = np.full(len(packed_sums), block_id, np.int32)
    return pa.table(
        {"chunk": packets["chunk"], "block": block_ids, "sums": packed_sums}
    )


def _merge_partial_scores(replies: pa.Table) -> pa.Table:
    """Sum one chunk's partial scores by text. There is at most one entry per word in the chunk."""
    sums = utf8_bytes(replies.sort_by("block")["sums"].combine_chunks())[0].view(
        _SUMS_DTYPE
    )
    owners = np.flatnonzero(np.bincount(sums["owner"]))
    totals = {
        name: np.bincount(sums["owner"], sums[name])[owners]
        for name in _SUMS_DTYPE.names[1:]
    }
    totals["found"] = totals["found"].astype(np.int64)
    return pa.table({"serial": owners + replies["chunk"][0].as_py(), **totals})


def compute_tail_scores(
    tail: ModelTail, texts: DataFrame, load_head: Callable[[], LogBilinear]
) -> DataFrame:
    """Score each ``serial`` in the ``packets``, relative to treating all tail words as unseen.

    ``found`` is the number of occurrences in the tail vocabulary, and ``gain`` is the log10 gain
    from their counts. ``tail_lift`` is the log10 lift of these words and of the tokens that have
    one in their context.
    """
    num_blocks = tail.blocks

    def score_block(rows: pa.Table) -> pa.Table:
        if (occurrences := _BlockOccurrences.of(rows)) is None:
            return pa.table({})
        words, packets, word_indices, context_ids = occurrences
        counts = words["count"].to_numpy()
        vectors = words["vectors"].drop_null()
        block = TailBlock(load_head(), RARE, counts[: len(vectors)] + SMOOTHING)
        vector_indices = np.where(word_indices < len(vectors), word_indices, -1)
        lifts = block.log_lifts(
            _numbers(vectors), vector_indices, context_ids
        ) / math.log(10)
        gains = np.log10(np.append(counts, 0) / SMOOTHING + 1)[word_indices]
        release_memory()
        block_id = rows["group"][0].as_py() % num_blocks
        return _aggregate_partial_scores(
            packets, block_id, found=word_indices >= 0, gain=gains, tail_lift=lifts
        )

    partial_scores = _group_words_and_packets(tail, texts)[0].applyInArrow(
        score_block, _PARTIAL_SCORES_SCHEMA
    )
    return partial_scores.groupBy("chunk").applyInArrow(
        _merge_partial_scores, _SCORES_SCHEMA
    )
