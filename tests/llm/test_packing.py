"""Test token IDs against the tokenizer, bin packing against a linear search, and the round trip."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapweave.llm import jobs
from snapweave.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from snapweave.llm.tokenizing import TextEncoder
from tests.compare import collect_sorted, count_shuffles
from tests.llm import corpus


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def expected_pieces(
    documents: list[tuple[int | None, list[int]]], window: int
) -> Counter:
    return Counter(
        (doc_id, start, len(chunk), np.array(chunk, "<u4").tobytes(), len(ids))
        for doc_id, ids in documents
        for start in range(0, len(ids), window)
        for chunk in [ids[start : start + window]]
    )


def sequence_lengths(chunks: list[tuple], window: int) -> list[int]:
    """Return each sequence's token count, asserting its chunks are contiguous and fit the window."""
    token_counts = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-2:]
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= window
    return list(token_counts.values())


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(window):
    lengths = np.random.default_rng(window).integers(1, window + 1, 400)
    remaining_capacities, expected_offsets = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        capacity = min(
            (capacity for capacity in remaining_capacities if capacity >= lengths[i]),
            default=window,
        )
        if capacity < window:
            remaining_capacities.remove(capacity)
        remaining_capacities.append(capacity - lengths[i])
        expected_offsets[i] = window - capacity
    sequence_ids, offsets = best_fit_decreasing(lengths, window)
    assert dict(enumerate(offsets)) == expected_offsets
    assert sorted(window - np.bincount(sequence_ids, lengths)) == sorted(
        remaining_capacities
    )


@pytest.mark.parametrize(
    ("name", "fast"), [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_encoder_matches_tokenizer_on_random_edge_case_texts(name, fast):
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
    ]
    parts += [
        "\u3000",
        "'s",
        "'ll",
        "'",
        "the",
        "The",
        "é",
        "à",
        "e\u0301",
        "٣",
        "42",
        "!?",
        "日本",
    ]
    parts += [
        "🙂",
        "\U00031350",
        "\U000e0fff",
        "\ua7cb",
        "<|endoftext|>",
        "<|",
        "ab" * 600,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    path = str(Path(jobs.tokenizer_path()).with_stem(name))
    encoder = TextEncoder.from_file(path)
    tokenizer = Tokenizer.from_file(path)
    assert (encoder.ids_by_bytes is not None) == fast
    for batch in (texts, [""], ["a"]):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(batch))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_packs_edge_case_rows_across_multiple_pools(strained_spark, ids_of):
    rows = corpus.edge_case_rows() + [(5, "the same row", None, None)] * 20
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(strained_spark, rows), "start", "ids", "offset"
    )
    chunks = collect_sorted(
        pack_documents(
            docs_df, jobs.tokenizer_path(), 1, window=100, pool_bytes=100_000
        )
    )
    expected = expected_pieces([(row[0], ids_of(row[1])) for row in rows], 100)
    assert Counter(chunk[:5] for chunk in chunks) == expected
    assert len({chunk[5] >> 32 for chunk in chunks}) > 1
    assert np.mean(sequence_lengths(chunks, 100)) > 99


def test_duplicate_documents_do_not_share_a_sequence(spark):
    docs_df = corpus.documents_from_texts(
        spark, [corpus.generate_text(seed, 20) for seed in range(100)]
    )
    chunks_df = pack_documents(docs_df.union(docs_df), jobs.tokenizer_path(), 1)
    assert len(set(collect_sorted(chunks_df, "doc_id", "sequence_id"))) == 200


def test_sequences_are_padded_unless_length_is_power_of_two(spark, ids_of):
    texts = [" a" * 11 + " b" * 8, " c" * 5, " d" * 4]
    chunks_df = pack_documents(
        corpus.documents_from_texts(spark, texts), jobs.tokenizer_path(), 1, window=12
    )
    long_ids, medium_ids, short_ids = map(ids_of, texts)
    assert [
        (size, np.frombuffer(ids, "<u4").tolist(), offsets)
        for _, size, ids, offsets in collect_sorted(
            assemble_sequences(chunks_df, pad_id=70_000, window=12)
        )
    ] == [
        (12, long_ids[:12], [0]),
        (8, long_ids[12:], [0]),
        (11, [*medium_ids, *short_ids, 70_000], [0, 6]),
    ]


def test_packing_uses_single_shuffle(spark):
    assert (
        count_shuffles(
            pack_documents(
                corpus.documents_from_texts(spark, ["a"]), jobs.tokenizer_path(), 1
            )
        )
        == 1
    )


def test_empty_input(spark):
    assert pack_documents(
        corpus.documents(spark, []), jobs.tokenizer_path(), 1
    ).isEmpty()


def test_packing_is_near_optimal_on_sample(spark, sample_dir, ids_of):
    rows = corpus.read_sample_table(sample_dir, "documents")
    expected = expected_pieces(
        [(row["doc_id"], ids_of(row["text"])) for row in rows], 2048
    )
    chunks = collect_sorted(jobs.packed_pieces(spark, sample_dir))
    assert [chunk[:5] for chunk in chunks] == sorted(
        (doc_id, start, length, zlib.crc32(ids), n_tokens)
        for doc_id, start, length, ids, n_tokens in expected
    )
    lengths = sequence_lengths(chunks, 2048)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)
