"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from snapweave.llm import jobs
from snapweave.llm.simhash import (
    choose_segment_count,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.compare import plan_of, collect_sorted
from tests.llm import corpus
from tests.tables import make_df


def fingerprint(text: str | None) -> int:
    words = corpus.words(corpus.lower(text))
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def classes(
    fingerprints: Iterable[int], edges: Iterable[tuple] | None = None
) -> dict[int, set]:
    """Map fingerprints to connected components. Edges default to pairs at Hamming distance <= 4."""
    components = {fp: {fp} for fp in fingerprints}
    if edges is None:
        edges = [
            (a, b) for a, b in combinations(components, 2) if (a ^ b).bit_count() <= 4
        ]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    components = classes(fp for _, fp in fingerprints)
    expected = []
    for doc_id, fp in fingerprints:
        group = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp]
        ]
        expected.append(
            (doc_id, fp, min(set(group) - {None}, default=None), len(group))
        )
    return expected


def _synthetic_fingerprints() -> set[int]:
    """Generate pairs with every split of 4 or 5 bit flips over 3 segments, and a dense cluster."""
    rng = random.Random(0)
    fingerprints = {0, 2**63, 2**64 - 1}
    segments = range(21), range(21, 42), range(42, 64)
    for flips in product(range(6), repeat=3):
        if sum(flips) in (4, 5):
            base = rng.getrandbits(64)
            bits = [
                bit
                for segment, n in zip(segments, flips)
                for bit in rng.sample(segment, n)
            ]
            fingerprints |= {base, base ^ sum(1 << bit for bit in bits)}
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 24)
    return fingerprints | {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, 7))
        for _ in range(500)
    }


@pytest.mark.parametrize(
    ("segments", "tile_rows"), [(2, 2048), (3, 2048), (3, 5), (7, 2048)]
)
def test_connected_components_match_brute_force(spark, segments, tile_rows):
    fingerprints = _synthetic_fingerprints()
    signed_df = make_df(
        spark, "fingerprint bigint", [(fp - (fp >> 63 << 64),) for fp in fingerprints]
    )
    edges = collect_sorted(find_hamming_edges(signed_df, 4, segments, tile_rows))
    assert classes(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == classes(fingerprints)


def test_uses_wider_segments_to_avoid_oversized_buckets():
    assert [choose_segment_count(size) for size in (0, 10**6, 10**9, 10**10)] == [
        3,
        3,
        3,
        2,
    ]


def test_handles_edge_case_rows(either_spark):
    rows = corpus.edge_case_rows()
    rows += [
        (1000 + n, f"{corpus.generate_text(50, 400)} {n % 9}", "xx", "web")
        for n in range(30)
    ]
    edge_case_df = corpus.with_conflicting_columns(
        corpus.documents(either_spark, rows), "fingerprint"
    )
    assert Counter(expected_groups(rows)) == Counter(
        (
            row["doc_id"],
            row["fingerprint"] % 2**64,
            row["component_id"],
            row["component_size"],
        )
        for row in corpus.collect_records(near_duplicate_groups(edge_case_df))
    )


def test_deduplication_keeps_one_row_per_group(strained_spark):
    rows = corpus.edge_case_rows()
    rows += rows[12:13] * 20
    edge_case_df = corpus.with_conflicting_columns(
        corpus.documents(strained_spark, rows)
    )
    deduplicated_df = drop_near_duplicates(edge_case_df)
    expected = {
        (doc_id, fp)
        for doc_id, fp, min_id, _ in expected_groups(rows)
        if doc_id == min_id
    }
    assert deduplicated_df.columns == edge_case_df.columns
    assert Counter(expected) == Counter(
        (row["doc_id"], fingerprint(row["text"]))
        for row in corpus.collect_records(deduplicated_df)
    )


def test_deduplication_shuffles_text_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(
        drop_near_duplicates(corpus.documents_from_texts(session, ["a", "b"]))
    )
    assert len(re.findall(r"\) Exchange\nInput .*row#", plan)) == 1


def test_handles_empty_input(spark):
    assert near_duplicate_groups(corpus.documents(spark, [])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_sample_table(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", *rest) for doc_id, fp, *rest in expected_groups(rows)
    ]
    assert collect_sorted(jobs.near_duplicates(spark, sample_dir)) == sorted(expected)
