"""Tests for the attention classifier's gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh32_intdigest

from snapweave.llm import jobs, quality_classifier
from snapweave.llm.quality_classifier import (
    AttentionModel,
    Bags,
    extract_feature_bags,
    fit_quality_model,
    passage_features,
    score_quality,
)
from snapweave.llm.words import sections
from tests.compare import collect_sorted
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.tables import make_df

LABEL_SCHEMA = "doc_id bigint, label int"


def _with_spam(seed: int, words_before: int, words_after: int) -> str:
    return (
        generate_text(seed, words_before)
        + "BUY$$$ NOW!!! " * 32
        + generate_text(-seed, words_after)
    )


@pytest.fixture(scope="module")
def spam_model(spark) -> AttentionModel:
    """Train a model whose negative examples contain spam in only two of their ten passages."""
    texts = [
        generate_text(n, 320) if n % 2 else _with_spam(n, n, 256 - n)
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [(None, 1), (3, None), (5, 1), (999, 0)]
    return fit_quality_model(
        corpus.documents_from_texts(spark, texts), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = (weights.shape for weights in AttentionModel.untrained(rng))
    model = AttentionModel(*(rng.normal(0, 0.3, shape) for shape in shapes))
    bags = Bags(rng.random((6, quality_classifier.FEATURES)) / 4, np.array([1, 3, 2]))
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.forward(bags).score)).mean()

    for weights, gradient in zip(model, model.gradients(bags, labels)):
        delta = rng.normal(0, 1e-7, weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


def test_features_do_not_depend_on_neighbouring_texts():
    texts = [
        generate_text(1, 33),
        "",
        generate_text(1, 33),
        "the",
        generate_text(2, 100),
    ]
    batched = passage_features(pa.array(texts))
    unbatched = np.vstack(
        [passage_features(pa.array([text])).features for text in texts]
    )
    assert batched.sizes.tolist() == [2, 1, 2, 1, 4]
    np.testing.assert_array_equal(batched.features, unbatched)


def _reference_features(text: str | None) -> np.ndarray:
    words = corpus.words(text)
    num_passages = max(1, -(-len(words) // 32))
    counts = [np.zeros((num_passages, bins)) for bins in (129, 16, 64, 4)]
    seen = set()
    for i, word in enumerate(words):
        passage = i * num_passages // len(words)
        lowered = corpus.lower(word)
        unigram = (passage, lowered)
        bigram = (corpus.lower(words[i - 1]) if i else "", lowered)
        for byte in word.encode():
            counts[0][passage, min(byte, 128)] += 1
        counts[1][passage, min(len(word.encode()), 16) - 1] += 1
        counts[2][passage, xxh32_intdigest(lowered.encode()) % 64] += 1
        counts[3][passage, (unigram in seen) + 2 * (bigram in seen)] += 1
        seen |= {unigram, bigram}
    return np.sqrt(
        np.hstack([hist / np.maximum(hist.sum(1, keepdims=True), 1) for hist in counts])
    )


def test_scores_and_attention_match_reference_implementation(spark, spam_model):
    model = spam_model
    for row in score_quality(
        corpus.documents(spark, corpus.edge_case_rows()), model
    ).collect():
        encodings, weights = [], []
        for features in _reference_features(row.text):
            encodings.append(
                encoding := np.tanh(features @ model.encoder + model.encoder_bias)
            )
            gated = np.tanh(encoding @ model.content) / (
                1 + np.exp(-encoding @ model.gate)
            )
            weights.append(np.exp(gated @ model.attention))
        attention = np.array(weights) / sum(weights)
        logit = attention @ encodings @ model.output + model.output_bias[0]
        assert row.attention == pytest.approx(attention, rel=1e-3)
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)


def test_sections_cover_text_without_splitting_characters():
    texts = ["", "one two\nthree " * 9, "", "語🙂" * 3000, "short", "x" * 41]
    chunks, offsets = sections(pa.array(texts), limit=20)
    parts = [part for chunk in chunks for part in chunk.to_pylist()]
    assert [
        "".join(group) for group in np.split(np.array(parts, object), offsets[1:])
    ] == texts
    assert max(len(part.encode()) for part in parts) < 30
    assert sum(len(part.split()) for part in parts[: offsets[2]]) == 27


def test_multi_section_text_produces_one_bag():
    bags = extract_feature_bags(
        pa.array(["a", "word " * 700_000, ""]), lambda features: features[:, :1]
    )
    assert bags.sizes.tolist() == [1, pytest.approx(700_000 / 32, abs=4), 1]


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = corpus.read_sample_table(sample_dir, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    original_df, flipped_df = (
        jobs.quality_scores(spark, str(path)) for path in (sample_dir, tmp_path)
    )
    assert collect_sorted(original_df) == collect_sorted(flipped_df)


def test_attention_detects_spam_at_end_of_document(spark, spam_model):
    unseen_df = corpus.documents_from_texts(
        spark, [generate_text(500, 640), _with_spam(501, 576, 0)]
    )
    clean, spam = score_quality(unseen_df, spam_model).orderBy("doc_id").collect()
    assert clean.score > 0.9
    assert spam.score < 0.3
    assert sum(spam.attention) == pytest.approx(1)
    assert sum(spam.attention[-2:]) > 0.5


def test_edge_case_scores_depend_only_on_text(spark, spam_model):
    rows = corpus.edge_case_rows()
    edge_case_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "score"
    )
    scored = corpus.collect_records(score_quality(edge_case_df, spam_model))
    score_by_text = {
        row["text"] or "": pytest.approx(row["score"], abs=1e-6) for row in scored
    }
    assert len(scored) == len(rows)
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert all(row["score"] == score_by_text[row["text"] or ""] for row in scored)


def test_handles_empty_labels_and_documents(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_quality_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert score_quality(empty_df, model).isEmpty()
    assert collect_sorted(
        score_quality(corpus.documents_from_texts(spark, [None]), model), "score"
    ) == [(0.5,)]


@pytest.mark.parametrize(
    ("max_documents", "max_bytes", "size"), [(7, 10**6, 7), (50, 1050, 10)]
)
def test_training_sample_respects_size_limits(spark, max_documents, max_bytes, size):
    documents_df = corpus.documents_from_texts(spark, ["x" * 100] * 50)
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, 1) for n in range(500)])
    sample = quality_classifier._sample_labelled_texts(
        documents_df, labels_df, max_documents, max_bytes, seed=0
    )
    assert sample.num_rows == size


def test_held_out_accuracy(spark, sample_dir):
    label_by_id = {
        row["doc_id"]: row["quality"]
        for row in corpus.read_sample_table(sample_dir, "labels")
    }
    scores = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    for label in (0, 1):
        held_out = [
            row
            for row in scores
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9
