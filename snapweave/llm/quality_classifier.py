"""Document quality classifier using attention-based multiple-instance learning.

Following Ilse, Tomczak and Welling (2018), a document is a bag of passages, and only the bag is
labelled. Each passage is encoded, the encodings are pooled with gated attention, and the result is
scored. The model therefore learns which passages determine the label, such as a block of spam in a
long and otherwise ordinary page.

Training uses a bounded sample. Scoring uses each document's full text and nothing else, and
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from snapweave.llm.documents import normalized_text, with_fields
from snapweave.llm.words import (
    map_texts,
    sizes_to_offsets,
    pair_codes,
    positions_within_segments,
    sections,
    split_words,
    struct_array,
    utf8_bytes,
)
from snapweave.scratch import materialize

PASSAGE_WORDS = 32

# Passage features are histograms. All non-ASCII bytes share the last bin of the byte histogram.
_BYTE_BINS = 129
_LENGTH_BINS = 16
_WORD_BINS = 64
_REPEAT_BINS = 4
FEATURES = _BYTE_BINS + _LENGTH_BINS + _WORD_BINS + _REPEAT_BINS

_ENCODING_SIZE = 24
_ATTENTION_SIZE = 12
_STEPS = 400
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class Bags(NamedTuple):
    """One row of ``features`` per passage, with each document's passage count in ``sizes``."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)[:-1]

    def total(self, per_passage: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_passage, self.starts)

    def spread(self, per_document: np.ndarray) -> np.ndarray:
        return np.repeat(per_document, self.sizes, axis=0)

    def take(self, doc_indices: np.ndarray) -> Bags:
        sizes = self.sizes[doc_indices]
        passage_indices = np.repeat(
            self.starts[doc_indices], sizes
        ) + positions_within_segments(sizes)
        return Bags(self.features[passage_indices], sizes)


def _duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag every occurrence of a code after its first. Expects the output of ``pair_codes``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def passage_features(texts: pa.Array) -> Bags:
    """Split each text into passages of roughly equal length and compute their features.

    A text with no words gets one empty passage.
    """
    words = split_words(texts)
    sizes = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    passage_in_text = (
        positions_within_segments(words.counts)
        * sizes[words.owners]
        // words.counts[words.owners]
    )
    passage_ids = sizes_to_offsets(sizes)[words.owners] + passage_in_text

    def compute_histograms(
        passages: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_indices = passages * num_bins + np.minimum(bins, num_bins - 1)
        counts = np.bincount(flat_indices, minlength=sizes.sum() * num_bins).reshape(
            -1, num_bins
        )
        return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )

    word_bytes, offsets = utf8_bytes(words.values)
    lengths = np.diff(offsets)
    encoded_words = pc.ascii_lower(words.values).cast(pa.binary()).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    vocab = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh32_intdigest, vocab), np.int64, len(vocab))
    text_word_codes = pair_codes(words.owners, word_ids)
    previous_codes = np.where(
        positions_within_segments(words.counts) > 0, np.roll(text_word_codes, 1) + 1, 0
    )
    word_repeats = _duplicate_mask(pair_codes(passage_ids, word_ids))
    bigram_repeats = _duplicate_mask(pair_codes(previous_codes, text_word_codes))
    histograms = [
        compute_histograms(np.repeat(passage_ids, lengths), word_bytes, _BYTE_BINS),
        compute_histograms(passage_ids, lengths - 1, _LENGTH_BINS),
        compute_histograms(passage_ids, hashes[word_ids] % _WORD_BINS, _WORD_BINS),
        compute_histograms(
            passage_ids, word_repeats + 2 * bigram_repeats, _REPEAT_BINS
        ),
    ]
    return Bags(np.sqrt(np.hstack(histograms)), sizes)


def extract_feature_bags(
    texts: pa.Array, transform: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> Bags:
    """Compute features for every passage of each text and apply ``transform`` to them.

    Features are many times larger than the text, so they are computed one section (about 1 MB) at
    a time. Repeated bigrams are only detected within a section.
    """
    chunks, first_sections = sections(texts)
    parts = [
        (transform(bags.features), bags.sizes) for bags in map(passage_features, chunks)
    ]
    features, sizes = map(np.concatenate, zip(*parts))
    return Bags(features, np.add.reduceat(sizes, first_sections))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class AttentionModel(NamedTuple):
    """Weights of the passage encoder, gated attention and output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> AttentionModel:
        """Initialize a model that scores every text 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return cls(
            encoder=init_weights(FEATURES, _ENCODING_SIZE),
            encoder_bias=np.zeros(_ENCODING_SIZE, np.float32),
            content=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            gate=init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            attention=init_weights(_ATTENTION_SIZE),
            output=np.zeros(_ENCODING_SIZE, np.float32),
            output_bias=np.zeros(1, np.float32),
        )

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encoder + self.encoder_bias)

    def forward(self, bags: Bags) -> _Activations:
        return self.attend(Bags(self.encode(bags.features), bags.sizes))

    def attend(self, bags: Bags) -> _Activations:
        """Run the forward pass on passages that are already encoded."""
        encoded = bags.features
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        exp_logits = np.exp(
            attn_logits - bags.spread(np.maximum.reduceat(attn_logits, bags.starts))
        )
        attention = exp_logits / bags.spread(bags.total(exp_logits))
        pooled = bags.total(attention[:, None] * encoded)
        score = _sigmoid((pooled @ self.output + self.output_bias).astype(np.float64))
        return _Activations(encoded, content, gate, attention, pooled, score)

    def gradients(self, bags: Bags, labels: np.ndarray) -> AttentionModel:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        encoded, content, gate, attention, pooled, score = self.forward(bags)
        d_logit = ((score - labels) / len(labels)).astype(encoded.dtype)
        d_pooled = bags.spread(np.outer(d_logit, self.output))
        d_attn_logits = attention * ((encoded - bags.spread(pooled)) * d_pooled).sum(
            axis=1
        )
        d_gated = np.outer(d_attn_logits, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded_via_attn = d_content @ self.content.T + d_gate @ self.gate.T
        d_encoder = (attention[:, None] * d_pooled + d_encoded_via_attn) * (
            1 - encoded**2
        )
        return AttentionModel(
            encoder=bags.features.T @ d_encoder,
            encoder_bias=d_encoder.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_attn_logits @ (content * gate),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )


def _train(
    model: AttentionModel, bags: Bags, labels: np.ndarray, rng: np.random.Generator
):
    """Train in place with mini-batch Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(weights) for weights in model]
    second_moments = [np.zeros_like(weights) for weights in model]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.permutation(len(labels))[:_BAGS_PER_STEP]
        gradients = model.gradients(bags.take(batch_indices), labels[batch_indices])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * weights
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Collect a sample of labelled texts in hash order.

    Both limits are applied to ids and sizes only, so no task collects more than ``max_bytes``.
    """
    sampled_labels = (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    size = F.octet_length("text").alias("size")
    tie_breakers = {
        "digest": F.xxhash64("text"),
        "serial": F.monotonically_increasing_id(),
    }
    candidates = materialize(
        documents.select("doc_id", normalized_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(size <= max_bytes // 8)
        .select("text", "label", "draw", size)
        .withColumns(tie_breakers)
    )
    sort_keys = ["draw", *tie_breakers]
    within_budget = (
        candidates.rows.select(*sort_keys, "size")
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy(*sort_keys)))
        .where(F.col("bytes_so_far") <= max_bytes)
    )
    sample = candidates.rows.join(
        F.broadcast(within_budget), "serial", "left_semi"
    ).toArrow()
    candidates.discard()
    return sample.sort_by([(name, "ascending") for name in sort_keys])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> AttentionModel:
    """Train on ``documents`` joined to ``labels`` by ``doc_id``, where ``label`` is 1 (good) or 0.

    Training uses a hash-based sample of at most ``max_documents`` full texts and ``max_bytes``
    bytes. Texts larger than an eighth of ``max_bytes`` are skipped. Null ids and labels are
    ignored, and multiple labels for one id are averaged. With no training data, the model scores
    every text 0.5.
    """
    rng = np.random.default_rng(seed)
    model = AttentionModel.untrained(rng)
    sample = _sample_labelled_texts(documents, labels, max_documents, max_bytes, seed)
    if sample.num_rows:
        _train(
            model,
            extract_feature_bags(sample["text"].combine_chunks()),
            sample["label"].to_numpy(),
            rng,
        )
    return model


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and per-passage ``attention`` weights.

    Null or empty text is scored as one empty passage. Long texts are not truncated. Identical
    texts get the same score. All rows and other columns are preserved, regardless of content.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = extract_feature_bags(texts, model.encode)
        activations = model.attend(bags)
        attention = pa.ListArray.from_arrays(
            sizes_to_offsets(bags.sizes), activations.attention
        )
        return struct_array(score=activations.score, attention=attention)

    return with_fields(
        documents, map_texts(score_batch, "score double, attention array<float>")
    )
