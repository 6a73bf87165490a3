"""Test unigram scores against token counts, and the network's normalisation and held-out gain."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapweave.llm import jobs, language_model, log_bilinear
from snapweave.llm.language_model import fit_and_score, fit_language_model, score_texts
from snapweave.llm.log_bilinear import END, STORED, TAIL_CLASS, LogBilinear
from snapweave.llm.packed_ids import pack_ids, unpack_ids
from snapweave.llm.tail_words import RARE
from tests.compare import collect_sorted
from tests.llm import corpus


def tokens(text: str | None) -> list[str | None]:
    return [*corpus.words(corpus.lower(text)), None]


def expected_base(text: str | None, counts: Counter, total: int) -> tuple:
    token_counts = [counts[token] for token in tokens(text)]
    score = sum(
        math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for count in token_counts
    )
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        pytest.approx(score, rel=1e-9),
    )


def _generate_predictable_text(seed: int) -> str:
    """Generate Markov chain text in which each word strongly predicts the next."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(300):
        word_ids.append(
            (word_ids[-1] + 1) % 40 if rng.random() < 0.9 else rng.randrange(40)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def network() -> tuple[LogBilinear, np.ndarray]:
    rng = np.random.default_rng(0)
    unigram = rng.dirichlet(np.ones(23))
    model = LogBilinear(unigram, context=3, dimensions=4)
    model.weights[:] = rng.normal(0, 0.7, len(model.weights))
    return model, unigram


@pytest.mark.parametrize("context", [[], [5], [3, 22, 7, 7]])
def test_probabilities_sum_to_one(network, context):
    model, unigram = network
    log_lifts = [
        model.log_lifts(np.array([*context, token], np.uint16))[-1]
        for token in range(23)
    ]
    assert np.std(log_lifts) > 0.1
    assert unigram @ np.exp(log_lifts) == pytest.approx(1, abs=1e-5)


def test_context_resets_at_document_boundary(network):
    model, _ = network
    standalone = model.log_lifts(np.array([4, 9, END], np.uint16))
    concatenated = model.log_lifts(np.array([7, 8, END, 4, 9, END], np.uint16))
    assert concatenated[3:] == pytest.approx(standalone, abs=1e-5)


def test_training_bundles_preserve_token_counts(network):
    model, unigram = network
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.choice(23, 3000, p=unigram), [2] * 500]).astype(np.uint16)
    bundles, weights = model._bundles(ids, rng)
    weighted_counts = np.bincount(bundles[..., 0].ravel(), weights.ravel())
    np.testing.assert_array_equal(weighted_counts, np.bincount(ids))


def test_model_averaging_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_COPIES_PER_AVERAGE", 2)
    train_df = corpus.documents_from_texts(
        spark, [_generate_predictable_text(seed) for seed in range(3000)]
    )
    model = fit_language_model(train_df, shard_tokens=200_000)
    repartitioned_model = fit_language_model(
        train_df.repartition(3), shard_tokens=200_000
    )
    np.testing.assert_array_equal(model.head.weights, repartitioned_model.head.weights)
    unseen_text = _generate_predictable_text(-5000)
    test_df = corpus.documents_from_texts(
        spark, [unseen_text, " ".join(reversed(unseen_text.split()))]
    )
    forward, backward = score_texts(test_df, model).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > 0.7 * forward.base_score
    assert backward.score < backward.base_score


def test_learns_word_order_for_rare_words_in_large_vocabulary(spark):
    # Synthetic data: 70,000 filler words, each more frequent than the four words under test.
    fillers = [f"f{i}" for i in range(70_000)] * 21
    random.Random(0).shuffle(fillers)
    texts = [" ".join(fillers[start::100]) for start in range(100)]
    long_word = "é" * 80
    texts += ["salt pepper", f"bread {long_word}"] * 20 + ["twice twice once"]
    model = fit_language_model(corpus.documents_from_texts(spark, texts))
    test_texts = [
        "salt pepper",
        "pepper salt",
        f"bread {long_word}",
        f"{long_word} bread",
    ]
    scored_rows = (
        score_texts(corpus.documents_from_texts(spark, test_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    for original, swapped in (scored_rows[:2], scored_rows[2:]):
        assert original.base_score == pytest.approx(swapped.base_score)
        assert original.score > swapped.score + 1e-3
    assert len(model.head.words) == 70_005


def test_probabilities_sum_to_one_with_deep_hierarchical_softmax(monkeypatch):
    monkeypatch.setattr(log_bilinear, "_WIDEST_CHOICE", 4)
    rng = np.random.default_rng(2)
    unigram = rng.dirichlet(np.ones(3000))
    model = LogBilinear(unigram, context=1, dimensions=4)
    model.weights[:] = rng.normal(0, 0.7, len(model.weights))
    log_lifts = model.log_lifts(
        np.array([[9, token] for token in range(3000)]).ravel()
    )[1::2]
    assert len(model._levels) > 3
    assert unigram @ np.exp(log_lifts) == pytest.approx(1, abs=1e-5)


def test_large_ids_round_trip_and_do_not_collide():
    ids = np.array(
        [0, 127, 128, 2**14, 2**16, 2**21 - 1, 2**21, 2**28, 2**31 - 1], np.int32
    )
    packed = pack_ids(ids, np.array([4, 5]))
    np.testing.assert_array_equal(unpack_ids(packed), ids)
    np.testing.assert_array_equal(unpack_ids(packed[1:]), ids[4:])
    ngrams = np.random.default_rng(3).choice(ids, (5000, 4))
    expected = np.unique(ngrams, axis=0, return_counts=True)
    np.testing.assert_equal(log_bilinear._count_distinct_ngrams(ngrams), expected)


@pytest.mark.parametrize("bias", [0, 300, -300])
def test_log_softmax_is_stable_for_extreme_logits(bias):
    logits = np.float32([0, 1, -2])
    priors = np.float32([5, 3, 2])
    outputs = np.column_stack([logits, np.float32([bias] * 3)])
    log_lifts = log_bilinear._weighted_log_softmax(
        outputs, priors, np.ones((2, 3), np.float32), np.arange(3)
    )
    expected = logits - math.log(np.average(np.exp(logits), weights=priors))
    assert log_lifts == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("width", [5, 16])
def test_adagrad_step_sums_gradients_per_row(width):
    rng = np.random.default_rng(4)
    row_indices = rng.integers(8, size=200)
    gradients = rng.normal(size=(200, width))
    optimizer = log_bilinear._Adagrad(np.zeros((9, width), np.float32), frozen=2)
    optimizer.step(row_indices, gradients.astype(np.float32))
    for row_index, updated_row in enumerate(optimizer.matrix):
        grad_sum = gradients[row_indices == row_index].sum(axis=0) * (row_index >= 2)
        rate = log_bilinear._LEARNING_RATE / math.sqrt(
            log_bilinear._CAUTION + np.mean(grad_sum**2)
        )
        assert updated_row == pytest.approx(-rate * grad_sum, abs=1e-6)


def test_scores_edge_case_rows_with_mostly_tail_words(either_spark):
    rows = corpus.edge_case_rows()
    train_rows = rows[::2] + rows[-4:]
    model = fit_language_model(
        corpus.with_conflicting_columns(
            corpus.documents(either_spark, train_rows), "word"
        ),
        network_words=5,
    )
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(either_spark, rows), "score", "word"
    )
    scored_rows = corpus.collect_records(score_texts(docs_df, model))
    counts = Counter(token for row in train_rows for token in tokens(row[1]))
    assert (len(scored_rows), model.head.tokens) == (len(rows), counts.total())
    for row in scored_rows:
        actual_base = row["n_tokens"], row["n_known"], row["base_score"]
        assert actual_base == expected_base(row["text"], counts, counts.total())
        assert -math.inf < row["score"] < 0


class ReferenceModel:
    """Reference implementation that scores one token at a time from a fitted model's weights."""

    def __init__(self, model: language_model.LanguageModel):
        self.head = model.head
        self.network = model.head.network()
        self.rows = self.network._rows.astype(float)
        self.ids = {
            word: i for i, word in enumerate([None, " ", *model.head.words.to_pylist()])
        }
        tail_rows = model.tail.words.collect()
        self.counts = Counter(
            {row.word: row["count"] for row in tail_rows} | {None: model.head.texts}
        )
        self.counts.update(dict(zip(model.head.words.to_pylist(), model.head.counts)))
        self.vectors = {
            row.word: np.frombuffer(row.vectors, STORED).astype(float).reshape(2, -1)
            for row in sorted(tail_rows, key=lambda row: (-row["count"], row.word))
            if row.vectors
        }
        self.blocks = {
            word: zlib.crc32(word.encode()) % model.tail.blocks for word in self.vectors
        }

    def _prediction(self, embeddings: list[np.ndarray]) -> np.ndarray:
        return np.append(
            (np.concatenate(embeddings) @ self.rows[self.network._positions])[:-1], 1
        )

    def class_of(self, word: str) -> list[str]:
        block = [
            other for other in self.vectors if self.blocks[other] == self.blocks[word]
        ]
        return block[block.index(word) // TAIL_CLASS * TAIL_CLASS :][:TAIL_CLASS]

    def probability(self, token: str | None, history: list[str]) -> float:
        context = [*reversed(history), None, None][:2]
        embeddings = [self.rows[self.ids.get(word, RARE)] for word in context]
        prob = self.head.base_probability(self.counts[token])
        if token in self.vectors:
            siblings = self.class_of(token)
            exp_logits = [
                math.exp(self.vectors[word][1] @ self._prediction(embeddings))
                for word in siblings
            ]
            smoothed_counts = [self.counts[word] + 0.1 for word in siblings]
            prob *= exp_logits[siblings.index(token)] / np.average(
                exp_logits, weights=smoothed_counts
            )
        last_rare_word = next((word for word in context if word not in self.ids), None)
        if last_rare_word in self.vectors:
            embeddings[context.index(last_rare_word)] = self.vectors[last_rare_word][0]
        node = self.ids.get(token, RARE)
        for level, offset in zip(self.network._levels, self.network._first_outputs):
            exp_logits = np.exp(
                self.rows[offset : offset + len(level.shares)]
                @ self._prediction(embeddings)
            )
            siblings = level.classes == level.classes[node]
            prob *= exp_logits[node] / np.average(
                exp_logits[siblings], weights=level.shares[siblings]
            )
            node = level.classes[node]
        return prob

    def score(self, text: str | None) -> float:
        sequence = tokens(text)
        return sum(
            math.log10(self.probability(token, sequence[:i]))
            for i, token in enumerate(sequence)
        )


@pytest.fixture(scope="module")
def small_head(spark) -> language_model.LanguageModel:
    """Fit a model with most words in the tail. Tail blocks are skewed, and the largest are split."""
    texts = [_generate_predictable_text(seed) for seed in range(600)] + [
        corpus.generate_text(n) for n in range(40)
    ]
    train_df = corpus.documents_from_texts(spark, [*texts, "once"]).repartition(4)
    return fit_language_model(train_df, network_words=8, shard_tokens=30_000)


def test_repeated_tail_words_have_embeddings(small_head):
    reference = ReferenceModel(small_head)
    repeated_words = {word for word, count in reference.counts.items() if count > 1}
    assert len(small_head.head.words) == 8
    assert reference.vectors.keys() == repeated_words - reference.ids.keys()
    for word, (input_embedding, output_embedding) in reference.vectors.items():
        assert (input_embedding != reference.rows[RARE]).any()
        assert output_embedding.any() or reference.class_of(word) == [word]


@pytest.mark.parametrize("before", ["", "w30 w31", "w30 w1", "w30 unseen", "once w30"])
def test_probabilities_sum_to_one_over_head_and_tail(small_head, before):
    reference = ReferenceModel(small_head)
    probs = [
        reference.probability(token, before.split())
        for token in [*reference.counts, "unseen"]
    ]
    assert sum(probs) == pytest.approx(1, abs=1e-5)


def test_learns_tail_to_head_word_transitions(small_head):
    reference = ReferenceModel(small_head)
    successors = {
        f"w{n}": f"w{(n + 1) % 40}" for n in range(40) if f"w{n}" in reference.vectors
    }
    tail_to_head = {
        word: next_word
        for word, next_word in successors.items()
        if next_word in reference.ids
    }
    assert tail_to_head
    for word, next_word in tail_to_head.items():
        assert (
            max(
                successors,
                key=lambda candidate: reference.probability(next_word, [candidate]),
            )
            == word
        )


def test_scores_match_reference_model(spark, small_head):
    texts = [_generate_predictable_text(-1), corpus.generate_text(99, 40)]
    texts += [None, "w30", "w31 unseen w1 once W32 w1 w2", "w30 " * 300, "w30 " * 300]
    small_block_model = replace(
        small_head, tail=small_head.tail._replace(block_tokens=50)
    )
    scored_df = score_texts(
        corpus.documents_from_texts(spark, texts).repartition(3), small_block_model
    )
    scores = [row[1] for row in collect_sorted(scored_df, "doc_id", "score")]
    reference = ReferenceModel(small_head)
    assert scores == pytest.approx([reference.score(text) for text in texts], rel=1e-5)


def test_fit_and_score_matches_reference_for_training_and_held_out_texts(spark):
    texts = [
        *(corpus.generate_text(seed, 30) for seed in range(30)),
        None,
        "",
        "only held out",
    ]
    docs_df = corpus.documents_from_texts(spark, texts).repartition(3)
    is_held_out = F.col("text").startswith("only") | (F.col("doc_id") % 7 == 6)
    model, scored_df = fit_and_score(
        docs_df, is_held_out, network_words=6, shard_tokens=400
    )
    reference = ReferenceModel(model)
    train_rows = docs_df.where(~is_held_out.eqNullSafe(True)).collect()
    assert reference.counts == Counter(
        token for row in train_rows for token in tokens(row.text)
    )
    assert (scored_df.count(), model.tail.blocks > 1) == (len(texts), True)
    for row in scored_df.collect():
        actual_base = row.n_tokens, row.n_known, row.base_score
        assert actual_base == expected_base(
            row.text, reference.counts, reference.counts.total()
        )
        assert row.score == pytest.approx(reference.score(row.text), rel=1e-5)


def test_empty_training_set(spark):
    empty_df = corpus.documents(spark, [])
    model = fit_language_model(empty_df)
    assert score_texts(empty_df, model).isEmpty()
    scored_df = score_texts(corpus.documents_from_texts(spark, ["two words"]), model)
    columns = ["n_tokens", "n_known", "base_score", "score"]
    assert collect_sorted(scored_df, *columns) == [
        (3, 0, 0, pytest.approx(0, abs=1e-6))
    ]


def test_base_scores_and_held_out_gain_on_sample(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in corpus.read_sample_table(sample_dir, "documents")
    }
    train_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10}
    counts = Counter(token for doc_id in train_ids for token in tokens(texts[doc_id]))
    total = counts.total()
    scores = collect_sorted(jobs.language_model_scores(spark, sample_dir))
    assert [row[:2] for row in scores] == [
        (n, n not in train_ids) for n in sorted(texts)
    ]
    for doc_id, _, n_tokens, n_known, train_tokens, base_score, _ in scores:
        assert (n_tokens, n_known, base_score) == expected_base(
            texts[doc_id], counts, total
        )
        assert train_tokens == total
    assert (
        np.mean(
            [
                score > base_score
                for _, is_held_out, *_, base_score, score in scores
                if is_held_out
            ]
        )
        > 0.9
    )
