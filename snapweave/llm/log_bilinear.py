"""Training and scoring of a log-bilinear language model (Mnih and Hinton, 2007) on token id batches.

The predicted vector is the sum of the context token embeddings, each multiplied by a
position-specific matrix. Its dot product with a token's output embedding scores that token relative
to its unigram probability. The output is a hierarchical softmax: it predicts a class and then a
member of that class, with more levels for larger vocabularies, so normalisation cost is roughly
logarithmic in vocabulary size. Training skips normalisation by applying noise-contrastive
estimation (NCE) at every level (Mnih and Teh, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy as shallow_copy
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from snapweave.llm.words import sizes_to_offsets

# End-of-text token id, also used to pad the context before the start of a text.
END = 0

MAX_CONTEXT = 3

# Weights are stored and transferred as float16. All arithmetic on them uses float32.
STORED = np.float16

# Maximum typical branching factor. The hierarchy gains a level rather than exceed it.
_WIDEST_CHOICE = 96

# Class size for tail words, which share a single id in the base model.
TAIL_CLASS = 32

# Each training step uses several bundles: groups of n-grams whose target tokens are in the same
# class and which share noise samples.
_BUNDLES_PER_STEP = 64
_BUNDLE_SIZE = 32
_NOISE_SAMPLES = 8
_LEARNING_RATE = 0.08

# Initial Adagrad accumulator value. Damps early updates, so a few noisy examples have little effect.
_CAUTION = 10.0

# Duplicate n-grams are merged into weighted examples. Cap the weight so none dominates a step.
_MOST_TOGETHER = 16

_ROWS_AT_ONCE = 2048

# Range in which a sum of exponentials retains full float32 precision.
_SMALLEST_SUM, _LARGEST_SUM = 1e-30, 1e30


class _Adagrad:
    """Row-wise Adagrad: each row's learning rate decays with its accumulated squared gradients.

    The first ``frozen`` rows are never updated.
    """

    def __init__(self, matrix: np.ndarray, frozen: int = 0):
        self.matrix, self._frozen = matrix, frozen
        self._seen = np.full(len(matrix), _CAUTION, np.float32)
        self._slots = np.empty(len(matrix), np.int32)

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one update, summing gradients for duplicate ``rows``. May mutate ``gradients``."""
        row_ids = rows.ravel().astype(np.intp)
        width = self.matrix.shape[1]
        gradients = gradients.reshape(-1, width)
        if self._frozen:
            if not len(trainable := np.flatnonzero(row_ids >= self._frozen)):
                return
            row_ids = row_ids[trainable]
            gradients = gradients.take(trainable, axis=0)
        # Use one occurrence of each row as its accumulator, so only the duplicates need adding.
        indices = np.arange(len(row_ids), dtype=np.int32)
        self._slots[row_ids] = indices
        slots = self._slots[row_ids]
        unique = (slots == indices).nonzero()[0]
        duplicates = (slots != indices).nonzero()[0]
        _add_rows(gradients, slots[duplicates], gradients.take(duplicates, axis=0))
        rows = row_ids[unique]
        summed = gradients.take(unique, axis=0)
        self._seen[rows] = sum_sq = (
            self._seen[rows] + np.einsum("ij,ij->i", summed, summed) / width
        )
        updated = self.matrix.take(rows, axis=0)
        updated -= np.einsum("ij,i->ij", summed, _LEARNING_RATE / np.sqrt(sum_sq))
        _as_row_view(self.matrix).put(rows, _as_row_view(updated))


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a 1-D view with one element per row, so each row is copied as a single block."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")[:, 0]


def _add_rows(total: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add float32 rows into ``total``. At even widths, a complex view halves the passes."""
    if total.shape[1] % 2 == 0:
        total = total.view(np.complex64)
        rows = rows.view(np.complex64)
    flat = total.reshape(-1)
    row_starts = indices * np.intp(total.shape[1])
    for offset, column in enumerate(rows.T):
        np.add.at(flat[offset:], row_starts, column)


def sum_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by their ``indices`` into a new matrix with ``size`` rows."""
    total = np.zeros((size, rows.shape[1]), np.float32)
    _add_rows(total, indices, np.ascontiguousarray(rows, np.float32))
    return total


class _HierarchyLevel(NamedTuple):
    """One softmax level, grouping its members (tokens or child classes) into contiguous classes.

    ``classes`` maps each member to its class, and ``bounds`` holds the start offset of each class.
    ``shares`` holds the members' unigram probabilities, and ``ladder`` their cumulative sum.
    """

    classes: np.ndarray
    bounds: np.ndarray
    shares: np.ndarray
    ladder: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, probs: np.ndarray) -> _HierarchyLevel:
        bounds = np.union1d(starts, len(probs))
        classes = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        return cls(
            classes, bounds, probs.astype(np.float32), np.append(0, np.cumsum(probs))
        )

    def runs(self, members: np.ndarray) -> Iterator[tuple[int, int, slice]]:
        """Yield the bounds and slice of each non-singleton class found in sorted ``members``."""
        bounds = self.bounds[self.classes[members[0]] : self.classes[members[-1]] + 2]
        splits = members.searchsorted(bounds).tolist()
        for (low, high), (begin, end) in zip(
            pairwise(bounds.tolist()), pairwise(splits)
        ):
            if high - low > 1 and begin < end:
                yield low, high, slice(begin, end)

    def noise(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Draw noise samples from each of ``classes``, weighted by unigram probability."""
        start = self.bounds[classes]
        stop = self.bounds[classes + 1]
        shape = len(classes), _NOISE_SAMPLES
        cdf_values = rng.uniform(self.ladder[start], self.ladder[stop], shape)
        return np.clip(
            np.searchsorted(self.ladder, cdf_values, "right") - 1, start, stop - 1
        )


def _levels(unigram: np.ndarray) -> list[_HierarchyLevel]:
    """Build the class hierarchy, from the tokens up to a single root class.

    Classes are balanced by the sum of the square roots of their token probabilities, which
    minimises the expected number of members to normalise over.
    """
    sqrt_probs = np.sqrt(unigram / unigram.sum())
    effective_vocab_size = sqrt_probs.sum() ** 2
    depth = max(2, math.ceil(math.log(effective_vocab_size, _WIDEST_CHOICE)))
    fan_out = math.ceil(effective_vocab_size ** (1 / depth))
    levels = []
    probs = unigram
    quantiles = (np.cumsum(sqrt_probs) - sqrt_probs) / sqrt_probs.sum()
    for level_depth in reversed(range(depth)):
        starts = np.searchsorted(
            quantiles, np.arange(fan_out**level_depth) / fan_out**level_depth
        )
        levels.append(_HierarchyLevel.of(starts, probs))
        class_starts = levels[-1].bounds[:-1]
        probs = np.add.reduceat(probs, class_starts)
        quantiles = quantiles[class_starts]
    return levels


class LogBilinear:
    """A language model over the token ids of ``unigram``, which is also the NCE noise distribution.

    ``weights`` is a flat array of equal-width rows: the input embeddings, the position matrices,
    and the output embeddings of each level. By default it is initialised to the unigram model.
    """

    def __init__(
        self,
        unigram: np.ndarray,
        context: int,
        dimensions: int,
        weights: np.ndarray | None = None,
    ):
        self.context = context
        self._levels = _levels(unigram)
        # Output embeddings have an extra bias column, which stays 0 in all other rows.
        size, width = len(unigram), dimensions + 1
        offsets = sizes_to_offsets(
            [size, context * width, *(len(level.shares) for level in self._levels)]
        )
        self.weights = (
            np.zeros(offsets[-1] * width, STORED) if weights is None else weights
        )
        self._rows = self.weights.reshape(-1, width)
        self._positions = np.arange(size, offsets[2])
        self._first_outputs = offsets[2:-1].tolist()
        if weights is None:
            rng = np.random.default_rng(0)
            init_weights = self._rows[: offsets[2], :-1]
            for chunk in np.split(
                init_weights, range(_ROWS_AT_ONCE, len(init_weights), _ROWS_AT_ONCE)
            ):
                chunk[:] = rng.normal(0, 0.1, chunk.shape)
            self._rows[self._positions[dimensions::width]] = 0

    def _read(self, rows: np.ndarray) -> np.ndarray:
        return self._rows.take(rows, axis=0).astype(np.float32)

    def _predicted(self, contexts: np.ndarray) -> np.ndarray:
        embeddings = self._read(contexts).reshape(len(contexts), -1)
        return _predict_vectors(embeddings, self._read(self._positions))

    def _with_inputs(self, inputs: np.ndarray) -> LogBilinear:
        model = shallow_copy(self)
        model._rows = np.vstack([self._rows, inputs])
        return model

    def _with_outputs(self, outputs: np.ndarray, level: _HierarchyLevel) -> LogBilinear:
        """Return a copy with the same predicted vectors but a different output layer."""
        model = self._with_inputs(outputs)
        model._levels, model._first_outputs = [level], [len(self._rows)]
        return model

    def _ngrams(self, ids: np.ndarray) -> np.ndarray:
        """Build n-grams from complete texts: each token followed by its context, nearest first."""
        ngrams = np.full((len(ids), self.context + 1), END, np.int32)
        ngrams[:, 0] = ids
        ngrams[1:, 1] = ids[:-1]
        for distance in range(2, self.context + 1):
            prev_column = ngrams[:, distance - 1]
            ngrams[1:, distance] = np.where(
                prev_column[1:] == END, END, prev_column[:-1]
            )
        return ngrams

    def _bundles(
        self, ids: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Return shuffled n-gram bundles and the number of occurrences each n-gram represents."""
        return _batch_by_class(self._ngrams(ids), self._levels[0], rng)

    def _choices(
        self, members: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bundle's output row indices (targets, then noise) for tokens and classes."""
        candidates = []
        for level, offset in zip(self._levels, self._first_outputs, strict=True):
            classes = level.classes[members[:, :1]]
            candidates.append(offset + np.hstack([members, level.noise(classes, rng)]))
            members = classes
        return candidates[0], np.hstack(candidates[1:])

    def changes(
        self, ids: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train one epoch on concatenated complete texts; return row indices and weight deltas.

        Examples are shuffled, and training runs on a copy of only the affected rows.
        """
        return self._changes(*self._bundles(ids, rng), rng)

    def _changes(
        self,
        bundles: np.ndarray,
        sample_weights: np.ndarray,
        rng: np.random.Generator,
        frozen: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        token_rows, class_rows = self._choices(bundles[..., 0], rng)
        index_arrays = bundles[..., 1:], token_rows, class_rows
        is_used = np.zeros(len(self._rows), bool)
        for indices in (*index_arrays, self._positions):
            is_used[indices] = True
        rows = np.flatnonzero(is_used)
        local_index = np.cumsum(is_used, dtype=np.int32) - 1
        optimizer = _Adagrad(self._read(rows), np.searchsorted(rows, frozen))
        position_rows = local_index[self._positions]
        for start in range(0, len(bundles), _BUNDLES_PER_STEP):
            batch = slice(start, start + _BUNDLES_PER_STEP)
            contexts, tokens, classes = (
                local_index.take(indices[batch]) for indices in index_arrays
            )
            weights = sample_weights[batch]
            position_weights = optimizer.matrix[position_rows]
            embeddings = optimizer.matrix.take(contexts, axis=0).reshape(
                weights.size, -1
            )
            predicted = _predict_vectors(embeddings, position_weights).reshape(
                *weights.shape, -1
            )

            grad = _nce_update_classes(optimizer, predicted, classes, weights)
            grad += _nce_update_tokens(optimizer, predicted, tokens, weights)

            grad = grad.reshape(weights.size, -1)
            grad[:, -1] = 0
            optimizer.step(contexts, grad @ position_weights.T)
            optimizer.step(position_rows, embeddings.T @ grad)
        optimizer.matrix -= self._rows.take(rows, axis=0)
        return rows, optimizer.matrix

    def log_lifts(self, ids: np.ndarray, shared_id: int = -1) -> np.ndarray:
        """Return ln(model probability / unigram probability) for each token of complete texts.

        Tokens with ``shared_id`` in their context get 0; a ``TailBlock`` scores those.
        """
        ngrams = self._ngrams(ids)
        lifts = np.zeros(len(ids))
        scorable = np.flatnonzero(
            np.all([column != shared_id for column in ngrams.T[1:]], axis=0)
        )
        lifts[scorable] = self._lifts(ngrams.take(scorable, axis=0))
        return lifts

    def _lifts(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the log lift of each n-gram, batching the normalisation by target class."""
        rows = self._rows.astype(np.float32)
        order = stable_argsort(ngrams[:, 0])
        ngrams = ngrams.take(order, axis=0)
        position_weights = rows[self._positions]
        sorted_lifts = np.zeros(len(ngrams))
        for start in range(0, len(ngrams), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            members = ngrams[batch, 0].astype(np.intp)
            lifts = sorted_lifts[batch]
            embeddings = rows.take(ngrams[batch, 1:], axis=0).reshape(len(members), -1)
            predicted = position_weights.T @ embeddings.T
            predicted[-1] = 1
            for level, offset in zip(self._levels, self._first_outputs, strict=True):
                for low, high, run in level.runs(members):
                    class_params = (
                        rows[offset + low : offset + high],
                        level.shares[low:high],
                    )
                    lifts[run] += _weighted_log_softmax(
                        *class_params, predicted[:, run], members[run] - low
                    )
                members = level.classes.take(members)
        result = np.empty_like(sorted_lifts)
        result[order] = sorted_lifts
        return result


class TailBlock:
    """A block of tail words with unigram ``probs`` that a trained ``model`` maps to ``shared_id``.

    Each word has its own input and output embedding. Output embeddings distribute probability
    within a class of ``TAIL_CLASS`` consecutive words. An input embedding replaces only the nearest
    occurrence of the shared id in a context, so no prediction needs embeddings from two blocks.

    Occurrences are given as ``members`` (word indices within the block) and ``around`` (the
    surrounding token ids, in reverse text order).
    """

    def __init__(self, model: LogBilinear, shared_id: int, probs: np.ndarray):
        self._network, self._shared = model, shared_id
        self._level = _HierarchyLevel.of(np.arange(0, len(probs), TAIL_CLASS), probs)
        self._first_input, self._width = model._rows.shape

    def _following(
        self, ids: np.ndarray, around: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-grams that use the input embeddings of ``ids``, and their occurrence indices."""
        context = self._network.context
        windows = np.insert(around, context, ids, axis=1)
        ngrams = []
        occurrences = []
        for start in range(context):
            between = windows[:, start + 1 : context]
            occurrences.append(
                np.flatnonzero(((between != END) & (between != self._shared)).all(1))
            )
            ngrams.append(windows[occurrences[-1], start : start + context + 1])
        return np.vstack(ngrams), np.concatenate(occurrences)

    def learn(
        self, members: np.ndarray, around: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Train one epoch and return each word's concatenated input and output embeddings."""
        model = self._network
        level = self._level
        offset = self._first_input
        inputs = np.repeat(model._rows[[self._shared]], len(level.shares), axis=0)
        bundles = _batch_by_class(
            self._following(offset + members, around)[0], model._levels[0], rng
        )
        rows, deltas = model._with_inputs(inputs)._changes(*bundles, rng, frozen=offset)
        inputs[rows[rows >= offset] - offset] += deltas[rows >= offset]

        ngrams = np.insert(around[:, model.context :], 0, members, axis=1)
        bundles, weights = _batch_by_class(ngrams, level, rng)
        noise = level.noise(level.classes[bundles[:, :1, 0]], rng)
        tokens = np.hstack([bundles[..., 0], noise])
        optimizer = _Adagrad(np.zeros(inputs.shape, np.float32))
        for start in range(0, len(bundles), _BUNDLES_PER_STEP):
            batch = slice(start, start + _BUNDLES_PER_STEP)
            predicted = model._predicted(
                bundles[batch, :, 1:].reshape(-1, model.context)
            )
            predicted = predicted.reshape(-1, _BUNDLE_SIZE, self._width)
            _nce_update_tokens(optimizer, predicted, tokens[batch], weights[batch])
        return np.hstack([inputs, optimizer.matrix]).astype(STORED)

    def log_lifts(
        self, embeddings: np.ndarray, members: np.ndarray, around: np.ndarray
    ) -> np.ndarray:
        """Return the amount each occurrence adds to the base model's ``log_lifts`` for its text.

        This covers the word itself and the following tokens that use it as context. A word without
        embeddings has member index -1 and falls back to the shared id.
        """
        inputs, outputs = np.hsplit(embeddings.reshape(-1, 2 * self._width), 2)
        model, in_vocab = self._network, members >= 0
        ids = np.where(in_vocab, self._first_input + members, self._shared)
        following, occurrences = self._following(ids, around)
        lifts = np.bincount(
            occurrences, model._with_inputs(inputs)._lifts(following), len(members)
        )
        target_ngrams = np.insert(
            around[in_vocab, model.context :], 0, members[in_vocab], axis=1
        )
        lifts[in_vocab] += model._with_outputs(outputs, self._level)._lifts(
            target_ngrams
        )
        return lifts


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 31-bit keys. Sorting packed key-index pairs is much faster."""
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def _count_distinct_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in lexicographic order, and their counts.

    Each n-gram is bit-packed into one integer sort key. If the next token would overflow the key,
    the prefix is first replaced by its dense rank.
    """
    bits = int(ngrams.max()).bit_length()
    keys = ngrams[:, 0].astype(np.int64)
    prefixes = {}
    for position in range(1, ngrams.shape[1]):
        if int(keys.max()).bit_length() + bits > 63:
            prefixes[position], keys = np.unique(keys, return_inverse=True)
        keys <<= bits
        keys |= ngrams[:, position]
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[run_starts]
    distinct = np.empty((len(run_starts), ngrams.shape[1]), np.int32)
    for position in reversed(range(1, ngrams.shape[1])):
        distinct[:, position] = keys & (1 << bits) - 1
        keys >>= bits
        if position in prefixes:
            keys = prefixes[position][keys]
    distinct[:, 0] = keys
    return distinct, np.diff(run_starts, append=len(ngrams))


def _aggregate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate n-grams into weighted examples, splitting counts above ``_MOST_TOGETHER``."""
    distinct, counts = _count_distinct_ngrams(ngrams)
    num_splits = -(-counts // _MOST_TOGETHER)
    last_indices = np.cumsum(num_splits) - 1
    weights = np.full(last_indices[-1] + 1, _MOST_TOGETHER, np.float32)
    weights[last_indices] = counts - _MOST_TOGETHER * (num_splits - 1)
    return np.repeat(distinct, num_splits, axis=0), weights


def _batch_by_class(
    all_ngrams: np.ndarray, level: _HierarchyLevel, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Group the output of ``_aggregate_ngrams`` into shuffled bundles of one target class each."""
    ngrams, weights = _aggregate_ngrams(all_ngrams)
    classes = level.classes[ngrams[:, 0]]
    sizes = np.bincount(classes)
    stride = (2**31 - 1) // len(sizes)
    order = stable_argsort(
        classes * stride + (rng.random(len(classes)) * stride).astype(np.int32)
    )
    # Pad the last bundle of each class with zero-weight copies of one of its n-grams.
    pad_indices = np.repeat(np.cumsum(sizes), -sizes % _BUNDLE_SIZE)
    weights = np.insert(weights[order], pad_indices, 0).reshape(-1, _BUNDLE_SIZE)
    order = np.insert(order, pad_indices, pad_indices - 1).reshape(-1, _BUNDLE_SIZE)
    permutation = rng.permutation(len(order))
    return ngrams.take(order[permutation], axis=0), weights[permutation]


def _predict_vectors(
    embeddings: np.ndarray, position_weights: np.ndarray
) -> np.ndarray:
    predicted = embeddings @ position_weights
    predicted[:, -1] = 1
    return predicted


def _nce_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert ``scores`` to NCE probabilities in place.

    The noise distribution is also the model's base distribution, so it cancels out of the odds.
    """
    scores -= math.log(_NOISE_SAMPLES)
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores += 1
    scores *= 0.5
    return scores


def _nce_update_tokens(
    optimizer: _Adagrad, predicted: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Apply an NCE update to the token output embeddings and return the gradient for ``predicted``.

    For each bundle, ``rows`` lists the target tokens followed by the noise samples.
    """
    positives = optimizer.matrix.take(rows[:, :_BUNDLE_SIZE], axis=0)
    negatives = optimizer.matrix.take(rows[:, _BUNDLE_SIZE:], axis=0)
    pos_scores = np.einsum("bnd,bnd->bn", positives, predicted)
    pos_grad = weights * (_nce_probabilities(pos_scores) - 1)
    neg_grad = weights[:, None] * _nce_probabilities(negatives @ predicted.mT)
    optimizer.step(
        rows,
        np.hstack(
            [np.einsum("bnd,bn->bnd", predicted, pos_grad), neg_grad @ predicted]
        ),
    )
    return np.einsum("bnd,bn->bnd", positives, pos_grad) + neg_grad.mT @ negatives


def _nce_update_classes(
    optimizer: _Adagrad, predicted: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Like ``_nce_update_tokens``, but for classes. Each bundle has one target class per level."""
    embeddings = optimizer.matrix.take(rows, axis=0)
    score_grad = _nce_probabilities(embeddings @ predicted.mT)
    score_grad[:, :: 1 + _NOISE_SAMPLES] -= 1
    score_grad *= weights[:, None]
    optimizer.step(rows, score_grad @ predicted)
    return score_grad.mT @ embeddings


def _weighted_log_softmax(
    outputs: np.ndarray, priors: np.ndarray, predicted: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return ln(probability / prior) of each column's target under a prior-weighted softmax."""
    logits = outputs @ predicted
    priors = priors / priors.sum()
    target_logits = logits.take(targets * len(targets) + np.arange(len(targets)))
    with np.errstate(over="ignore", invalid="ignore"):
        sum_exp = priors @ np.exp(logits, out=logits)
    if _SMALLEST_SUM < sum_exp.min() and sum_exp.max() < _LARGEST_SUM:
        return target_logits - np.log(sum_exp)
    return target_logits - np.logaddexp.reduce(
        outputs @ predicted + np.log(priors)[:, None]
    )
