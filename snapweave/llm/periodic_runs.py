"""Detect repetition loops in text by finding all periodic word runs with seed-and-extend.

A run of period q is a span in which words q positions apart are equal, so it lies on diagonal q of
the text's self-alignment. It overlaps its shifted copy by at least some k words, so it contains a
k-gram that recurs q words later. Such a pair of occurrences is a *seed*.

Periods are processed in bands, each using the largest k guaranteed for all of its runs. A band ends
at period k. Within a run, the next occurrence of a k-gram is then exactly one period away, because
a primitive word cannot occur in the middle of its own square. Only consecutive occurrences need to
be paired, so the number of seeds is linear rather than quadratic in the number of repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapweave.llm.documents import with_fields
from snapweave.llm.words import (
    map_texts,
    sizes_to_offsets,
    pair_ranks,
    split_words,
    struct_array,
)

_FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError(
                "min_repeats must be at least 3, or the bands would not widen"
            )

    def overlap(self, min_period: int) -> int:
        """Return the minimum self-overlap, in words, of a run with period >= ``min_period``."""
        periods = range(min_period, max(min_period, self.min_words) + 1)
        return min(
            max(self.min_words, self.min_repeats * period) - period
            for period in periods
        )


class _RepeatedNgrams(NamedTuple):
    """Repeated ``k``-grams and their sorted positions (``places``). Equal k-grams share a code."""

    k: int
    places: np.ndarray
    codes: np.ndarray

    @classmethod
    def repeated(
        cls, k: int, positions: np.ndarray, codes: np.ndarray
    ) -> _RepeatedNgrams:
        is_repeated = (np.bincount(codes) > 1)[codes]
        return cls(k, positions[is_repeated], codes[is_repeated])

    def lengthened(self, k: int) -> _RepeatedNgrams:
        """Extend to ``k``-grams, encoding each exactly from two shorter n-grams that cover it."""
        ngrams = self
        while ngrams.k < k:
            step = min(ngrams.k, k - ngrams.k)
            suffix_idx = np.searchsorted(ngrams.places[:-1], ngrams.places + step)
            has_suffix = ngrams.places[suffix_idx] == ngrams.places + step
            codes = pair_ranks(
                ngrams.codes[has_suffix], ngrams.codes[suffix_idx[has_suffix]]
            )
            ngrams = _RepeatedNgrams.repeated(
                ngrams.k + step, ngrams.places[has_suffix], codes
            )
        return ngrams

    def seeds(self, min_period: int) -> Iterator[tuple[int, int]]:
        """Return ``(position, lag)`` pairs with ``min_period <= lag <= k``, in position order.

        The lag is the distance in words to the k-gram's next occurrence.
        """
        order = np.argsort(self.codes, kind="stable")
        lags = np.zeros_like(self.places)
        lags[order[:-1]] = np.diff(self.places[order]) * (
            np.diff(self.codes[order]) == 0
        )
        in_band = (min_period <= lags) & (lags <= self.k)
        return zip(self.places[in_band].data, lags[in_band].data)


def _extend(symbols: np.ndarray, end: int, lag: int) -> int:
    """Advance ``end`` while each symbol equals the one ``lag`` positions earlier, and return it."""
    chunk_size = 16
    while len(chunk := symbols[end : end + chunk_size]):
        mismatches = chunk != symbols[end - lag : end - lag + len(chunk)]
        if mismatches.any():
            return end + int(mismatches.argmax())
        end, chunk_size = end + len(chunk), 4 * chunk_size
    return end


def maximal_runs(symbols: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return a (start, length, period) row for every run, sorted by start and then period.

    A span's first seed is at its start, so it only needs extending to the right. ``end_by_lag``
    tracks the furthest end on each diagonal so that seeds already covered are skipped.
    """
    ngrams = _RepeatedNgrams.repeated(
        1, np.arange(len(symbols), dtype=np.int32), symbols
    )
    runs, end_by_lag, min_period = [], {}, 1
    while len(ngrams.places):
        ngrams = ngrams.lengthened(k := rule.overlap(min_period))
        for start, lag in ngrams.seeds(min_period):
            if start + lag + k > end_by_lag.get(lag, 0):
                end_by_lag[lag] = end = _extend(symbols, start + lag + k, lag)
                if end - start >= max(rule.min_words, rule.min_repeats * lag):
                    runs.append((start, end - start, lag))
        min_period = k + 1
    runs.sort(key=lambda run: (run[0], run[2]))
    return np.array(runs, np.int64).reshape(-1, 3)


def _lists(owners: np.ndarray, items: pa.Array, texts: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(owners, minlength=texts)), items
    )


def _detect_and_collapse_runs(texts: pa.Array, rule: RunRule) -> pa.StructArray:
    words = split_words(texts)
    # Symbols encode the text index, so seeds and runs never cross text boundaries.
    symbols = pair_ranks(
        words.owners, words.values.dictionary_encode().indices.to_numpy()
    )
    start, length, period = maximal_runs(symbols, rule).T

    coverage_deltas = np.zeros(len(symbols) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0

    owners = words.owners[start]
    start_in_text = start - sizes_to_offsets(words.counts)[owners]
    runs = struct_array(start=start_in_text, length=length, period=period)
    kept_words = _lists(
        words.owners[keep_mask],
        words.values.filter(keep_mask).cast(pa.string()),
        len(texts),
    )
    return struct_array(
        runs=_lists(owners, runs, len(texts)), collapsed=pc.binary_join(kept_words, " ")
    )


def find_periodic_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add each text's ``runs`` and a ``collapsed`` text with one period per run, without a shuffle.

    Each run is maximal and has a ``start`` (zero-based word offset), a ``length`` and its smallest
    ``period``. Runs may overlap or nest, and are sorted by start, then period. Words are compared
    exactly. A word is dropped if it falls in any run after that run's first period, and
    ``collapsed`` joins the remaining words with single spaces.

    Null or empty text has no runs and collapses to an empty string. Long texts are not truncated.
    All rows, including duplicates, and other columns are preserved. Empty input gives empty output.
    """
    return with_fields(
        documents,
        map_texts(lambda texts: _detect_and_collapse_runs(texts, rule), _FIELDS),
    )
