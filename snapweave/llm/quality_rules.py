"""Unsupervised quality rules based on simple counts and distance from language profiles.

A reference profile holds a language's character class distribution and the frequencies of its most
common words. A document's two histograms are compared with these using Jensen-Shannon distance,
which ranges from 0 (identical distributions) to 1. All-caps text, markup, numeric tables and
keyword lists are far from every profile.
"""

from __future__ import annotations

import hashlib
import math
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from snapweave.functions.arrays import collect_in_order
from snapweave.llm.documents import with_fields
from snapweave.llm.words import (
    MAX_VOCAB_WORD_LENGTH,
    Words,
    count_words,
    map_texts,
    sizes_to_offsets,
    pair_ranks,
    sections,
    split_words,
    struct_array,
    utf8_bytes,
)
from snapweave.operators.combine import join_on
from snapweave.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Profiles are sent to every task. A column with more distinct values than this cannot hold real
# languages and is rejected.
MAX_LANGUAGES = 10_000

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "punctuation",
    "other",
)
_STOPS = ".,、。，"
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
}

_FIELDS = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, nearest_lang string, class_distance double,
    word_distance double
"""


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and common word distributions.

    ``word_shares`` has one entry for each of ``words``, plus a final one for all other words. A
    ``major`` language can also match documents with a different or missing language label.
    """

    lang: str | None
    major: bool
    class_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept.

    Attributes:
        min_words: Base rule: minimum word count.
        max_repeat_percent: Base rule: maximum percentage of words in repeated windows.
        class_distance: Maximum character class distance between a long text and a profile.
        word_distance: Maximum common word distance between a long text and a profile.
        class_guard: Minimum character count for the character class check to apply.
        word_guard: Minimum word count for the common word check to apply.
        chance_margin: Tolerance for sampling noise in short texts. Limits are widened by this
            multiple of the expected divergence of a true sample of the same length, but never
            enough to accept a text with none of the common words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    class_distance: float = 0.2
    word_distance: float = 0.25
    class_guard: int = 100
    word_guard: int = 50
    chance_margin: float = 1.5


def _lang(documents: DataFrame) -> Column:
    return (F.col("lang") if "lang" in documents.columns else F.lit(None)).cast(
        "string"
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        name = "space"
    elif character in _STOPS:
        name = "stop"
    elif character in SYMBOLS:
        name = "other"
    else:
        name = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
            category[0], "other"
        )
    return CHARACTER_CLASSES.index(name)


def _histograms(
    owners: np.ndarray, bins: np.ndarray, rows: int, width: int
) -> np.ndarray:
    return np.bincount(owners * width + bins, minlength=rows * width).reshape(
        rows, width
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    chunks, first_sections = sections(texts)
    return np.add.reduceat(
        np.vstack([_count_section_classes(chunk) for chunk in chunks]), first_sections
    )


def _count_section_classes(texts: pa.Array) -> np.ndarray:
    joined = utf8_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    class_lookup = np.bincount(code_points)
    present = np.flatnonzero(class_lookup)
    class_lookup[present] = [
        _classify_character(chr(code_point)) for code_point in present
    ]
    owners = np.repeat(np.arange(len(texts)), pc.utf8_length(texts))
    return _histograms(
        owners, class_lookup[code_points], len(texts), len(CHARACTER_CLASSES)
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def jensen_shannon(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return each row's base-2 Jensen-Shannon distance from the ``expected`` distribution."""
    observed = _normalize_counts(counts)
    mixture = (observed + expected) / 2

    def kl_divergence(probs: np.ndarray) -> np.ndarray:
        ratio = np.divide(probs, mixture, out=np.ones_like(mixture), where=probs > 0)
        return (probs * np.log2(ratio)).sum(axis=-1)

    return np.sqrt(
        np.clip((kl_divergence(observed) + kl_divergence(expected)) / 2, 0, 1)
    )


def _median_class_shares(documents: DataFrame) -> DataFrame:
    """Compute each character class's median share per language, which is robust to outliers.

    Shares are quantized to thousandths, so an exact median needs little state. ``n_texts`` is an
    approximate count of distinct texts and only matters when it is small.
    """
    num_classes = len(CHARACTER_CLASSES)

    def quantize_class_shares(texts: pa.Array) -> pa.Array:
        rounded = np.rint(
            1000 * _normalize_counts(_count_character_classes(texts))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_classes, rounded.ravel()
        )

    medians = F.array(
        *(F.median(F.col("shares")[index]) for index in range(num_classes))
    )
    return (
        documents.where(F.col("text") != "")
        .select(
            _lang(documents).alias("group"),
            map_texts(quantize_class_shares, "array<int>").alias("shares"),
            F.xxhash64("text").alias("digest"),
        )
        .groupBy("group")
        .agg(
            medians.alias("classes"), F.approx_count_distinct("digest").alias("n_texts")
        )
    )


def _build_language_profile(
    lang_stats: Row, prior_stats: Row, major: bool, common_words: int
) -> LanguageProfile:
    """Build a profile, shrinking it toward ``prior_stats`` when the language has few texts."""
    shrinkage = 1 / lang_stats["n_texts"] ** 2
    class_shares, word_shares = 0, Counter()
    for stats, weight in [(lang_stats, 1 - shrinkage), (prior_stats, shrinkage)]:
        class_shares += weight * _normalize_counts(np.array(stats["classes"]))
        word_shares += {
            word: weight * count / stats["total"] for word, count in stats["common"]
        }
    words, shares = zip(*word_shares.most_common(common_words))
    other_share = max(0, 1 - sum(shares))
    return LanguageProfile(
        lang_stats["group"],
        major,
        class_shares,
        words,
        np.array([*shares, other_share]),
    )


def fit_language_profiles(
    documents: DataFrame, common_words: int = 24, major_share: float = 0.01
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` from all its documents, most of which must be good quality.

    The input may be the corpus being filtered. To avoid validating a document against itself, a
    language with n distinct texts takes 1/n² of its profile from the language with the most words
    (all of it when n is 1). That language is major, as is any with at least ``major_share`` of all
    words. Null counts as a language only if it is the largest, as in an unlabelled corpus.

    Texts with no words produce no profile. Raises ``ValueError`` if ``lang`` has more than
    ``MAX_LANGUAGES`` distinct values.
    """
    word_counts = materialize(count_words(documents, _lang(documents)))
    lang_stats = word_counts.rows.groupBy("group").agg(F.sum("count").alias("total"))
    rank_window = Window.partitionBy("group").orderBy(F.desc("count"), "word")
    is_long = F.octet_length("word") > MAX_VOCAB_WORD_LENGTH
    hashed_word = F.concat(F.lit(" "), F.sha2("word", 256))
    top_words = (
        word_counts.rows.withColumn(
            "word", F.when(is_long, hashed_word).otherwise(F.col("word"))
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= common_words)
        .groupBy("group")
        .agg(collect_in_order(F.struct("word", "count"), "rank").alias("common"))
    )
    for stats in (top_words, _median_class_shares(documents)):
        lang_stats = join_on(lang_stats, stats, ["group"], "left", match_nulls=True)
    rows = lang_stats.orderBy(F.asc_nulls_last("group")).take(MAX_LANGUAGES + 1)
    word_counts.discard()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    largest = max(rows, key=lambda row: row["total"], default=None)
    major_threshold = major_share * sum(row["total"] for row in rows)
    return [
        _build_language_profile(
            row,
            largest,
            row is largest or row["total"] >= major_threshold,
            common_words,
        )
        for row in rows
        if row["group"] is not None or row is largest
    ]


def _to_vocab_keys(words: pa.Array) -> pa.Array:
    """Convert words to profile vocabulary keys by lowercasing ASCII and hashing long words.

    Digests are prefixed with a space so they cannot collide with a real word.
    """
    words = pc.ascii_lower(words)
    is_long = pc.greater(pc.binary_length(words), MAX_VOCAB_WORD_LENGTH)
    if not (long_words := words.filter(is_long).cast("binary").to_pylist()):
        return words
    digests = [f" {hashlib.sha256(word).hexdigest()}" for word in long_words]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeats(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a window repeated within that text.

    Windows are compared exactly using prefix doubling: equal spans share a code, and the codes of
    two adjacent spans combine into the code of a span twice as long.
    """
    codes = pair_ranks(
        words.owners, words.values.dictionary_encode().indices.to_numpy()
    )
    for level in range(int(math.log2(REPEAT_WINDOW))):
        codes = pair_ranks(codes[: -(1 << level)], codes[1 << level :])
    # Codes include the text index, so a window that crosses a text boundary is always unique.
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    covered = np.zeros(len(words.owners), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))


def _base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    raw_texts = texts.cast("binary").to_pylist()
    symbols = SYMBOLS.encode()
    char_offsets = sizes_to_offsets(pc.utf8_length(words.values).to_numpy())
    return {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[sizes_to_offsets(words.counts)]),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, symbols)) for text in raw_texts]
        ),
        "n_dup_lines": np.array([_count_repeated_lines(text) for text in raw_texts]),
        "n_repeat_words": _count_words_in_repeats(words),
    }


def _max_word_distance(shares: np.ndarray, limit: float) -> float:
    """Return a cap just below the distance of a text with no common words.

    Returns infinity if ``limit`` already accepts such a text.
    """
    no_common_words = np.append(np.zeros(len(shares) - 1), 1)
    max_limit = float(jensen_shannon(no_common_words, shares)) - 1e-9
    return max_limit if max_limit > limit else math.inf


def _compute_distances(
    counts: np.ndarray,
    shares: np.ndarray,
    limit: float,
    max_limit: float,
    min_size: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances (NaN for samples below ``min_size``) and ratios to the adjusted limit."""
    sample_size = counts.sum(axis=1)
    distance = np.where(
        sample_size >= max(min_size, 1), jensen_shannon(counts, shares), np.nan
    )
    expected_divergence = (len(shares) - 1) / (
        8 * math.log(2) * np.maximum(sample_size, 1)
    )
    adjusted_limit = np.minimum(
        np.sqrt(limit**2 + margin * expected_divergence), max_limit
    )
    return distance, np.nan_to_num(distance) / adjusted_limit


def _match_language_profiles(
    texts: pa.Array,
    langs: pa.Array,
    words: Words,
    references: Sequence[LanguageProfile],
    limits: QualityThresholds,
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return a mask of texts that pass the distance checks, and their nearest-profile metrics."""
    batch_langs = set(langs.unique().to_pylist())
    langs = langs.to_numpy(zero_copy_only=False)
    references = [
        profile
        for profile in references
        if profile.major or profile.lang in batch_langs
    ]
    vocab = sorted({word for profile in references for word in profile.words})
    word_to_id = {word: word_id for word_id, word in enumerate(vocab)}
    word_ids = pc.index_in(_to_vocab_keys(words.values), pa.array(vocab, pa.string()))
    owners = words.owners[np.asarray(word_ids.is_valid())]
    word_ids = word_ids.drop_null().to_numpy()
    class_counts = _count_character_classes(texts)

    best_ratio = np.full(len(texts), np.inf)
    nearest_lang = np.full(len(texts), None)
    best_distances = np.full((2, len(texts)), np.nan)
    for profile in references:
        other_bin = len(profile.words)
        bins = np.full(len(vocab), other_bin)
        bins[[word_to_id[word] for word in profile.words]] = range(other_bin)
        word_counts = _histograms(owners, bins[word_ids], len(texts), other_bin + 1)
        word_counts[:, other_bin] += words.counts - word_counts.sum(axis=1)
        class_shares = profile.class_shares
        word_shares = profile.word_shares
        max_word_limit = _max_word_distance(word_shares, limits.word_distance)
        checks = [
            (
                class_counts,
                class_shares,
                limits.class_distance,
                math.inf,
                limits.class_guard,
            ),
            (
                word_counts,
                word_shares,
                limits.word_distance,
                max_word_limit,
                limits.word_guard,
            ),
        ]
        distances, ratios = np.stack(
            [_compute_distances(*check, limits.chance_margin) for check in checks], 1
        )
        is_closer = (ratios.max(axis=0) < best_ratio) & (
            profile.major | (langs == profile.lang)
        )
        best_ratio[is_closer], nearest_lang[is_closer] = (
            ratios.max(axis=0)[is_closer],
            profile.lang,
        )
        best_distances[:, is_closer] = distances[:, is_closer]
    return (best_ratio <= 1) | np.isinf(best_ratio), {
        "nearest_lang": pa.array(
            nearest_lang, pa.string(), mask=np.isnan(best_distances).all(axis=0)
        ),
        "class_distance": pa.array(best_distances[0], from_pandas=True),
        "word_distance": pa.array(best_distances[1], from_pandas=True),
    }


def apply_quality_rules(
    documents: DataFrame,
    references: Sequence[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, profile distances and a ``kept`` flag for each text, without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in 8-grams repeated within the text). ``base_failed`` flags texts that are too short or too
    repetitive, including empty ones.

    Any other text is kept if it is within both distance limits of its own ``lang`` or of a major
    language. ``nearest_lang`` is the best match (the first in a tie), and ``class_distance`` and
    ``word_distance`` are measured against it. If a check is skipped because the text is too short
    or no profile applies, its distance is null and it does not reject the text.

    Null text is treated as empty. Long texts are not truncated. All rows, including duplicates,
    and other columns are preserved.
    """

    def evaluate_batch(texts: pa.Array, langs: pa.Array) -> pa.Array:
        words = split_words(texts)
        counts = _base_counts(texts, words)
        is_repetitive = (
            100 * counts["n_repeat_words"] > limits.max_repeat_percent * words.counts
        )
        base_failed = (words.counts < limits.min_words) | is_repetitive
        within_limits, metrics = _match_language_profiles(
            texts, langs, words, references, limits
        )
        return struct_array(
            **counts,
            base_failed=base_failed,
            kept=within_limits & ~base_failed,
            **metrics,
        )

    return with_fields(documents, map_texts(evaluate_batch, _FIELDS, _lang(documents)))
