"""Test counts and distances against reference implementations, and verdicts against labels."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from snapweave.llm import jobs, quality_rules
from snapweave.llm.quality_rules import (
    apply_quality_rules,
    fit_language_profiles,
    jensen_shannon,
)
from snapweave.llm.words import split_words
from tests.compare import collect_sorted
from tests.llm import corpus
from tests.llm.corpus import generate_text

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CASELESS_TEXT = " ".join(chr(0x4E00 + offset) * 3 for offset in range(60))


def expected_counts(text: str | None) -> list:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    ]


def _to_greek(text: str) -> str:
    return text.translate({ord("a") + n: ord("α") + n for n in range(25)})


@pytest.fixture(scope="module")
def references(spark):
    rows = [(n, generate_text(n), "xx", None) for n in range(400)]
    rows += [
        (n, generate_text(n).upper().replace(" ", "!! "), "xx", None) for n in range(8)
    ]
    rows += [(n, _to_greek(generate_text(n)), "yy", None) for n in range(20)]
    rows += [(n, CASELESS_TEXT[n:], "zz", None) for n in range(6)]
    rows += [(0, generate_text(0).upper(), None, None)]
    return fit_language_profiles(corpus.documents(spark, rows), common_words=8)


def test_jensen_shannon_distances():
    distances = jensen_shannon(
        np.array([[3, 3, 0], [0, 0, 5], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_language_profiles_reflect_typical_documents(references):
    assert {profile.lang: profile.major for profile in references} == {
        "xx": True,
        "yy": True,
        "zz": False,
    }
    latin_profile = references[0]
    assert set(latin_profile.words) == {"the", "of", "and", "to", "in", "a", "is", "it"}
    assert latin_profile.word_shares.sum() == pytest.approx(1)
    assert latin_profile.class_shares[1] == 0


def test_verdicts_and_minimum_length_thresholds(spark, references):
    def generate_keywords(count: int) -> str:
        return " ".join(
            [word for word in generate_text(90, 900).split() if len(word) > 5][:count]
        )

    texts = [
        generate_text(91, 400),
        _to_greek(generate_text(92)),
        generate_text(93).upper(),
        generate_keywords(400),
        generate_keywords(30),
    ]
    texts += [" ".join("ABCDEFGHIJKLMNOPQRSTUVWXYZ")]
    verdicts_df = apply_quality_rules(
        corpus.documents_from_texts(spark, texts), references
    )
    exprs = "kept", "class_distance IS NULL", "word_distance IS NULL"
    assert [
        row[1:] for row in collect_sorted(verdicts_df.selectExpr("doc_id", *exprs))
    ] == [
        (True, False, False),
        (True, False, False),
        (False, False, False),
        (False, False, False),
        (True, False, True),
        (True, True, True),
    ]


@pytest.mark.parametrize("length", [49, 50, 56, 73, 85, 200])
def test_text_without_common_words_fails_at_or_above_minimum_length(length):
    # Synthetic language whose 24 common words account for 24% of its text.
    common_words = tuple(f"c{i}" for i in range(24))
    rare_words = [f"x{i}" for i in range(length)]
    mixed_words = [
        word if n % 4 else common_words[n // 4 % 24]
        for n, word in enumerate(rare_words)
    ]
    texts = pa.array([" ".join(mixed_words), " ".join(rare_words)])
    langs = pa.array(["xx", "xx"])
    class_shares = quality_rules._normalize_counts(
        quality_rules._count_character_classes(texts)
    )[0]
    profile = quality_rules.LanguageProfile(
        "xx", True, class_shares, common_words, np.array([0.01] * 24 + [0.76])
    )
    thresholds = quality_rules.QualityThresholds()
    matched, _ = quality_rules._match_language_profiles(
        texts, langs, split_words(texts), [profile], thresholds
    )
    assert matched.tolist() == [True, length < thresholds.word_guard]


def test_rare_language_profile_applies_only_to_its_own_documents(spark, references):
    rows = [
        (1, CASELESS_TEXT, "zz", None),
        (2, CASELESS_TEXT, "xx", None),
        (3, generate_text(94), None, None),
    ]
    verdicts_df = apply_quality_rules(corpus.documents(spark, rows), references)
    assert collect_sorted(verdicts_df, "doc_id", "kept") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_unique_language_label_does_not_bypass_quality_rules(spark, sample_dir):
    rejected_df = jobs.rule_verdicts(spark, sample_dir).where(
        "NOT base_failed AND NOT kept"
    )
    rejected_ids = {doc_id for (doc_id,) in collect_sorted(rejected_df, "doc_id")}
    rows = [
        tuple(row.values())[:4]
        for row in corpus.read_sample_table(sample_dir, "documents")
    ]
    relabelled = [
        (n, text, f"own{n}", None) for n, text, *_ in rows if n in rejected_ids
    ] * 3
    profiles = fit_language_profiles(corpus.documents(spark, rows + relabelled))
    verdicts_df = apply_quality_rules(corpus.documents(spark, relabelled), profiles)
    assert len(rejected_ids) > 20
    assert collect_sorted(verdicts_df.where("kept"), "doc_id") == []


def test_very_long_words_can_be_common(spark):
    texts = [generate_text(n).replace("the ", "the" * 30 + " ") for n in range(10)]
    profiles = fit_language_profiles(
        corpus.documents_from_texts(spark, texts), common_words=8
    )
    baseline = fit_language_profiles(
        corpus.documents_from_texts(spark, [generate_text(n) for n in range(10)]),
        common_words=8,
    )
    assert sum(word.startswith(" ") for word in profiles[0].words) == 1
    (long_word_distance,), (baseline_distance,) = (
        apply_quality_rules(corpus.documents_from_texts(spark, [text]), fitted)
        .select("word_distance")
        .first()
        for text, fitted in [(texts[0], profiles), (generate_text(0), baseline)]
    )
    assert long_word_distance == pytest.approx(baseline_distance, abs=0.03)


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            corpus.documents(spark, [(1, "a", lang, None) for lang in "xyz"])
        )


def _distance(counts: list[int], shares: list[float]) -> float:
    pairs = [(count / sum(counts), share) for count, share in zip(counts, shares)]
    terms = (
        prob * math.log2(2 * prob / sum(pair))
        for pair in pairs
        for prob in pair
        if prob
    )
    return math.sqrt(max(sum(terms), 0) / 2)


def _matches_reference(text: str, profile: quality_rules.LanguageProfile) -> bool:
    def adjust_for_sample_size(threshold: float, counts: list[int]) -> float:
        return math.sqrt(
            threshold**2 + 1.5 * (len(counts) - 1) / (8 * math.log(2) * sum(counts))
        )

    counter = Counter(map(quality_rules._classify_character, text))
    words = corpus.words(corpus.lower(text))
    class_counts = [counter[i] for i in range(len(profile.class_shares))]
    if len(text) >= 100 and _distance(
        class_counts, profile.class_shares
    ) > adjust_for_sample_size(0.2, class_counts):
        return False
    word_counts = [words.count(word) for word in profile.words]
    word_counts.append(len(words) - sum(word_counts))
    distance = _distance(word_counts, profile.word_shares)
    no_common_distance = _distance([0] * len(profile.words) + [1], profile.word_shares)
    fails_hard_limit = distance >= no_common_distance > 0.25
    return len(words) < 50 or (
        distance <= adjust_for_sample_size(0.25, word_counts) and not fails_hard_limit
    )


def test_verdicts_match_reference_implementation(spark, sample_dir):
    documents_df = jobs.read_table(spark, sample_dir, "documents")
    profiles = fit_language_profiles(documents_df)
    for row in (
        apply_quality_rules(documents_df, profiles).where("NOT base_failed").collect()
    ):
        candidates = (
            profile for profile in profiles if profile.major or profile.lang == row.lang
        )
        assert row.kept == any(
            _matches_reference(row.text, profile) for profile in candidates
        )


def test_nearest_language_tie_resolves_to_first_profile(spark, references):
    tied_profiles = [replace(references[0], lang=lang) for lang in ("b", "a")]
    verdicts_df = apply_quality_rules(
        corpus.documents_from_texts(spark, [generate_text(1)]), tied_profiles
    )
    assert collect_sorted(verdicts_df, "nearest_lang") == [("b",)]


def test_missing_lang_column_produces_single_profile(spark):
    (profile,) = fit_language_profiles(
        corpus.documents_from_texts(spark, [generate_text(1)]).drop("lang")
    )
    assert (profile.lang, profile.major) == (None, True)


def test_handles_edge_case_rows(spark):
    ngram = "a b c d e f g h"
    boundary_texts = [
        f"{ngram} x {ngram}",
        "a b c d",
        "e f g h",
        "a b c d",
        "e f g h",
        "z " * 9,
        "z " * 8,
    ]
    rows = corpus.edge_case_rows() + [(0, text, "xx", None) for text in boundary_texts]
    edge_case_df = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "kept", "n_words"
    ).coalesce(1)
    verdicts = corpus.collect_records(
        apply_quality_rules(edge_case_df, fit_language_profiles(edge_case_df))
    )
    assert len(verdicts) == len(rows)
    for row in verdicts:
        assert [row[name] for name in COUNT_COLUMNS] == expected_counts(row["text"])
        assert not (row["kept"] and row["base_failed"])


def test_empty_corpus_produces_no_profiles_and_skips_profile_checks(spark):
    empty_df = corpus.documents(spark, [])
    assert fit_language_profiles(empty_df) == []
    assert apply_quality_rules(empty_df, []).isEmpty()
    verdicts_df = apply_quality_rules(
        corpus.documents_from_texts(spark, [None, generate_text(1).upper()]), []
    )
    assert collect_sorted(verdicts_df, "kept", "class_distance") == [
        (False, None),
        (True, None),
    ]


def test_sample_verdicts_agree_with_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in jobs.rule_verdicts(spark, sample_dir).collect()
    }
    for row in corpus.read_sample_table(sample_dir, "documents"):
        assert [
            verdicts[row["doc_id"]][name] for name in COUNT_COLUMNS
        ] == expected_counts(row["text"])
    kept_by_label = {0: [], 1: []}
    for label in corpus.read_sample_table(sample_dir, "labels"):
        if not (verdict := verdicts[label["doc_id"]]).base_failed:
            kept_by_label[label["quality"]].append(verdict.kept)
    assert np.mean(kept_by_label[1]) >= 0.98
    assert np.mean(kept_by_label[0]) <= 0.15
