"""Tests for the string kernel against n-gram sets, and for held-out language ID accuracy."""

from __future__ import annotations

import math
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm.language_id import (
    KernelRidge,
    fit_language_classifier,
    identify_languages,
    filter_by_language_score,
)
from gridloom.llm.queries import load_documents, predicted_languages
from gridloom.llm.string_kernel import SpectrumKernel
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS

LABELLED_SCHEMA = "lang string, text string"
texts = st.lists(st.none() | st.text("abBé 日", max_size=12), min_size=1, max_size=10)


def grams(text):
    padded = f" {text.lower()} " if text else ""
    return {padded[n : n + size] for size in range(1, 5) for n in range(len(padded))}


@given(texts, texts)
def test_kernel_matches_normalized_ngram_overlap(input_texts, landmarks):
    expected = [
        [
            len(ngrams & landmark_ngrams)
            / math.sqrt(len(ngrams) * len(landmark_ngrams) or 1)
            for landmark_ngrams in map(grams, landmarks)
        ]
        for ngrams in map(grams, input_texts)
    ]
    kernel = SpectrumKernel(pa.array(landmarks, pa.string()), 4)
    assert kernel(pa.array(input_texts, pa.string())) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("letters", [1000, 70_000])
def test_kernel_is_exact_for_large_alphabets(letters):
    # Synthetic text with no repeated characters.
    full_text = "".join(map(chr, range(0x20000, 0x20000 + letters)))
    landmark = "\0" + full_text[:500] * 2
    ngrams = grams(full_text)
    landmark_ngrams = grams(landmark)
    expected = [
        len(ngrams & landmark_ngrams) / math.sqrt(len(ngrams) * len(landmark_ngrams)),
        1,
    ]
    actual = SpectrumKernel(pa.array([landmark]), 4)(pa.array([full_text, landmark]))
    assert actual.ravel() == pytest.approx(expected)


@given(texts, texts, st.integers(1, 6))
def test_expansion_equals_kernel_times_coefficients(
    input_texts, landmarks, max_ngram_size
):
    kernel = SpectrumKernel(pa.array(landmarks, pa.string()), max_ngram_size)
    coefficients = np.random.default_rng(1).normal(size=(len(landmarks), 3))
    column = pa.array(input_texts, pa.string())
    assert kernel.times(coefficients)(column) == pytest.approx(
        kernel(column) @ coefficients
    )


def test_expansion_is_batch_independent():
    rows = [*EDGE_CASE_TEXTS, "some other words", "wordy sums"]
    kernel = SpectrumKernel(pa.array(["some words", "others"]), 4)
    expansion = kernel.times(np.array([[0.1, -0.7], [0.3, 0.9]]))
    unbatched = np.vstack([expansion(pa.array([text], pa.string())) for text in rows])
    batched = expansion(pa.array(rows + rows[::-1], pa.string()))
    assert np.array_equal(batched, np.vstack([unbatched, unbatched[::-1]]))
    assert not expansion(pa.array([None, ""])).any()
    assert expansion(pa.array([], pa.string())).shape == (0, 2)


def test_scoring_sorts_each_position_once_and_skips_landmark_comparisons(
    table, monkeypatch
):
    # Two synthetic languages.
    classifier = fit_language_classifier(
        table([("aa", "abab ba"), ("xx", "xyxy yx")], LABELLED_SCHEMA)
    )
    text = "abab ba " * 1000
    sort_spy = Mock(wraps=np.sort)
    monkeypatch.setattr(np, "sort", sort_spy)
    monkeypatch.setattr(np, "unpackbits", Mock(side_effect=AssertionError))
    assert classifier.predict(pa.array([text]))[0].to_pylist() == ["aa"]
    assert sum(call.args[0].size for call in sort_spy.call_args_list) < 1.1 * len(text)


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions = predicted_languages(spark, data_dir).join(
        load_documents(spark, data_dir), "doc_id"
    )
    rows = predictions.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.95


def test_model_fit_on_small_sample_of_imbalanced_corpus_classifies_full_texts(table):
    # Three synthetic languages with imbalanced classes, plus rows that are unusable for training.
    rows = [("aa", f"abab {'ba' * n}") for n in range(300)] + [("aa", "abba")] * 300
    rows += [
        ("xx", "xyxy yx"),
        ("xx", "yxy"),
        ("mm", "mnm"),
        (None, "q"),
        ("q", "1"),
        ("q", None),
    ]
    classifier = fit_language_classifier(
        table(rows, LABELLED_SCHEMA), KernelRidge(texts_per_language=10)
    )
    assert (
        classifier.languages == ["aa", "mm", "xx"] and classifier.kernel.landmarks <= 13
    )

    eval_rows = [
        (0, "BABA"),
        (1, "." * 200_000 + " xyx"),
        (2, "1 2"),
        (3, None),
        (None, "ab"),
    ]
    filtered = filter_by_language_score(
        corpus.with_conflicting_columns(table(eval_rows, DOCS_SCHEMA)), classifier
    )
    predictions = identify_languages(filtered, classifier)
    assert_rows(
        predictions.select("doc_id", "lang_pred"), [(0, "aa"), (1, "xx"), (None, "aa")]
    )
    corpus.assert_preserves_other_columns(filtered)


def test_learns_languages_with_only_duplicate_texts(table):
    # Synthetic languages with a single text each, repeated far more often than the sample size.
    rows = [("aa", "abab ba"), ("mm", "mnm nm"), ("xx", "xyxy yx")]
    duplicates = table(rows * 500, LABELLED_SCHEMA)
    classifier = fit_language_classifier(duplicates, KernelRidge(texts_per_language=2))
    predictions = identify_languages(table(rows, LABELLED_SCHEMA), classifier)
    assert_rows(predictions.select("lang_pred", "text"), rows)


@pytest.mark.parametrize("labelled", [[], [("en", "some words")]])
def test_language_is_undetermined_without_letters_or_training_data(table, labelled):
    classifier = fit_language_classifier(table(labelled, LABELLED_SCHEMA))
    for row in identify_languages(
        table(enumerate(EDGE_CASE_TEXTS), DOCS_SCHEMA), classifier
    ).collect():
        is_classifiable = labelled and any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ("en" if is_classifiable else "und") and (
            is_classifiable or row.score == 0
        )
    assert identify_languages(table([], DOCS_SCHEMA), classifier).collect() == []
