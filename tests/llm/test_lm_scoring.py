"""Tests for the GRU language model's numerical correctness and held-out document scores."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from gridloom.llm.gru import END, Network
from gridloom.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from gridloom.llm.queries import language_model_scores, load_documents
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lowercase_words,
    with_conflicting_columns,
)

TINY_NETWORK = Network(hidden=3, word_classes=2, group_classes=1, class_size=3)


@pytest.fixture
def parameters():
    return np.random.default_rng(10).normal(
        size=len(TINY_NETWORK.initial(np.ones(TINY_NETWORK.ids)))
    )


def reference_log_likelihood(parameters, tokens):
    """Compute the log-likelihood one token at a time using the standard GRU equations."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    w = TINY_NETWORK.view(parameters)
    state = np.zeros(3)
    total = 0
    for prev_token, token in zip([END, *tokens], tokens):
        input_proj = (
            w.from_input @ w.embedding[prev_token] + w.gate_bias[:, 0]
        ).reshape(3, 3)
        state_proj = (w.from_state @ state).reshape(3, 3)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, word_index = divmod(token, 3)
        total += log_softmax(w.class_out @ state + w.class_bias[:, 0])[class_id]
        total += log_softmax(
            w.word_out[class_id] @ state + w.word_bias[class_id, :, 0]
        )[word_index]
    return total


def compute_reference_scores(train_texts, texts):
    """Return `(n_tokens, n_known, base_score)` for each text, and the training token count."""
    counts = Counter(
        token for text in train_texts for token in (*lowercase_words(text), None)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_text = [
        [counts[token] for token in (*lowercase_words(text), None)] for text in texts
    ]
    base_scores = [
        math.fsum(math.log10((c + 0.5) / smoothed_total) for c in freqs)
        for freqs in freqs_by_text
    ]
    rows = [
        (len(freqs), sum(map(bool, freqs)), score)
        for freqs, score in zip(freqs_by_text, base_scores)
    ]
    return rows, counts.total()


def test_hidden_state_persists_through_documents_of_any_length(parameters):
    rng = np.random.default_rng(11)
    documents = [
        [*rng.integers(1, TINY_NETWORK.ids, size), END] for size in (3, 0, 9000, 3, 700)
    ]
    sizes = np.array(list(map(len, documents)))
    actual = TINY_NETWORK.log_likelihoods(parameters, np.concatenate(documents), sizes)
    assert actual == pytest.approx(
        [reference_log_likelihood(parameters, doc) for doc in documents]
    )


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(12)
    window = *rng.integers(TINY_NETWORK.ids, size=(2, 6, 4)), rng.normal(size=(4, 3))
    differences = [
        TINY_NETWORK.gradient(parameters + step, *window)[0]
        - TINY_NETWORK.gradient(parameters - step, *window)[0]
        for step in 1e-6 * np.eye(len(parameters))
    ]
    gradient = TINY_NETWORK.gradient(parameters, *window)[1]
    assert gradient == pytest.approx(np.array(differences) / 2e-6, abs=1e-7)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = sorted(load_documents(spark, data_dir).collect())
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    train_texts = [
        doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    expected, num_tokens = compute_reference_scores(
        train_texts, [doc.text for doc in docs]
    )
    result = sorted(language_model_scores(spark, data_dir).collect())
    assert [(row.held_out, row.train_tokens) for row in result] == [
        (h, num_tokens) for h in held_out
    ]
    assert_rows(
        [(row.n_tokens, row.n_known, row.base_score) for row in result], expected
    )
    gains = np.array(
        [(row.score - row.base_score, row.n_tokens) for row in result if row.held_out]
    )
    assert gains[:, 0].sum() / gains[:, 1].sum() > 0.15


def test_model_learns_word_order(table):
    sentence = "the cat sat on a mat "
    model = train_language_model(
        table([(n, sentence * (20 + n)) for n in range(80)], DOCS_SCHEMA)
    )
    eval_docs = table(
        [(0, sentence * 5), (1, "mat a on sat cat the " * 5)], DOCS_SCHEMA
    )
    forward, backward = sorted(score_documents(eval_docs, model).collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score / 3 and backward.score < backward.base_score
    )


def test_scores_are_independent_of_broadcast_vocabulary_size(table, shuffled):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ONE and unseen"), *[(-1, "one")] * 2]
    docs = with_conflicting_columns(table(rows, DOCS_SCHEMA))
    train_docs = docs.filter("doc_id >= 0").coalesce(1)
    partial_broadcast, full_broadcast = (
        score_documents(
            docs,
            train_language_model(
                train_docs, TrainingConfig(TINY_NETWORK, 1, head_words=size)
            ),
        )
        for size in (5, 1000)
    )
    expected = compute_reference_scores(EDGE_CASE_TEXTS, [text for _, text in rows])[0]
    assert_rows(partial_broadcast.select("n_tokens", "n_known", "base_score"), expected)
    assert_rows(partial_broadcast, full_broadcast.collect())
    assert all(-math.inf < row.score < 0 for row in partial_broadcast.collect())


def test_model_trained_on_empty_corpus_returns_finite_scores(table):
    model = train_language_model(table([], DOCS_SCHEMA))
    (row,) = score_documents(table([(1, "two words")], DOCS_SCHEMA), model).collect()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
    assert score_documents(table([], DOCS_SCHEMA), model).collect() == []
