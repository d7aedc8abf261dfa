"""Tests for recompression anchors and for substring deduplication against a brute-force scan."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.ragged import mix
from gridloom.llm.recompression import window_anchors
from gridloom.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from gridloom.plans.scratch import store
from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_text,
    words_of,
)


def kept_words(texts, width):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            duplicate_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0),
    st.sampled_from([1, 2, 3, 5, 1000]),
    st.sampled_from([1, 4, 9, 20, 50]),
)
def test_equal_windows_have_equal_anchor_keys_regardless_of_context(
    seed, vocab_size, width
):
    rng = np.random.default_rng(seed)
    passage = np.resize(
        rng.integers(vocab_size, size=rng.integers(1, 2 * width + 1)), width + 3
    )
    parts = [
        (rng.integers(vocab_size, size=rng.integers(30)), passage) for _ in range(8)
    ]
    words = mix(
        np.concatenate([segment for part in parts for segment in part]).astype(
            np.uint64
        )
    )
    keys, anchors = window_anchors(words + np.uint64(seed % 2**64), width)
    anchors_by_window = {}
    for start in range(len(words) - width + 1):
        anchors_by_window.setdefault(words[start : start + width].tobytes(), []).append(
            anchors[start]
        )
    for anchor_indices in anchors_by_window.values():
        assert len(set(keys[anchor_indices])) == 1 and len(set(anchor_indices)) == len(
            anchor_indices
        )


def test_most_adjacent_windows_share_an_anchor():
    _, anchors = window_anchors(mix(np.arange(20_000, dtype=np.uint64)), 20)
    assert len(set(anchors)) < 20_000 / 5


@pytest.mark.parametrize("width, partitions", [(20, 7), (3, 1)])
def test_removes_only_repeat_occurrences_of_each_window(
    table, shuffled, width, partitions
):
    rng = random.Random(7)
    passage = generate_random_text(rng, 55)
    long_text = generate_random_text(rng, 60_000, 20)
    texts = [
        f"{generate_random_text(rng, rng.randrange(30))}\n{passage} {generate_random_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [replace_random_words(rng, passage, 1) for _ in range(20)] + [
        generate_random_text(rng, 400, 2) for _ in range(20)
    ]
    texts += [
        long_text,
        long_text[100_000:101_000],
        "a b c " * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [" ".join(passage.split()[3:end]) for end in (22, 22, 23, 23)]
    rng.shuffle(texts)
    docs = table(enumerate(texts), DOCS_SCHEMA).repartition(partitions)
    result = sorted(remove_repeated_passages(docs, width).collect())
    for row, text, expected_words in zip(
        result, texts, kept_words(texts, width), strict=True
    ):
        removed_positions = {
            start + n for start, count in row.removed for n in range(count)
        }
        assert words_of(row.text) == expected_words
        assert [
            word for n, word in enumerate(words_of(text)) if n not in removed_positions
        ] == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            len(removed_positions),
        )
        assert removed_positions or row.text == text


def test_preserves_whitespace_and_other_columns_with_null_and_duplicate_ids(table):
    rows = [(None, "a b c z"), (2, " x\n\na  b\tc\ny "), *[(1, "a b c")] * 2, (3, None)]
    result = remove_repeated_passages(
        corpus.with_conflicting_columns(table(rows, DOCS_SCHEMA)), 3
    )
    expected = [(None, "z"), (2, " x\n\ny "), *rows[2:]]
    assert_rows(result.select("doc_id", "text"), expected)
    corpus.assert_preserves_other_columns(result, "n_words")


def test_drops_emptied_documents_with_one_text_shuffle_and_one_udf_pass(table):
    docs = table(
        [(1, "a b c", 5), (2, "b c", 3), (3, "b c d", 5)],
        f"{DOCS_SCHEMA}, n_chars long",
    )
    result = drop_repeated_passages(store(docs).frame, 2)
    assert_rows(result, [(1, "a b c", 5), (3, "d", 1)])
    plan = corpus.get_physical_plan(result)
    assert plan.count("ArrowEvalPython") == 1
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", plan)


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_passages(table([], DOCS_SCHEMA)).collect() == []
