"""Tests for vectorized word splitting and hashing against a pure Python reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm.ragged import chunks
from gridloom.llm.words import Words, dictionary_encode_words
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

texts = st.lists(
    st.none() | st.text("ab\x00é \t\n\r\x0b\x1f ", max_size=40), min_size=2
)


@given(texts)
def test_word_splitting_respects_row_boundaries_in_sliced_column(input_texts):
    column = pa.array(input_texts, pa.string())[1:]
    expected = list(map(words_of, input_texts[1:]))
    dictionary, codes, counts = dictionary_encode_words(column)
    assert counts.tolist() == list(map(len, expected))
    assert dictionary.take(codes).to_pylist() == [
        word for words in expected for word in words
    ]


def test_hashes_match_only_for_equal_words():
    similar_words = [
        f"{'a' * n}{suffix}"
        for n in range(40)
        for suffix in ("", "\x00", "b", "b" + "a" * 8)
    ]
    words = Words(
        pa.array(
            [
                " ".join(similar_words),
                *EDGE_CASE_TEXTS,
                " ".join(reversed(similar_words)),
            ]
        )
    )
    pairs = set(zip(words.strings().to_pylist(), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_chunks_cover_all_rows_and_isolate_oversized_values():
    column = pa.array(["ab", None, "cd", "e" * 9, "", "f", "g", "h"])
    result = [np.arange(8)[rows].tolist() for rows in chunks(column, 4, rows=3)]
    assert result == [[0, 1, 2], [3], [4, 5, 6], [7]]
