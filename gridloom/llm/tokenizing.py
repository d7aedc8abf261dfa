"""Document tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridloom.llm.columns import with_computed_columns
from gridloom.llm.ragged import as_binary, as_struct, bytes_of, chunks, offsets_of
from gridloom.llm.words import dictionary_encode_words
from gridloom.plans.models import broadcast_model

ID_BYTES = 4

_CACHE_BYTES = 64 * 2**20
# Synthetic texts used to check whether a tokenizer treats whitespace only as a word separator.
_PROBE_TEXTS = ["one two,  Three.\n\nfour's\t5 6\r\n(é) - -", " the  end of the line "]


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve `name` relative to $TOKENIZER_DIR, unless it is an absolute path."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def with_token_ids(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Add `ids`: the text's token ids followed by `eos_id`, packed as little-endian uint32.

    No special tokens are added, and null text is treated as empty. The tokenizer is loaded on the
    driver and broadcast to the executors. If it discards whitespace, each distinct word is encoded
    only once, which is several times faster and gives the same ids.
    """
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(tokenizer_file)))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probes = pa.array(_PROBE_TEXTS)
    text_encoder = partial(_encode_whole, tokenizer)
    use_word_encoder = _WordEncoder(tokenizer)(probes) == text_encoder(probes)
    broadcast_encoder = broadcast_model(
        docs.sparkSession, _WordEncoder(tokenizer) if use_word_encoder else text_encoder
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize(texts: pa.Array) -> pa.StructArray:
        return as_struct(
            ids=pc.binary_join_element_wise(
                broadcast_encoder.value(texts), eos_bytes, b""
            )
        )

    return with_computed_columns(
        docs, tokenize, ["text"], "ids binary", 2**23 if use_word_encoder else 2**20
    )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.BinaryArray:
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings], pa.binary()
    )


class _WordEncoder:
    """Encodes texts word by word. Each worker caches encoded words until its cache is full."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        distinct, codes, counts = dictionary_encode_words(texts)
        word_ids = self._ids_of(distinct)
        offsets = offsets_of(counts)
        encoded = []
        for rows in chunks(texts, 2**20):
            ids, byte_offsets = bytes_of(
                word_ids.take(codes[offsets[rows.start] : offsets[rows.stop]])
            )
            encoded.append(
                as_binary(ids, np.diff(byte_offsets[offsets_of(counts[rows])]))
            )
        return pa.concat_arrays(encoded)

    def _ids_of(self, words: pa.Array) -> pa.BinaryArray:
        cache_matches = pc.index_in(self._words, words)
        hit_idx = cache_matches.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        new_ids = [
            _encode_words(self._tokenizer, new_words[rows])
            for rows in chunks(new_words, 2**11)
        ]
        ids = pa.concat_arrays([self._ids.filter(cache_matches.is_valid()), *new_ids])
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.BinaryArray:
    """Encode the words as one text, then map tokens back to words by their start offsets."""
    encoded = tokenizer.encode(" ".join(words.to_pylist()), add_special_tokens=False)
    token_starts = np.fromiter(chain.from_iterable(encoded.offsets), np.int64)[::2]
    word_starts = offsets_of(pc.utf8_length(words).to_numpy() + 1)
    counts = np.diff(np.searchsorted(token_starts, word_starts))
    return as_binary(np.array(encoded.ids, "<u4"), counts)
