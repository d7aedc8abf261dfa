"""Sampled SentencePiece encoding for subword regularisation, and lossless decoding.

Texts are not normalised: a space is prepended, as in SentencePiece, and out-of-vocabulary
characters fall back to byte pieces. That includes a literal U+2581, which SentencePiece itself
would convert to a space. Every text therefore round-trips exactly, whichever segmentation is
sampled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from gridloom.llm.columns import with_computed_columns
from gridloom.llm.piece_lattice import Lattice, PieceTrie
from gridloom.llm.ragged import (
    GOLDEN,
    as_binary,
    as_struct,
    bytes_of,
    offsets_of,
    sizes_of,
)
from gridloom.llm.tokenizing import resolve_vocabulary_path
from gridloom.plans.models import broadcast_model

_SPACE, _SPACE_MARK = ord(" "), "▁"


class PieceVocabulary:
    """A subword vocabulary holding each piece's bytes and log probability.

    `byte_ids` are the 256 byte-fallback pieces. Control pieces are empty and are never sampled.
    """

    def __init__(
        self, piece_bytes: list[bytes], log_probs: np.ndarray, byte_ids: Sequence[int]
    ):
        fallback_ids = set(byte_ids)
        piece_to_id = {
            piece: i
            for i, piece in enumerate(piece_bytes)
            if piece and i not in fallback_ids
        }
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.log_chances = log_probs
        self._byte_ids = list(byte_ids)
        self._trie = PieceTrie({piece_bytes[i]: i for i in byte_ids} | piece_to_id)
        self._ends_at_words = not any(
            re.search(b"[^ ] ", piece) for piece in piece_to_id
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability to the power `alpha`."""
        prefixed = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        data, offsets = bytes_of(pc.if_else(sizes_of(texts) > 0, prefixed, b""))
        ids = starts = np.zeros(0, np.int32)
        if len(data):
            is_word_start = (
                (data == _SPACE) & (np.roll(data, 1) != _SPACE) & self._ends_at_words
            )
            is_word_start[offsets[offsets < len(data)]] = True
            word_starts = np.flatnonzero(is_word_start)
            words = as_binary(
                data, np.diff(word_starts, append=len(data))
            ).dictionary_encode()
            lattice = Lattice(
                self._trie, self._log_weights(alpha), *bytes_of(words.dictionary)
            )

            text_idx = np.searchsorted(offsets, word_starts, "right") - 1
            word_seeds = (
                seeds[text_idx]
                + (word_starts - offsets[text_idx]).view(np.uint64) * GOLDEN
            )
            ids, starts = lattice.sample(
                words.indices.to_numpy().astype(np.int64), word_seeds
            )
        list_offsets = pa.array(np.searchsorted(starts, offsets), pa.int32())
        return pa.ListArray.from_arrays(list_offsets, ids, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """Decode each list of piece ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.spellings))
        data, piece_offsets = bytes_of(
            self.spellings.take(pa.array(flat_ids, mask=is_unknown))
        )
        text_bytes = as_binary(data, np.diff(piece_offsets[offsets_of(sizes_of(ids))]))
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in text_bytes.to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _log_weights(self, alpha: float) -> np.ndarray:
        """Return log sampling weights, penalising byte pieces so they are only a fallback."""
        weights = alpha * self.log_chances
        weights[self._byte_ids] = 4 * weights.min() - 100
        return weights


def load_vocabulary(model_file: str) -> PieceVocabulary:
    """Load a SentencePiece model with byte fallback, by path or by file name in $TOKENIZER_DIR.

    A unigram model's scores are log probabilities. A BPE model's are only a ranking, so its pieces
    are assigned Zipf probabilities based on their rank in the vocabulary.
    """
    model = SentencePieceProcessor(model_file=str(resolve_vocabulary_path(model_file)))
    piece_ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} has no byte pieces, so it cannot spell every text"
        )

    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    is_normal = np.array(
        [not any(check(i) for check in special_checks) for i in piece_ids]
    )
    pieces = (
        model.id_to_piece(i).replace(_SPACE_MARK, " ") if is_normal[i] else ""
        for i in piece_ids
    )
    piece_bytes = [piece.encode() for piece in pieces]
    for value, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([value])

    scores = np.array([model.get_score(i) for i in piece_ids])
    if (scores == scores.round()).all():
        zipf = 1 / np.maximum(np.cumsum(is_normal), 1)
        scores = np.log(zipf / zipf[is_normal].sum())
    return PieceVocabulary(piece_bytes, scores, byte_ids)


def sample_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Add `ids`, a sampled segmentation of `text`, plus the `decoded` text if `verify` is set.

    An `alpha` of 0 samples segmentations uniformly, and a large value selects the most probable.
    Sampling depends only on the text, `seed` and the row's `key_cols`, never on partitioning or
    retries; use a different seed per training epoch. Null keys are valid, and duplicate rows get
    the same result. Null text gives null ids, empty text an empty list, and empty input no rows.
    """
    if not 0 <= alpha < np.inf:
        raise ValueError(f"alpha must be finite and not negative, not {alpha}")
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.StructArray:
        ids = broadcast_vocab.value.sample(
            texts, seeds.to_numpy().view(np.uint64), alpha
        )
        if verify:
            return as_struct(ids=ids, decoded=broadcast_vocab.value.decode(ids))
        return as_struct(ids=ids)

    schema = "ids array<int>, decoded string" if verify else "ids array<int>"
    return with_computed_columns(
        docs, encode, ["text", xxhash64(lit(seed), *key_cols)], schema, 2**20
    )


def decode_pieces(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` text column, which is null where `ids` is null.

    Null, unknown and control ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    def decode(ids: pa.Array) -> pa.StructArray:
        return as_struct(decoded=broadcast_vocab.value.decode(ids))

    return with_computed_columns(df, decode, ["ids"], "decoded string", 2**20)
