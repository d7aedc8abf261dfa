"""Document scoring with a recurrent language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. The network predicts the
most frequent tokens directly. For any other word it predicts a bucket hashed from the word's first
two characters, and the word's probability within that bucket comes from its count in the full
training corpus. This keeps the network small without limiting the vocabulary.

The count table stays distributed. Counts of the most frequent words are broadcast, and only rarer
words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from gridloom.arguments import require_positive
from gridloom.llm.columns import select_id_and_text, with_computed_columns
from gridloom.llm.gru import END, AdamTrainer, Network
from gridloom.llm.ragged import as_lists, as_struct, chunks, offsets_of
from gridloom.llm.words import EncodedWords, Words, dictionary_encode_words
from gridloom.plans.joins import lookup_join
from gridloom.plans.models import broadcast_model
from gridloom.plans.scratch import ScratchTable, store

# Pseudocount for additive smoothing, which is also the smoothed count of an unknown word.
SMOOTHING = 0.5

_CHUNK_BYTES = 2**23
_MAX_HEAD_WORD_LENGTH = 64
_SLICES = 16
# Only words above this relative frequency are ranked for the lexicon, which keeps the sort small.
_MIN_HEAD_FREQUENCY = 2**-22
# Averaging many replicas that each made only a few updates would make little training progress.
_MIN_TOKENS_PER_REPLICA = 2**19


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training makes one pass over the documents, split into `rounds` rounds that double in size. In
    each round, every task trains its own replica with backpropagation truncated to `window` tokens,
    and the replicas are then averaged. The learning rate halves after each round. At most
    `head_words` word counts are broadcast.
    """

    network: Network = Network()
    rounds: int = 4
    window: int = 16
    rate: float = 0.04
    head_words: int = 2**18


@dataclass(frozen=True)
class Lexicon:
    """The end token, then the most frequent words by descending count. Indices are network ids."""

    tokens: pa.StringArray
    counts: np.ndarray
    network: Network

    def find(self, tokens: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's network id and count. Tokens not in the lexicon have a count of 0."""
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        in_shortlist = (indices >= 0) & (indices < self.network.listed)
        ids = np.where(
            in_shortlist,
            indices,
            self.network.listed + _hash_to_buckets(tokens, self.network),
        )
        return ids, np.where(indices >= 0, self.counts[indices], 0)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `counts` holds `(token, count)` for all tokens, with the empty string as the end token. `masses`
    holds the total smoothed count for each network id. Each bucket includes one unknown word.
    """

    counts: ScratchTable
    lexicon: Broadcast[Lexicon]
    masses: np.ndarray
    parameters: np.ndarray

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return _get_train_token_count(self.counts)


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train a model on the `text` column.

    Null text is treated as empty, and duplicate rows are counted each time. Empty input produces an
    untrained but usable model. Training is deterministic for the same input partitions.
    """
    network = training.network
    texts = docs.select(col("text").cast("string"))
    require_positive(rounds=training.rounds, window=training.window, **vars(network))
    partial_counts = texts.mapInArrow(
        partial(_count, network), "token string, group int, count long"
    )
    totals = partial_counts.groupBy("token", "group").agg(F.sum("count").alias("count"))
    counts = store(totals, tokens="sum(count)", ends="sum(if(token = '', count, 0))")

    lexicon = _build_lexicon(counts, training)
    masses = _compute_masses(counts.frame, lexicon)
    lexicon_bc = broadcast_model(docs.sparkSession, lexicon)
    parameters = network.initial(masses)
    num_shards = 2 ** (training.rounds - 1)
    shard_id = pmod(xxhash64("text"), lit(num_shards))
    for round_idx in range(training.rounds):
        shards = range(2**round_idx // 2, 2**round_idx)
        num_replicas = (
            _get_train_token_count(counts)
            * len(shards)
            // num_shards
            // _MIN_TOKENS_PER_REPLICA
            + 1
        )
        round_texts = texts.filter(shard_id.between(shards[0], shards[-1])).coalesce(
            num_replicas
        )
        make_trainer = partial(
            AdamTrainer,
            network,
            parameters,
            training.rate / 2**round_idx,
            training.window,
        )
        parameters = parameters + _compute_mean_update(
            round_texts, lexicon_bc, make_trainer
        )
    return LanguageModel(counts, lexicon_bc, masses, parameters)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, base_score, score)` for each row.

    `score` is the log10 probability of the full text, including the end token. `base_score` is the
    equivalent under a smoothed unigram model, and `n_known` counts the tokens seen in training.
    Null text is treated as empty and has only the end token. Rows are scored independently
    regardless of their ids, other columns are ignored, and empty input returns no rows.
    """
    schema = "n_tokens long, log_counts double, score double, rare array<string>"
    score_fn = partial(_score_texts, model.lexicon, model.masses, model.parameters)
    scored = with_computed_columns(
        select_id_and_text(docs), score_fn, ["text"], schema, _CHUNK_BYTES
    ).drop("text")
    scored = store(scored.withColumn("serial", monotonically_increasing_id())).frame

    # Rare words were scored as unknown. Adjust the score for those found in the count table.
    rare_tokens = scored.select("serial", explode("rare").alias("token"))
    counts = model.counts.frame.select("token", "count")
    known_tokens = lookup_join(
        rare_tokens,
        counts,
        "token",
        rows=model.counts.rows,
        payload_bytes=_MAX_HEAD_WORD_LENGTH,
    )
    gain = F.sum(log10(col("count") / SMOOTHING + 1))
    adjustments = known_tokens.groupBy("serial").agg(
        count("*").alias("known"), gain.alias("gain")
    )
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.counts.rows + 1))
    return (
        scored.withColumn("rare", size("rare"))
        .join(adjustments, "serial", "left")
        .fillna(0, ["known", "gain"])
        .select(
            "doc_id",
            "n_tokens",
            expr("n_tokens - rare + known").alias("n_known"),
            (expr("log_counts + gain") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            expr("score + gain").alias("score"),
        )
    )


def _get_train_token_count(counts: ScratchTable) -> int:
    return counts.metrics["tokens"] or 0


def _tokenize(texts: pa.Array) -> EncodedWords:
    words, codes, counts = dictionary_encode_words(pc.ascii_lower(texts))
    terminated_codes = np.insert(codes, np.cumsum(counts), len(words))
    return EncodedWords(
        pa.concat_arrays([words, pa.array([""])]), terminated_codes, counts + 1
    )


def _hash_to_buckets(tokens: pa.StringArray, network: Network) -> np.ndarray:
    prefixes = pc.utf8_rpad(pc.utf8_slice_codeunits(tokens, 0, 2), 1, "_")
    return (Words(prefixes).hashes() % (network.ids - network.listed)).astype(np.int32)


def _token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedWords]:
    for batch in batches:
        for rows in chunks(batch["text"], _CHUNK_BYTES):
            yield _tokenize(batch["text"][rows])


def _count(
    network: Network, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tokens, codes, _ in _token_chunks(batches):
        buckets = _hash_to_buckets(tokens, network)
        yield pa.record_batch(
            {"token": tokens, "group": buckets, "count": np.bincount(codes)}
        )


def _build_lexicon(counts: ScratchTable, training: TrainingConfig) -> Lexicon:
    """Build the lexicon from the most frequent words within the length limit."""
    count_threshold = _get_train_token_count(counts) * _MIN_HEAD_FREQUENCY
    eligible = octet_length("token").between(1, _MAX_HEAD_WORD_LENGTH) & (
        col("count") > count_threshold
    )
    ranked = counts.frame.filter(eligible).orderBy(desc("count"), "token")
    top_words = ranked.limit(training.head_words).toArrow()
    tokens = pa.concat_arrays(
        [pa.array([""]), *top_words["token"].cast(pa.string()).chunks]
    )
    token_counts = np.insert(
        top_words["count"].to_numpy(), END, counts.metrics["ends"] or 0
    )
    return Lexicon(tokens, token_counts, training.network)


def _compute_masses(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    network = lexicon.network
    shortlist = lexicon.tokens[: network.listed]
    shortlist_counts = lexicon.counts[: network.listed]
    masses = np.zeros(network.ids)
    masses[: len(shortlist)] = shortlist_counts + SMOOTHING
    bucket_masses = masses[network.listed :]
    for bucket, mass in (
        counts.groupBy("group").agg(F.sum(col("count") + SMOOTHING)).collect()
    ):
        bucket_masses[bucket] = mass
    shortlist_masses = np.where(shortlist_counts > 0, shortlist_counts + SMOOTHING, 0)
    bucket_masses -= np.bincount(
        _hash_to_buckets(shortlist, network), shortlist_masses, len(bucket_masses)
    )
    bucket_masses += SMOOTHING
    return masses


def _compute_mean_update(
    texts: DataFrame,
    lexicon: Broadcast[Lexicon],
    make_trainer: Callable[[], AdamTrainer],
) -> np.ndarray:
    """Train one replica per task and return the mean parameter update, weighted by token count.

    Updates are sliced and summed in a shuffle, so only their total is collected to the driver.
    """
    initial_params = make_trainer().flat

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = make_trainer()
        for tokens, codes, _ in _token_chunks(batches):
            trainer.learn(lexicon.value.find(tokens)[0][codes])
        weighted_update = np.append(trainer.flat - initial_params, 1.0) * trainer.tokens
        yield pa.record_batch(
            {"slice": range(_SLICES), "sums": np.array_split(weighted_update, _SLICES)}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, sums in zip(batch["slice"].to_pylist(), batch["sums"]):
                totals[slice_id] = totals.get(slice_id, 0) + sums.values.to_numpy()
        for slice_id, sums in totals.items():
            yield pa.record_batch({"slice": [slice_id], "sums": [sums]})

    schema = "slice long, sums array<double>"
    updates = texts.mapInArrow(train_partition, schema)
    slices = updates.repartition("slice").mapInArrow(sum_slices, schema).collect()
    if not slices:
        return np.zeros_like(initial_params)
    total = np.concatenate([sums for _, sums in sorted(slices)])
    return (total[:-1] / max(total[-1], 1)).astype(np.float32)


def _score_texts(
    lexicon: Broadcast[Lexicon],
    masses: np.ndarray,
    parameters: np.ndarray,
    texts: pa.Array,
) -> pa.StructArray:
    tokens, codes, doc_lengths = _tokenize(texts)
    ids, counts = lexicon.value.find(tokens)
    starts = offsets_of(doc_lengths)[:-1]
    log_counts = np.add.reduceat(np.log10(counts + SMOOTHING)[codes], starts)
    log_masses = np.add.reduceat(np.log10(masses[ids])[codes], starts)
    log_probs = lexicon.value.network.log_likelihoods(
        parameters, ids[codes], doc_lengths
    ) / math.log(10)
    is_rare = (counts == 0)[codes]
    rare_counts = np.add.reduceat(is_rare, starts, dtype=np.int64)
    return as_struct(
        n_tokens=doc_lengths,
        log_counts=log_counts,
        score=log_probs + log_counts - log_masses,
        rare=as_lists(tokens.take(codes[is_rare]), rare_counts),
    )
