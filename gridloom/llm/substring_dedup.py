"""Substring deduplication: keep only the first occurrence of long word sequences in a corpus.

1. Recompression assigns each window an anchor symbol, usually shared with adjacent windows. Only
   the anchors are shuffled, and duplicate anchors identify the candidate windows.
2. Candidates are verified with a 96-bit hash of all their words and ranked by position.
3. The words covered by every occurrence except the first are removed.

Exact duplicate texts skip the second step. Before both shuffles, duplicate keys within a batch are
flagged locally and salted, so even a passage shared by a third of the corpus causes no skew.
The shuffles have many narrow rows, so the small fields are packed into one `place` column, whose
lowest bit flags the row as a known duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    expr,
    lit,
    xxhash64,
)

from gridloom.arguments import require_positive
from gridloom.llm.columns import unique_column_name, with_computed_columns
from gridloom.llm.ragged import (
    MIXERS,
    as_binary,
    as_lists,
    as_struct,
    chunks,
    mix,
    owners,
    run_heads,
    sizes_of,
    spans,
)
from gridloom.llm.recompression import window_anchors
from gridloom.llm.words import Words, window_hashes

_CHUNK_BYTES = 2**18
# Bytes of text checked at a time for duplicate keys before the shuffle.
_LOCAL_DEDUP_BYTES = 2**22
_MAX_ID = 2**63 - 1
_STATS_COLUMNS = ("n_words", "n_removed", "removed")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, words long>>"


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Deduplicate passages in `text`, adding `n_words`, `n_removed` and the `removed` word ranges.

    A word is removed if it is in a window of `window_words` words that also occurs earlier, either
    in a document with a smaller id or in the same document. Windows are matched against the
    original input, without normalisation. A word's trailing whitespace is removed with it; all
    other bytes are preserved.

    A null text stays null and has no words. Null ids sort last. Different texts with the same id
    are ordered by hash, and duplicate rows count as one document and get the same result. Empty
    input returns no rows. `docs` is read more than once and must not change between reads.
    """
    require_positive(window_words=window_words)
    join_keys = [unique_column_name(docs, "id"), unique_column_name(docs, "text_key")]
    starts_col = unique_column_name(docs, "starts")
    is_copy_col = unique_column_name(docs, "is_copy")
    sort_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    keyed_docs = docs.withColumns(dict(zip(join_keys, [sort_id, xxhash64("text")])))
    texts = keyed_docs.select(*join_keys, "text").toDF("id", "text_key", "text")
    canonical_docs = texts.groupBy("text_key", crc32("text")).agg(
        F.min("id").alias("id")
    )
    canonical_docs = canonical_docs.select("id", "text_key")

    candidates = canonical_docs.join(
        _windows_with_shared_anchors(texts, window_words), "text_key"
    )
    candidates = candidates.select("id", "text_key", "runs").toDF(
        *join_keys, starts_col
    )
    # Both joins use all columns of `keyed_docs`, so Spark shuffles it once and reuses the exchange.
    candidate_docs = keyed_docs.join(candidates.hint("shuffle_hash"), join_keys)
    duplicates = _repeated_windows(
        candidate_docs, [*join_keys, "text", starts_col], window_words
    )

    removals = canonical_docs.join(duplicates, ["id", "text_key"], "left").withColumn(
        "is_copy", lit(False)
    )
    joined = keyed_docs.join(
        removals.toDF(*join_keys, starts_col, is_copy_col).hint("shuffle_hash"),
        join_keys,
        "left",
    )
    inputs = ["text", starts_col, coalesce(is_copy_col, lit(True))]
    deduped = with_computed_columns(
        joined,
        partial(_remove_windows, window_words),
        inputs,
        _RESULT_SCHEMA,
        4 * _CHUNK_BYTES,
    )
    return deduped.drop(*join_keys, starts_col, is_copy_col)


def drop_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Apply `remove_repeated_passages` and drop documents whose words were all removed.

    Only the input columns are returned. If present, `n_chars` is updated for each modified text.
    """
    temp_names = {
        name: unique_column_name(docs, name)
        for name in docs.columns
        if name.lower() in _STATS_COLUMNS
    }
    deduped = remove_repeated_passages(
        docs.withColumnsRenamed(temp_names), window_words
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", expr("if(n_removed = 0, n_chars, length(text))")
        )
    # A plain filter on the output of a Python step would make Spark evaluate that step twice.
    explode_filter = explode(
        expr("if(n_removed < greatest(n_words, 1), array(0), NULL)")
    )
    filtered = deduped.withColumn("removed", explode_filter).drop(*_STATS_COLUMNS)
    return filtered.withColumnsRenamed({new: old for old, new in temp_names.items()})


def _windows_with_shared_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Return `(text_key, runs)` for the runs of windows whose anchor also occurs elsewhere."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = batch.filter(run_heads(batch["text_key"].to_numpy()))
            for chunk in _iter_chunks(distinct, _LOCAL_DEDUP_BYTES):
                runs = [
                    _anchor_runs(subchunk, width)
                    for subchunk in _iter_chunks(chunk, _CHUNK_BYTES)
                ]
                yield _settle(pa.concat_batches(runs), first_counts=True)

    sorted_texts = texts.select("text_key", "text").sortWithinPartitions("text_key")
    anchors = sorted_texts.mapInArrow(
        compute_anchors, "key long, place long, text_key long"
    )
    occurrence = expr("text_key ^ place")
    by_anchor = Window.partitionBy("key")
    occurs_elsewhere = F.min(occurrence).over(by_anchor) < F.max(occurrence).over(
        by_anchor
    )
    shared_anchors = anchors.withColumn("elsewhere", occurs_elsewhere).filter(
        "place & 1 = 1 OR elsewhere"
    )
    return shared_anchors.groupBy("text_key").agg(
        collect_set(expr("place >> 1")).alias("runs")
    )


def _anchor_runs(texts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per run of windows sharing an anchor, packed as start * width + length - 1."""
    words = Words(texts["text"])
    keys, anchors = window_anchors(words.hashes(), width)
    window_counts = np.maximum(words.counts - width + 1, 0)
    starts = spans(words.offsets[:-1], window_counts)
    run_starts = np.flatnonzero(run_heads(anchors[starts]))
    text_idx = owners(window_counts)[run_starts]
    extra_windows = np.diff(run_starts, append=len(starts)) - 1
    runs = {
        "key": keys[anchors[starts[run_starts]]].view(np.int64),
        "place": (starts[run_starts] - words.offsets[text_idx]) * width + extra_windows,
        "text_key": texts["text_key"].take(text_idx),
    }
    return pa.record_batch(runs)


def _repeated_windows(
    candidates: DataFrame, columns: list[str], width: int
) -> DataFrame:
    """Return `(id, text_key, starts)` for the candidate windows that duplicate an earlier one."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            renamed = batch.select(columns).rename_columns(
                ["id", "text_key", "text", "runs"]
            )
            distinct = renamed.filter(
                run_heads(renamed["id"].to_numpy(), renamed["text_key"].to_numpy())
            )
            for chunk in _iter_chunks(distinct, _LOCAL_DEDUP_BYTES // 2):
                yield _hashed_windows(chunk, width)

    sorted_candidates = candidates.sortWithinPartitions(columns[:2])
    hashed = sorted_candidates.mapInArrow(
        hash_windows, "key long, place long, id long, text_key long"
    )
    by_hash = Window.partitionBy("key", expr("place >> 32"))
    rank = F.rank().over(by_hash.orderBy("id", "text_key", "place"))
    ranked = hashed.repartition("key").withColumn("rank", rank)
    starts = collect_set(expr("int(place >> 1 & 2147483647)")).alias("starts")
    return (
        ranked.filter("place & 1 = 1 OR rank > 1").groupBy("id", "text_key").agg(starts)
    )


def _hashed_windows(texts: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Hash windows in `runs` and flag duplicates. `place` packs extra hash bits above the start."""
    words = Words(texts["text"])
    run_starts, extra_windows = np.divmod(texts["runs"].flatten().to_numpy(), width)
    text_idx = np.repeat(owners(sizes_of(texts["runs"])), extra_windows + 1)
    starts = spans(run_starts, extra_windows + 1)
    in_bounds = starts + width <= words.counts[text_idx]
    text_idx, starts = text_idx[in_bounds], np.sort(
        (words.offsets[text_idx] + starts)[in_bounds]
    )
    hashes = words.hashes()
    secondary_hash = (window_hashes(mix(hashes), starts, width, MIXERS[0]) >> 32).view(
        np.int64
    )
    windows = {
        "key": window_hashes(hashes, starts, width).view(np.int64),
        "place": secondary_hash << 31 | starts - words.offsets[text_idx],
        "id": texts["id"].take(text_idx),
        "text_key": texts["text_key"].take(text_idx),
    }
    return _settle(pa.record_batch(windows), secondary_hash, first_counts=False)


def _settle(
    batch: pa.RecordBatch, *extra_keys: np.ndarray, first_counts: bool
) -> pa.RecordBatch:
    """Flag rows with duplicate keys, including the first occurrence if `first_counts` is set.

    Later occurrences need no further comparison, so their `key` is salted. The salt depends on row
    order, so callers must sort the texts to keep partitioning deterministic across task retries.
    """
    key = batch["key"].to_numpy().astype(np.uint64)
    place = batch["place"].to_numpy() << 1
    order = np.argsort(key, kind="stable")
    sorted_duplicate_idx = np.flatnonzero(
        ~run_heads(*(column[order] for column in (key, *extra_keys)))
    )
    duplicate_idx = order[sorted_duplicate_idx]
    place[order[sorted_duplicate_idx - 1]] |= first_counts
    place[duplicate_idx] |= 1
    key[duplicate_idx] += mix(
        (batch["text_key"].to_numpy()[duplicate_idx] + duplicate_idx).view(np.uint64)
    )
    salted = batch.set_column(0, "key", pa.array(key.view(np.int64)))
    return salted.set_column(1, "place", pa.array(place))


def _iter_chunks(texts: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    return (texts[rows] for rows in chunks(texts["text"], chunk_bytes))


def _remove_windows(
    width: int, texts: pa.Array, starts: pa.Array, is_copy: pa.Array
) -> pa.StructArray:
    """Remove the windows at `starts`, and all words of duplicate texts of `width` words or more."""
    words = Words(texts)
    window_starts = starts.flatten().to_numpy() + np.repeat(
        words.offsets[:-1], sizes_of(starts)
    )
    duplicate_idx = np.flatnonzero(
        is_copy.to_numpy(zero_copy_only=False) & (words.counts >= width)
    )
    begin = np.sort(np.concatenate([window_starts, words.offsets[duplicate_idx]]))
    end = np.sort(
        np.concatenate([window_starts + width, words.offsets[duplicate_idx + 1]])
    )
    text_idx = np.searchsorted(words.offsets, begin, "right") - 1
    is_range_start = run_heads(text_idx)
    is_range_start[1:] |= begin[1:] > end[:-1]
    text_idx, begin, end = (
        text_idx[is_range_start],
        begin[is_range_start],
        end[np.roll(is_range_start, -1)],
    )

    next_word_starts = np.append(words.starts, len(words.data))[end]
    byte_starts = words.starts[begin]
    removed_bytes = (
        np.minimum(next_word_starts, words.text_offsets[text_idx + 1]) - byte_starts
    )

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    remaining_data = np.delete(words.data, spans(byte_starts, removed_bytes))
    deduped_texts = as_binary(
        remaining_data, np.diff(words.text_offsets) - sum_per_text(removed_bytes)
    ).view(pa.string())
    ranges = as_struct(start=begin - words.offsets[text_idx], words=end - begin)
    return as_struct(
        text=pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words=words.counts,
        n_removed=sum_per_text(end - begin),
        removed=as_lists(ranges, sum_per_text(None)),
    )
