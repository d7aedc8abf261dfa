"""Sequence packing for tokenized documents, splitting only those longer than a training sequence.

Pieces are ranked by length and assigned round-robin to groups of bounded size, so every group has
the same length distribution as the corpus. Each group is packed by bin completion in a single task.
Packing the groups independently costs about one extra sequence per group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from gridloom.arguments import require_positive
from gridloom.llm.bin_completion import pack
from gridloom.llm.columns import unique_column_name
from gridloom.llm.ragged import offsets_of, owners
from gridloom.llm.tokenizing import ID_BYTES
from gridloom.plans.limits import shuffle_partitions
from gridloom.plans.ranking import with_position
from gridloom.plans.scratch import store


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split documents into one row per zero-based `piece`, with its `start`, `length` and `ids`.

    Only documents longer than `capacity` tokens are split, into full pieces plus a remainder. Rows
    with null or empty `ids` produce no pieces.
    """
    require_positive(capacity=capacity)
    num_tokens = octet_length("ids") / ID_BYTES
    piece_indices = when(
        num_tokens > 0, sequence(lit(0), ceil(num_tokens / capacity).cast("int") - 1)
    )
    start = col("piece").cast("long") * capacity
    ids = substring("ids", (start * ID_BYTES + 1).cast("int"), lit(capacity * ID_BYTES))
    exploded = tokenized.withColumn("piece", explode(piece_indices))
    pieces = exploded.withColumns({"start": start, "ids": ids})
    return pieces.withColumn("length", num_tokens.cast("long"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = 20_000,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Assign each `(doc_id, piece, length)` row a `sequence_id` and an `offset` in that sequence.

    Every row, including each duplicate, is assigned exactly once, and sequences are filled
    contiguously from offset 0. `steps_per_piece` limits the search for a tighter packing than best
    fit. Pieces of equal length are assigned in id order, nulls first. Empty input returns no rows.

    Raises `ValueError` if a length is null or outside the range 1 to `capacity`.
    """
    require_positive(capacity=capacity, group_pieces=group_pieces)
    row_id_col = unique_column_name(pieces, "serial")
    invalid_count = f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})"
    stored = store(
        pieces.withColumn(row_id_col, monotonically_increasing_id()),
        misfits=invalid_count,
    )
    if stored.metrics["misfits"]:
        raise ValueError(
            f"{stored.metrics['misfits']} pieces have no length from 1 to {capacity}"
        )

    lengths = stored.frame.select(
        "length", "doc_id", "piece", col(row_id_col).alias("serial")
    )
    num_groups = max(math.ceil(stored.rows / group_pieces), 1)
    assignments = (
        with_position(lengths, lengths.columns, "rank")
        .select("serial", "length", "rank", (col("rank") % num_groups).alias("group"))
        .repartition(shuffle_partitions(pieces.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, steps_per_piece),
            "serial long, sequence_id long, offset long",
        )
    )
    row_assignments = assignments.withColumnRenamed("serial", row_id_col)
    return (
        stored.frame.drop("sequence_id", "offset")
        .join(row_assignments, row_id_col)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `(sequence_id, ids, doc_ids, offsets)` rows.

    `ids` holds the sequence's tokens, and `offsets` the position where each document starts.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack one group and assign offsets. A sequence's id is the rank of its first piece."""
    ranked = group.sort_by("rank")
    bins = pack(ranked["length"].to_pylist(), capacity, steps_per_piece * len(ranked))
    counts = np.array([len(items) for items in bins])
    lengths = np.concatenate(bins)
    length_order = np.argsort(lengths, kind="stable")
    packed = ranked.take(np.argsort(length_order))
    bin_starts = offsets_of(counts)[owners(counts)]
    offsets = offsets_of(lengths)
    assignments = {
        "sequence_id": packed["rank"].take(bin_starts),
        "offset": offsets[:-1] - offsets[bin_starts],
    }
    return pa.table({"serial": packed["serial"], **assignments})
