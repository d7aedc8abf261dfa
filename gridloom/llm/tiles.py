"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Large groups are hash-partitioned into blocks, and each pair of blocks forms a tile. A task compares
a tile's rows as arrays and emits only the results, so pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from gridloom.llm.ragged import run_heads
from gridloom.plans.joins import lookup_join
from gridloom.plans.limits import shuffle_partitions

# Takes a tile's rows and its left and right row indices, which are equal for a single-block tile.
TileComparator = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], dict[str, np.ndarray | pa.Array]
]

_OUTPUT_ROWS = 4096


def split_into_tiles(
    members: DataFrame, row_count: int, member_col: str, block_rows: int
) -> DataFrame:
    """Replicate each of `row_count` rows to its `group`'s tiles, adding `block` and `partner`.

    Any two rows in a group are paired in exactly one tile, unless both are marked `settled`, in
    which case the pair may be skipped. A huge group with few unsettled rows therefore takes linear
    work. Rows are assigned to blocks of about `block_rows` rows by a hash of `member_col`.
    """
    counts = members.groupBy("group").agg(
        expr("count(*) AS rows"), expr("count_if(settled) AS settled")
    )
    large_groups = counts.filter(f"rows > {block_rows}").selectExpr(
        "group",
        f"ceil((rows - settled) / {block_rows}) AS open",
        f"ceil(settled / {block_rows}) AS closed",
    )
    member_hash = f"xxhash64({member_col})"
    block_expr = f"coalesce(if(settled, open + pmod({member_hash}, closed), pmod({member_hash}, open)), 0) AS block"
    partner_count = "coalesce(if(settled, open, open + closed), 1)"
    return (
        lookup_join(
            members,
            large_groups,
            "group",
            "left",
            rows=row_count // block_rows,
            most_per_key=row_count,
        )
        .filter(f"{partner_count} > 0")
        .selectExpr(
            *members.columns,
            block_expr,
            f"explode(sequence(0, {partner_count} - 1)) AS partner",
        )
    )


def compare_tiles(tiled: DataFrame, compare: TileComparator, schema: str) -> DataFrame:
    """Run `compare` on each tile with a pair of rows. Requires `group`, `block` and `partner`."""
    keys = ["group", "low_block", "high_block"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for tile in _iter_key_groups(batches, keys):
            block = tile["block"].to_numpy()
            partner = tile["partner"].to_numpy()
            left = np.flatnonzero(block <= partner)
            right = np.flatnonzero(block >= partner)
            if len(tile) < 2 or not len(left) or not len(right):
                continue
            result = pa.record_batch(compare(tile, left, right))
            if len(result):
                buffer.append(result)
                buffered_rows += len(result)
            if buffered_rows >= _OUTPUT_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    block_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    # Compute cost is not proportional to data size, so the partitions must not be coalesced.
    partitioned = tiled.withColumns(block_cols).repartition(
        shuffle_partitions(tiled.sparkSession), *keys
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(compare_partition, schema)


def _iter_key_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal keys.

    Used instead of `applyInArrow`, which opens a stream per group, because most tiles are tiny.
    """
    parts, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise([*np.flatnonzero(run_heads(*columns)), len(batch)]):
            key = [column[start] for column in columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:stop])
            current_key = key
    if parts:
        yield pa.concat_batches(parts)
