"""Split an ordered corpus into contiguous shards of nearly equal byte size.

A row's global offset is the total size of the preceding key ranges plus a running sum within its
own range. Each window partition therefore holds only one range, however few shards there are, and
the texts are shuffled once. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from gridloom.arguments import require_positive
from gridloom.llm.columns import unique_column_name
from gridloom.llm.ranges import KeyRanges, compute_key_ranges
from gridloom.plans.scratch import store


def assign_shards(
    docs: DataFrame,
    shards: int,
    order_by: Sequence[str] = ("doc_id",),
    row_overhead: int = 8,
) -> DataFrame:
    """Add `size`, the global `byte_offset`, and zero-based `shard` and `slot` (index in the shard).

    A row's size is the UTF-8 byte length of its text (0 if null) plus `row_overhead`. The corpus is
    split at equal byte intervals and each row is assigned by its midpoint, so a shard deviates from
    the target size by at most the largest row. A row larger than the target may leave a shard empty.

    Nulls sort first, and ties are broken by size and a hash of the text. Duplicate rows get distinct
    slots. Empty input returns no rows. `docs` is read twice and must not change between reads.
    """
    require_positive(shards=shards, row_overhead=row_overhead)
    key_col = unique_column_name(docs, "key")
    position_col = unique_column_name(docs, "position")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + row_overhead
    order_cols = [col(name).alias(f"by{i}") for i, name in enumerate(order_by)]
    sort_key = struct(
        *order_cols, size.alias("size"), xxhash64("doc_id", "text").alias("tie")
    )
    keyed_df = docs.withColumns({key_col: sort_key, "size": size})

    sizes = store(keyed_df.select(key_col, "size"), total="sum(size)")
    ranges = compute_key_ranges(sizes.frame, col(key_col), sizes.rows)
    byte_offsets, row_offsets = _compute_range_offsets(sizes.frame, ranges, key_col)
    twice_midpoint = col("byte_offset").cast("decimal(20, 0)") * 2 + col("size")
    twice_total = lit(2 * (sizes.metrics["total"] or 1))
    shard = call_function("div", twice_midpoint * shards, twice_total).cast("int")

    def add_shard_columns(df: DataFrame) -> DataFrame:
        range_col = unique_column_name(df, "range")
        w = (
            Window.partitionBy(range_col)
            .orderBy(key_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offset_cols = {
            "byte_offset": get(byte_offsets, range_col)
            + F.sum("size").over(w)
            - col("size"),
            position_col: get(row_offsets, range_col) + row_number().over(w) - 1,
        }
        range_df = df.withColumn(range_col, ranges.number_of(col(key_col)))
        return (
            range_df.withColumns(offset_cols)
            .withColumn("shard", shard)
            .drop(range_col, key_col)
        )

    starts = dict(
        add_shard_columns(sizes.frame)
        .groupBy("shard")
        .agg(F.min(position_col))
        .collect()
    )
    sizes.discard()
    shard_offsets = _long_array([starts.get(shard_id, 0) for shard_id in range(shards)])
    slot = col(position_col) - get(shard_offsets, "shard")
    return add_shard_columns(keyed_df).withColumn("slot", slot).drop(position_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    No additional shuffle is needed. Rows within each file are sorted by `slot`.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_range_offsets(
    sizes_df: DataFrame, ranges: KeyRanges, key_col: str
) -> list[Column]:
    """Return the starting byte offset and row offset of each range, as two array columns."""
    totals_df = sizes_df.groupBy(ranges.number_of(col(key_col))).agg(
        F.sum("size"), count("*")
    )
    range_bytes = [0] * (ranges.last + 1)
    range_rows = [0] * (ranges.last + 1)
    for range_id, byte_count, row_count in totals_df.collect():
        range_bytes[range_id], range_rows[range_id] = byte_count, row_count
    return [
        _long_array([0, *accumulate(totals)]) for totals in (range_bytes, range_rows)
    ]


def _long_array(values: list[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return from_json(lit(str(values)), "array<long>")
