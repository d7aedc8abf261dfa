"""Joins between a large, possibly skewed fact table and a lookup table with few rows per key.

The lookup table is broadcast if its row count allows. Otherwise the fact table's hot keys are
salted into shards, and the lookup rows for those keys are replicated to every shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

from gridloom.plans.limits import (
    fits_broadcast,
    fits_hash_join,
    min_hot_key_rows,
    shuffle_partitions,
    num_partitions_for_rows,
)
from gridloom.plans.models import local_frame

_BUCKETS_PER_PARTITION = 64
_MAX_BUCKETS = 2**17


def row_hash_sql(df: DataFrame) -> str:
    """Return a SQL expression that derives a salt from a row's integral columns and partition ID.

    A retried task must produce the same salts, or rows would be lost or duplicated. The salt
    therefore ignores row order and floating-point columns, whose low bits may depend on that
    order. The partition ID spreads out large numbers of otherwise identical rows.
    """
    integral_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    hash_args = ", ".join(f"`{name}`" for name in integral_cols) or "0"
    return f"(bigint(hash({hash_args})) + spark_partition_id())"


class HotKeys:
    """Detects and salts keys that have too many rows for a single task.

    Keys are counted in a fixed number of hash buckets, so detection shuffles and collects a
    bounded amount of data regardless of key cardinality. The few cold keys that share a bucket
    with a hot key are salted too. Pass the row count as `rows` to skip detection on a small table.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], rows: int | None = None):
        spark = df.sparkSession
        num_partitions = shuffle_partitions(spark)
        min_rows = min_hot_key_rows(spark)
        num_buckets = min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS)
        bucket_sql = f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"
        self._bucket = f"{bucket_sql} AS _bucket"
        self._shards = self._is_hot = None
        self._rows, self._own_keys = rows, list(keys)
        self.keys = list(keys)
        if rows is not None and rows <= min_rows:
            return
        counts = df.groupBy(expr(self._bucket)).count().collect()
        self._rows = total_rows = sum(count for _, count in counts)
        shard_rows = max(
            min_rows, total_rows / (4 * num_partitions), 2 * total_rows / num_buckets
        )
        hot_buckets = [
            (bucket, math.ceil(n / shard_rows))
            for bucket, n in counts
            if n > shard_rows
        ]
        if hot_buckets:
            self._shards = broadcast(
                local_frame(spark, hot_buckets, "_bucket long, _shards long")
            )
            self._is_hot = expr(bucket_sql).isin([bucket for bucket, _ in hot_buckets])
            self.keys.append("_shard")

    def __bool__(self) -> bool:
        return self._shards is not None

    def split(self, df: DataFrame) -> DataFrame:
        """Salt each row by assigning it to one shard of its key."""
        return self._with_shard(df, f"coalesce(pmod({row_hash_sql(df)}, _shards), 0)")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all shards of its key."""
        return self._with_shard(df, "explode(sequence(0, coalesce(_shards, 1) - 1))")

    def aggregate(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply the aggregation `agg_fn`, which must never combine rows with different keys.

        For keys with few rows, partial aggregation widens the rows without reducing their number.
        Cold-key rows are therefore shuffled once, unaggregated, into partitions of bounded size.
        Only hot-key rows are partially aggregated before the shuffle.
        """
        cold_df = df.filter(~self._is_hot) if self else df
        num_partitions = num_partitions_for_rows(df.sparkSession, self._rows)
        cold_agg_df = agg_fn(cold_df.repartition(num_partitions, *self._own_keys))
        return (
            cold_agg_df.union(agg_fn(df.filter(self._is_hot))) if self else cold_agg_df
        )

    def _with_shard(self, df: DataFrame, shard_sql: str) -> DataFrame:
        if self._shards is None:
            return df
        return (
            df.selectExpr("*", self._bucket)
            .join(self._shards, "_bucket", "left")
            .selectExpr("* EXCEPT (_bucket, _shards)", f"{shard_sql} AS _shard")
        )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    rows: int,
    payload_bytes: float = 0,
    skewed_like: DataFrame | None = None,
    most_per_key: int | None = None,
) -> DataFrame:
    """Join `fact_df` with a `lookup_df` of at most `rows` rows (inner, left, semi or anti join).

    Hot key detection requires a scan of the fact table. If that table is expensive to compute,
    pass a cheaper one with the same key distribution as `skewed_like`. The scan is skipped if
    `most_per_key`, a known upper bound on the fact rows per key, is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df, rows, payload_bytes):
        return fact_df.join(broadcast(lookup_df), keys, how)
    hot = HotKeys(fact_df if skewed_like is None else skewed_like, keys, most_per_key)
    strategy = (
        "shuffle_hash" if fits_hash_join(lookup_df, rows, payload_bytes) else "merge"
    )
    return (
        hot.split(fact_df)
        .join(hot.replicate(lookup_df).hint(strategy), hot.keys, how)
        .drop("_shard")
    )


class RepeatedLookupJoin:
    """A `lookup_join` for loops that join the same fact table to a new lookup table each iteration.

    The first time a lookup table is too large to broadcast, the fact table is salted,
    repartitioned, sorted and cached, so later iterations shuffle only the lookup table. Until then
    the fact table is rescanned every iteration, so `store` it first if it is expensive to compute.
    Use this class as a context manager.
    """

    def __init__(self, fact_df: DataFrame, key: str):
        self.facts = fact_df
        self._key = key
        self._hot: HotKeys | None = None
        self._arranged: DataFrame | None = None

    def join(
        self,
        lookup_df: DataFrame,
        how: str = "inner",
        *,
        rows: int,
        payload_bytes: float = 0,
    ) -> DataFrame:
        """Join the fact table with `lookup_df`, which has at most `rows` rows."""
        if fits_broadcast(lookup_df, rows, payload_bytes):
            fact_df = (
                self.facts if self._arranged is None else self._arranged.drop("_shard")
            )
            return fact_df.join(broadcast(lookup_df), self._key, how)
        if self._arranged is None:
            self._arrange()
        replicated_df = self._hot.replicate(lookup_df).hint("merge")
        return self._arranged.join(replicated_df, self._hot.keys, how).drop("_shard")

    def _arrange(self) -> None:
        self._hot = HotKeys(self.facts, [self._key])
        self._arranged = (
            self._hot.split(self.facts)
            .repartition(shuffle_partitions(self.facts.sparkSession), *self._hot.keys)
            .sortWithinPartitions(*self._hot.keys)
            .persist()
        )
        # The planner uses a cached table's partitioning only once the cache is materialized.
        self._arranged.count()

    def close(self) -> None:
        """Unpersist the cached fact table."""
        if self._arranged is not None:
            self._arranged.unpersist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()
