"""Hash-bucketed, merge-on-read Parquet tables that support upserts without a full rewrite."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gridloom import folders
from gridloom.plans.joins import lookup_join
from gridloom.plans.limits import table_buckets
from gridloom.plans.scratch import ScratchTable
from gridloom.sources.snapshots import SnapshotStore

_METADATA_SCHEMA = "_removed boolean, _version long"
_BUCKET_FOLDER = re.compile(r"bucket_of_(\d+)=(\d+)")
# Above this many distinct keys per bucket, a lookup likely hits every bucket, so skip pruning.
_KEYS_TO_FILL_BUCKETS = 8


@dataclass
class _Bucket:
    """The active directories of a bucket: its latest full `base` and the `changes` since then."""

    base: str | None = None
    changes: list[str] = field(default_factory=list)


class KeyedTable:
    """A table with one row per key, hash-bucketed on the first key column and sorted within files.

    An upsert is atomic and writes only the changed rows. Readers see the latest row for each key,
    and a lookup scans only the buckets that contain its keys. A bucket is compacted into a new
    base after `compact_every` upserts; superseded directories are no longer read, and the table's
    owner is responsible for deleting them. The bucket count is fixed when the first rows are
    written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._spark = spark
        self._compact_every = compact_every
        self._bases = SnapshotStore(
            spark, path, "base", f"{schema}, {_METADATA_SCHEMA}"
        )
        self._changes = SnapshotStore(
            spark, path, "changes", f"{schema}, {_METADATA_SCHEMA}"
        )
        self._bucket_count = table_buckets(spark)
        self._buckets: dict[int, _Bucket] = {}
        self._last_write: tuple[int, bool] | None = None

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table was never written."""
        self._catch_up()
        return self._last_write and self._last_write[0]

    def has_version(self, version: int) -> bool:
        """Return whether `version` or a later one has been committed."""
        current_version = self.version()
        return current_version is not None and current_version >= version

    def create(self, rows: DataFrame) -> None:
        """Write the initial rows, unless a previous run already did."""
        self.upsert(rows, version=0)

    def read(self) -> DataFrame:
        """Return the current rows."""
        self._catch_up()
        return self._current(self._buckets)

    def matching(self, lookup: ScratchTable, on: Sequence[str]) -> DataFrame:
        """Return the current rows that match a `lookup` row on the leading key columns `on`.

        `lookup` must be unique on those columns. If it is small, rows are filtered during the scan
        and the table is not shuffled.
        """
        keys = lookup.frame.select(*on)
        # The full key is unique, so there is no need to scan the table for hot keys.
        skew_proxy = keys if list(on) == self.keys else None
        return self._current(
            self._buckets_of(lookup, on),
            lambda df: lookup_join(
                df, keys, on, "semi", rows=lookup.rows, skewed_like=skew_proxy
            ),
        )

    def around(self, lookup: ScratchTable) -> DataFrame:
        """Return all upserted rows in the buckets that the `lookup` keys hash to.

        `lookup` must hold distinct values of the first key column. Row versions are not merged,
        so use this only when rows are immutable and duplicates are acceptable.
        """
        buckets = [
            self._buckets[bucket_id]
            for bucket_id in self._buckets_of(lookup, self.keys[:1])
        ]
        paths = [
            path
            for bucket in buckets
            for path in (bucket.base, *bucket.changes)
            if path
        ]
        return self._bases.read(*paths).filter("NOT _removed").select(self.columns)

    def upsert(
        self, rows: DataFrame, remove_where: str = "false", version: int | None = None
    ) -> None:
        """Upsert `rows` (at most one per key), deleting the keys of rows matching `remove_where`.

        Streaming jobs pass their batch ID as `version` to make replays idempotent.
        """
        current_version = self.version()
        if version is None:
            version = 0 if current_version is None else current_version + 1
        if self.has_version(version):
            return
        metadata_exprs = (f"{remove_where} AS _removed", f"{version}L AS _version")
        snapshots = self._bases if current_version is None else self._changes
        self._write(snapshots, rows.selectExpr(*self.columns, *metadata_exprs), version)

        to_compact = [
            n
            for n, bucket in self._buckets.items()
            if len(bucket.changes) >= self._compact_every
        ]
        if to_compact:
            # Keep the latest tombstones so that an emptied bucket still gets a directory.
            self._write(self._bases, self._merged(to_compact, lambda df: df), version)

    def _write(self, snapshots: SnapshotStore, df: DataFrame, version: int) -> None:
        """Write a version partitioned by bucket, spreading large buckets across tasks and files."""
        bucket_col = f"bucket_of_{self._bucket_count}"
        bucketed = df.withColumn(bucket_col, expr(self._bucket_sql())).hint(
            "rebalance", bucket_col
        )
        writer = bucketed.sortWithinPartitions(
            bucket_col, *self.keys
        ).write.partitionBy(bucket_col)
        writer.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
            snapshots.new_path(version)
        )
        self._catch_up()

    def _catch_up(self) -> None:
        """Add new commits to the bucket index. A base is applied after its version's changes."""
        last_write, new_writes = self._last_write, []
        for is_base, snapshots in (False, self._changes), (True, self._bases):
            for version, path in snapshots.newest_first():
                if last_write is not None and (version, is_base) <= last_write:
                    break
                new_writes.append((version, is_base, path))
        for version, is_base, path in sorted(new_writes):
            matches = map(_BUCKET_FOLDER.fullmatch, folders.list_dir(self._spark, path))
            for match in filter(None, matches):
                self._bucket_count, bucket_id = map(int, match.groups())
                if is_base:
                    self._buckets[bucket_id] = _Bucket(f"{path}/{match[0]}")
                else:
                    self._buckets.setdefault(bucket_id, _Bucket()).changes.append(
                        f"{path}/{match[0]}"
                    )
            self._last_write = version, is_base

    def _bucket_sql(self) -> str:
        return f"pmod(xxhash64(string({self.keys[0]})), {self._bucket_count})"

    def _buckets_of(self, lookup: ScratchTable, on: Sequence[str]) -> Collection[int]:
        self._catch_up()
        skip_pruning = (
            len(on) == 1 and lookup.rows > _KEYS_TO_FILL_BUCKETS * self._bucket_count
        )
        if skip_pruning or not self._buckets:
            return self._buckets
        bucket_id_rows = (
            lookup.frame.selectExpr(self._bucket_sql()).distinct().collect()
        )
        return self._buckets.keys() & {bucket_id for (bucket_id,) in bucket_id_rows}

    def _current(
        self,
        bucket_ids: Collection[int],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        return (
            self._merged(bucket_ids, filter_fn)
            .filter("NOT _removed")
            .select(self.columns)
        )

    def _merged(
        self, bucket_ids: Collection[int], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest row for each key in the given buckets, with its metadata columns.

        Tombstones already compacted into a base are dropped.
        """
        buckets = [self._buckets[bucket_id] for bucket_id in bucket_ids]
        base_paths = [bucket.base for bucket in buckets if bucket.base]
        base = filter_fn(self._bases.read(*base_paths).filter("NOT _removed"))
        max_upserts = max((len(bucket.changes) for bucket in buckets), default=0)
        if max_upserts == 0:
            return base

        change_paths = [path for bucket in buckets for path in bucket.changes]
        latest = changes = filter_fn(self._changes.read(*change_paths))
        if max_upserts > 1:
            value_cols = [name for name in changes.columns if name not in self.keys]
            latest = changes.groupBy(self.keys).agg(
                *[expr(f"max_by({name}, _version) AS {name}") for name in value_cols]
            )
        return latest.unionByName(base.join(changes, self.keys, "anti"))
