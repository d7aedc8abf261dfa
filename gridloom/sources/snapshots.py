"""Versioned snapshot directories that let an interrupted job resume."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from gridloom import folders
from gridloom.plans.models import local_frame
from gridloom.sources.text import InvalidInputError

_INPUT_MARKER = "_input-"


def checksum(df: DataFrame) -> tuple[int, int]:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    row_count, hash_sum = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(28, 0)))"
    ).first()
    return row_count, int(hash_sum or 0)


class SnapshotStore:
    """Versioned snapshots stored in `<root>/<name>-00000`, `<root>/<name>-00001` and so on.

    A snapshot becomes visible only once its write is committed. A partial write is neither read nor
    deleted: the retry uses a sibling directory such as `<name>-00001.1`. Assumes a single writer.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, schema: str | None = None
    ):
        self._spark = spark
        self._root = root
        self._name = name
        self._schema = schema

    def claim(self, *inputs: object) -> None:
        """Record a fingerprint of `inputs`, raising if the store already has a different one."""
        marker = _INPUT_MARKER + hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]
        for name in folders.list_dir(self._spark, self._root):
            if name.startswith(_INPUT_MARKER) and name != marker:
                raise InvalidInputError(
                    f"{self._root} was begun with other input or settings"
                )
        folders.create_marker_file(self._spark, f"{self._root}/{marker}")

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the version and path of each committed snapshot, checking commit status lazily."""
        pattern = re.compile(rf"{re.escape(self._name)}-(-?\d+)(\.\d+)?")
        matches = map(pattern.fullmatch, folders.list_dir(self._spark, self._root))
        attempts = [
            (int(match[1]), f"{self._root}/{match[0]}") for match in matches if match
        ]
        for version, path in sorted(attempts, reverse=True):
            if folders.is_write_complete(self._spark, path):
                yield version, path

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next((version for version, _ in self.newest_first()), None)

    def path(self, version: int) -> str | None:
        """Return the directory of snapshot `version`, or None if it is not committed."""
        for committed_version, path in self.newest_first():
            if committed_version <= version:
                return path if committed_version == version else None
        return None

    def new_path(self, version: int) -> str:
        """Return an unused path for snapshot `version`, for callers that write their own format."""
        if self.path(version) is not None:
            raise FileExistsError(
                f"{self._name} {version} in {self._root} is already complete"
            )
        return folders.next_available_path(
            self._spark, f"{self._root}/{self._name}-{version:05d}"
        )

    def save(self, df: DataFrame, version: int) -> DataFrame:
        """Write a snapshot as Parquet and return a DataFrame backed by the written files."""
        path = self.new_path(version)
        df.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_once(self, df: DataFrame, version: int) -> DataFrame:
        """Like `save`, but reuse the snapshot if a previous attempt already committed it."""
        path = self.path(version)
        return self.save(df, version) if path is None else self.read(path)

    def load(self, version: int) -> DataFrame:
        """Read a single committed snapshot."""
        path = self.path(version)
        if path is None:
            raise FileNotFoundError(
                f"no complete {self._name} {version} in {self._root}"
            )
        return self.read(path)

    def load_all(self, after: int | None = None) -> DataFrame:
        """Read all committed snapshots, or only those with a version greater than `after`."""
        paths = []
        for version, path in self.newest_first():
            if after is not None and version <= after:
                break
            paths.append(path)
        return self.read(*paths)

    def read(self, *paths: str) -> DataFrame:
        """Read the given directories. A declared schema is required if `paths` is empty."""
        if not paths:
            return local_frame(self._spark, [], self._schema)
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*paths)
