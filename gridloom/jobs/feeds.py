"""Edge and matrix tables updated from change feeds with late, duplicate or out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.numeric import finite_sql
from gridloom.operators.graph.edges import links
from gridloom.operators.matrix.cells import to_cells
from gridloom.plans.concurrency import run_concurrently
from gridloom.plans.ranking import top_n_per_group
from gridloom.plans.scratch import ScratchTable, store
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.tables import SCHEMAS

VALID_CHANGE_CONDITION = " AND ".join(
    f"{field} IS NOT NULL"
    for field in ("change_id", "src", "dst", "deleted", "changed_at")
)
VALID_UPDATE_CONDITION = (
    "i IS NOT NULL AND j IS NOT NULL AND updated_at IS NOT NULL"
    f" AND (v IS NULL OR {finite_sql('v')})"
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each edge, breaking ties by highest `change_id`."""
    order_by = "changed_at DESC, change_id DESC"
    return top_n_per_group(
        changes.filter(VALID_CHANGE_CONDITION), ["src", "dst"], order_by, 1
    ).drop("place")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each cell, breaking ties by highest `update_id`."""
    order_by = "updated_at DESC, update_id DESC"
    return top_n_per_group(
        updates.filter(VALID_UPDATE_CONDITION), ["i", "j"], order_by, 1
    ).drop("place")


class _LastWriteWinsTable:
    """A table that versions each row by the timestamp and id of its latest change.

    Deletes are kept as tombstones, so a late-arriving older change cannot undo them. A batch only
    overwrites rows with an older version, which makes merges idempotent and order-independent.
    Invalid changes are deduplicated and quarantined in the `rejected` table.
    """

    def __init__(self, table: KeyedTable, rejected: KeyedTable, version_cols: str):
        self.rejected = rejected
        self._table = table
        self._stamp = f"struct({version_cols})"

    def _merge(self, latest_changes: DataFrame, invalid_changes: DataFrame) -> None:
        run_concurrently(
            latest_changes.sparkSession,
            lambda: self._keep_newer(store(latest_changes)),
            lambda: self.rejected.upsert(invalid_changes.distinct()),
        )

    def _keep_newer(self, changes: ScratchTable) -> None:
        keys = self._table.keys
        existing = self._table.matching(changes, keys).selectExpr(
            *keys, f"{self._stamp} AS held"
        )
        joined = changes.frame.join(existing, keys, "left")
        self._table.upsert(joined.filter(f"held IS NULL OR {self._stamp} > held"))
        changes.discard()


class EdgeTable(_LastWriteWinsTable):
    """A graph's distinct edges, stored under `path` and updated by `merge`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "src long, dst long, deleted boolean, changed_at timestamp_ntz, change_id long"
        super().__init__(
            KeyedTable(spark, f"{path}/links", schema, ["src", "dst"]),
            KeyedTable(
                spark, f"{path}/quarantine", SCHEMAS["edge_changes"], ["change_id"]
            ),
            "changed_at, change_id",
        )

    def create(self, edges: DataFrame) -> None:
        """Write the initial edges if the table does not exist."""
        null_cols = (
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
        )
        self._table.create(
            links(edges).distinct().selectExpr("*", "false AS deleted", *null_cols)
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply one batch from the change feed."""
        self._merge(
            get_latest_changes(changes),
            changes.filter(f"NOT ({VALID_CHANGE_CONDITION})"),
        )

    def read(self) -> DataFrame:
        """Return active edges as `(src, dst, change_id)`; `change_id` is null if never changed."""
        return (
            self._table.read().filter("NOT deleted").select("src", "dst", "change_id")
        )


class MatrixTable(_LastWriteWinsTable):
    """A sparse matrix's cells, stored under `path` and updated by `merge`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "i long, j long, v double, updated_at timestamp_ntz, update_id long"
        super().__init__(
            KeyedTable(spark, f"{path}/cells", schema, ["i", "j"]),
            KeyedTable(
                spark, f"{path}/quarantine", SCHEMAS["matrix_updates"], ["update_id"]
            ),
            "updated_at, update_id",
        )

    def create(self, entries: DataFrame) -> None:
        """Write the initial matrix, one row per cell, if the table does not exist."""
        null_cols = (
            "CAST(NULL AS timestamp_ntz) AS updated_at",
            "bigint(NULL) AS update_id",
        )
        self._table.create(to_cells(entries).selectExpr("*", *null_cols))

    def merge(self, updates: DataFrame) -> None:
        """Apply one batch of updates. Each sets its cell to `v`, or deletes it if `v` is null."""
        self._merge(
            get_latest_updates(updates),
            updates.filter(f"NOT ({VALID_UPDATE_CONDITION})"),
        )

    def read(self, only_rows: ScratchTable | None = None) -> DataFrame:
        """Return `(i, j, v, update_id)` cells, optionally for the `i` values in `only_rows`."""
        cells = (
            self._table.matching(only_rows, ["i"]) if only_rows else self._table.read()
        )
        return cells.filter("v IS NOT NULL").select("i", "j", "v", "update_id")
