"""Incremental refresh of materialized results, writing only what changed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridloom.jobs.feeds import VALID_UPDATE_CONDITION, MatrixTable, get_latest_changes
from gridloom.operators.clustering.kmeans import cluster_partial_sums
from gridloom.operators.clustering.nearest import assign_nearest
from gridloom.operators.graph.repair import label_differences
from gridloom.operators.graph.traversal import MAX_DEPTH
from gridloom.operators.matrix.cells import to_cells
from gridloom.operators.matrix.product import multiply_cells
from gridloom.plans.concurrency import run_concurrently
from gridloom.plans.scratch import scratch_scope, store, store_result
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.snapshots import SnapshotStore
from gridloom.sources.tables import MATRIX_SCHEMA


class LabelTable(KeyedTable):
    """The `(id, label, depth)` of a graph's reached vertices, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "id long, label long, depth int", ["id"])

    def refresh(
        self, edges: DataFrame, changes: DataFrame, max_depth: int = MAX_DEPTH
    ) -> DataFrame:
        """Update the labels to reflect `changes` to `edges`, and return the changed vertices.

        The result is `(id, old_label, old_depth, new_label, new_depth)`, null where unreached.
        """
        latest_changes = get_latest_changes(changes)
        compute_diff = partial(
            label_differences, self.read(), edges, latest_changes, max_depth
        )
        diff_df = store_result(edges.sparkSession, compute_diff).frame
        new_labels = diff_df.withColumnsRenamed(
            {"new_label": "label", "new_depth": "depth"}
        )
        self.upsert(new_labels, remove_where="label IS NULL")
        return diff_df


class ProductTable:
    """A matrix product and its factors, stored under `path` and refreshed as the left changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._left = MatrixTable(spark, f"{path}/left")
        self._right = KeyedTable(spark, f"{path}/right", MATRIX_SCHEMA, ["i", "j"])
        self._product = KeyedTable(spark, f"{path}/product", MATRIX_SCHEMA, ["i", "j"])

    def create(self, left: DataFrame, right: DataFrame) -> None:
        """Create the factor and product tables, skipping any that already exist."""
        run_concurrently(
            self._spark,
            lambda: self._left.create(left),
            lambda: self._right.create(to_cells(right)),
        )
        if self._product.version() is None:
            with scratch_scope(self._spark):
                self._product.create(self._times_right(self._left.read()))

    def refresh(self, updates: DataFrame) -> None:
        """Apply a batch of updates to the left matrix and recompute the affected product rows.

        Recomputing a row instead of adding a delta removes cells with no remaining terms and avoids
        accumulating rounding error. It is also idempotent, so an interrupted run can be retried.
        """
        self._left.merge(updates)
        with scratch_scope(self._spark):
            affected_rows = store(
                updates.filter(VALID_UPDATE_CONDITION).select("i").distinct()
            )
            new_cells = self._times_right(self._left.read(only_rows=affected_rows))
            old_cells = self._product.matching(affected_rows, ["i"]).withColumnRenamed(
                "v", "old_v"
            )
            diff_df = new_cells.join(old_cells, ["i", "j"], "full").filter(
                "NOT (v <=> old_v)"
            )
            self._product.upsert(diff_df, remove_where="v IS NULL")

    def read(self) -> DataFrame:
        """Return the `(i, j, v)` cells of the current product."""
        return self._product.read()

    def _times_right(self, left: DataFrame) -> DataFrame:
        right = self._right.read()
        return multiply_cells(left, right, right.count())


class ClusterTotals:
    """Running sums per cluster, stored under `path`, to update centroids without rereading points.

    All points with the same `batch_no` must be recorded in a single call.
    """

    def __init__(self, spark: SparkSession, path: str):
        sums_ddl = "sum_x double, sum_y double, n long"
        self._deliveries = SnapshotStore(
            spark, path, "deliveries", f"cid long, batch_no int, {sums_ddl}"
        )
        self._totals = SnapshotStore(
            spark, path, "totals", f"cid long, {sums_ddl}, batches long"
        )

    def record(self, points: DataFrame, centroids: DataFrame) -> None:
        """Store the sums and counts of each batch in `points`, skipping those already recorded."""
        sums = cluster_partial_sums(assign_nearest(points, centroids), ["batch_no"])
        new_batches = sums.join(
            self._deliveries.load_all().select("batch_no"), "batch_no", "anti"
        )
        self._deliveries.save(new_batches, (self._deliveries.latest() or 0) + 1)

    def merge(self) -> None:
        """Add pending batches to the totals, saved under the latest batch snapshot's version."""
        merged_version = self._totals.latest()
        latest_version = self._deliveries.latest()
        if latest_version == merged_version:
            return
        pending = self._deliveries.load_all(after=merged_version).selectExpr(
            "* EXCEPT (batch_no)", "1L"
        )
        aggs = [
            expr(f"sum({name}) AS {name}")
            for name in ("sum_x", "sum_y", "n", "batches")
        ]
        self._totals.save(
            self._current().union(pending).groupBy("cid").agg(*aggs), latest_version
        )

    def centroids(self) -> DataFrame:
        """Return `(cid, x, y, n, batches)` as of the last merge."""
        return self._current().selectExpr(
            "cid", "sum_x / n AS x", "sum_y / n AS y", "n", "batches"
        )

    def _current(self) -> DataFrame:
        merged_version = self._totals.latest()
        return (
            self._totals.read()
            if merged_version is None
            else self._totals.load(merged_version)
        )
