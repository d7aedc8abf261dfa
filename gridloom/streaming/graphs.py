"""Streaming jobs over graph edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from gridloom.jobs.feeds import VALID_CHANGE_CONDITION
from gridloom.jobs.refresh import LabelTable
from gridloom.operators.graph.edges import links
from gridloom.operators.graph.labels import seed_labels
from gridloom.operators.graph.repair import relax_labels, offers_along
from gridloom.operators.graph.seeds import select_listed_seeds
from gridloom.operators.graph.traversal import MAX_DEPTH
from gridloom.plans.scratch import ScratchTable, store
from gridloom.sources.keyed_table import KeyedTable
from gridloom.streaming.inbox import build_foreach_batch_writer


class EdgeStateTracker:
    """Maintains `(src, dst, present, change_id, changes)` for every edge in the change feed.

    The latest change determines an edge's state, regardless of arrival order. Deduplication has no
    time limit, so processed change IDs are logged to a keyed table instead of executor state.
    """

    def __init__(self, spark: SparkSession, path: str):
        change_schema = "src long, dst long, changed_at timestamp_ntz, change_id long, deleted boolean"
        self._log = KeyedTable(
            spark, f"{path}/log", "change_id long, batch long", ["change_id"]
        )
        self._links = KeyedTable(
            spark, f"{path}/links", f"{change_schema}, changes long", ["src", "dst"]
        )
        self._path = path

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of `(change_id, src, dst, deleted, changed_at)` rows."""
        events = changes.select("src", "dst", "changed_at", "change_id", "deleted")
        return build_foreach_batch_writer(
            events.filter(VALID_CHANGE_CONDITION), self._path, self._track
        )

    def read(self) -> DataFrame:
        """Return the current state of all edges, including deleted ones."""
        edges = self._links.read()
        return edges.selectExpr(
            "src", "dst", "NOT deleted AS present", "change_id", "changes"
        )

    def _track(self, changes: DataFrame, batch_id: int) -> None:
        if self._links.has_version(batch_id):
            return
        batch_changes = store(changes.distinct())
        # Changes logged by an interrupted attempt at this batch still need to be applied.
        processed = self._log.matching(batch_changes, ["change_id"]).filter(
            f"batch < {batch_id}"
        )
        new_changes = store(
            batch_changes.frame.join(processed, "change_id", "anti")
        ).frame
        self._log.upsert(
            new_changes.selectExpr("change_id", f"{batch_id}L AS batch"),
            version=batch_id,
        )
        affected_edges = store(new_changes.select("src", "dst").distinct())
        states = (
            self._links.matching(affected_edges, ["src", "dst"])
            .unionByName(new_changes.selectExpr("*", "1L AS changes"))
            .groupBy("src", "dst")
            .agg(
                expr("max(struct(changed_at, change_id, deleted)) AS deciding"),
                expr("sum(changes) AS changes"),
            )
        )
        self._links.upsert(
            states.select("src", "dst", "deciding.*", "changes"), version=batch_id
        )


class VertexLabelTracker:
    """Incrementally maintains `(id, label, depth)` over all edges received so far.

    An ID in `listed` becomes a seed once its vertex is declared. Each batch traverses only from its
    own edges, and scans only the edge and label buckets that the traversal reaches.
    """

    def __init__(self, listed: DataFrame, path: str, max_depth: int = MAX_DEPTH):
        spark = listed.sparkSession
        self._links = KeyedTable(
            spark, f"{path}/links", "src long, dst long", ["src", "dst"]
        )
        self._labels = LabelTable(spark, f"{path}/labels")
        self._listed = listed
        self._max_depth = max_depth
        self._path = path

    def writer(self, edges: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of `(src, dst)` rows."""
        return build_foreach_batch_writer(
            edges.select("src", "dst"), self._path, self._extend
        )

    def read(self) -> DataFrame:
        """Return the currently labelled vertices."""
        return self._labels.read()

    def _extend(self, edges: DataFrame, batch_id: int) -> None:
        if self._labels.has_version(batch_id):
            return
        batch_edges = store(edges.distinct()).frame
        self._links.upsert(links(batch_edges), version=batch_id)
        src_ids = store(batch_edges.selectExpr("src AS id").distinct())
        candidates = offers_along(
            links(batch_edges), self._labels_of(src_ids), src_ids.rows
        )
        candidates = candidates.union(
            seed_labels(select_listed_seeds(batch_edges, self._listed))
        )
        label_updates = relax_labels(
            candidates, self._labels_of, self._links_from, self._max_depth
        )
        self._labels.upsert(label_updates, version=batch_id)

    def _labels_of(self, vertices: ScratchTable) -> DataFrame:
        return self._labels.matching(vertices, ["id"])

    def _links_from(self, vertices: ScratchTable) -> DataFrame:
        return self._links.around(vertices.select("id AS src"))
