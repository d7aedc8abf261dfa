"""Structured Streaming jobs for clustering point data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gridloom.functions.numeric import euclidean_distance
from gridloom.operators.clustering.kmeans import cluster_means, cluster_partial_sums
from gridloom.operators.clustering.nearest import Codebook, filter_valid_points
from gridloom.plans.concurrency import run_concurrently
from gridloom.plans.scratch import cached, store
from gridloom.sources.keyed_table import KeyedTable
from gridloom.sources.points import parse_points
from gridloom.sources.snapshots import SnapshotStore
from gridloom.sources.text import REJECTED_SQL, REJECTED_SCHEMA
from gridloom.streaming.inbox import build_foreach_batch_writer


class PointAssigner:
    """Appends `(x, y, cid)` for each valid line of incoming point files, exactly once.

    Invalid lines are written to `quarantine` as `(file, line)`.
    """

    def __init__(self, centroids: DataFrame, path: str):
        spark = centroids.sparkSession
        self.quarantine = SnapshotStore(
            spark, f"{path}/quarantine", "batch", REJECTED_SCHEMA
        )
        self._assigned = SnapshotStore(
            spark, f"{path}/points", "batch", "x double, y double, cid long"
        )
        self._codebook = Codebook.required(centroids)
        self._path = path

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the output of `read_text_stream`."""
        parsed = parse_points(lines).selectExpr("x", "y", REJECTED_SQL)
        return build_foreach_batch_writer(parsed, self._path, self._append)

    def read(self) -> DataFrame:
        """Return all points assigned so far."""
        return self._assigned.load_all()

    def _append(self, parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            assigned = self._codebook.assign(
                parsed.filter("rejected IS NULL").select("x", "y")
            )
            rejected = parsed.filter("rejected IS NOT NULL").select("rejected.*")
            run_concurrently(
                parsed.sparkSession,
                lambda: self._assigned.save_once(
                    assigned.select("x", "y", "cid"), batch_id
                ),
                lambda: self.quarantine.save_once(rejected, batch_id),
            )


class DailyClusterAggregator:
    """Maintains `(seen_on, cid, n, x, y, drift)`: each cluster's size and mean per `seen_at` date.

    There is no watermark, so late data is never dropped. Each micro-batch adds its partial sums to
    the stored totals for the affected dates and clusters. The job has no other state.
    """

    def __init__(self, centroids: DataFrame, path: str):
        schema = (
            "seen_on date, cid long, centroid_x double, centroid_y double,"
            " sum_x double, sum_y double, n long"
        )
        self._days = KeyedTable(
            centroids.sparkSession, f"{path}/days", schema, ["seen_on", "cid"]
        )
        self._codebook = Codebook.required(centroids)
        self._path = path

    def writer(self, points: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a stream of `(x, y, seen_at)` rows."""
        dated_points = filter_valid_points(points).selectExpr(
            "x", "y", "date(seen_at) AS seen_on"
        )
        return build_foreach_batch_writer(
            dated_points.filter("seen_on IS NOT NULL"), self._path, self._add
        )

    def read(self) -> DataFrame:
        """Return the current aggregates for each date and cluster."""
        means = self._days.read().selectExpr("*", "sum_x / n AS x", "sum_y / n AS y")
        drift = euclidean_distance("x", "y", "centroid_x", "centroid_y").alias("drift")
        return means.select("seen_on", "cid", "n", "x", "y", drift)

    def _add(self, points: DataFrame, batch_id: int) -> None:
        if self._days.has_version(batch_id):
            return
        group_cols = ["seen_on", "centroid_x", "centroid_y"]
        batch_sums = store(
            cluster_partial_sums(self._codebook.assign(points), group_cols)
        )
        combined = self._days.matching(batch_sums, self._days.keys).unionByName(
            batch_sums.frame
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("sum_x", "sum_y", "n")]
        self._days.upsert(
            combined.groupBy("cid", *group_cols).agg(*sum_exprs), version=batch_id
        )


class DecayingKMeans:
    """Maintains `(cid, x, y, weight)` centroids using streaming k-means with exponential decay.

    Each `batch_no` identifies an input batch, which multiplies all weights by `decay` and then
    moves each centroid to the weighted mean of itself and its new points. Input batches must arrive
    complete and in ascending order, but a micro-batch may contain any number of them. A model
    snapshot is saved after each input batch.
    """

    def __init__(self, centroids: DataFrame, path: str, decay: float = 0.5):
        schema = "cid long, x double, y double, weight double, micro_batch long"
        self._models = SnapshotStore(
            centroids.sparkSession, f"{path}/models", "delivery", schema
        )
        self._start = Codebook.required(centroids).frame.selectExpr("*", "0D AS weight")
        self._decay = decay
        self._path = path

    def writer(self, points: DataFrame) -> DataStreamWriter:
        """Build the stream writer for a stream of `(x, y, batch_no)` rows."""
        valid_points = filter_valid_points(points).select("x", "y", "batch_no")
        return build_foreach_batch_writer(valid_points, self._path, self._follow)

    def read(self) -> DataFrame:
        """Return the latest model snapshot, or the initial model if there is none."""
        last_batch_no = self._models.latest()
        return (
            self._start
            if last_batch_no is None
            else self._models.load(last_batch_no).drop("micro_batch")
        )

    def _follow(self, points: DataFrame, batch_id: int) -> None:
        with cached(points):
            batch_numbers = points.select("batch_no").distinct().orderBy("batch_no")
            last_batch_no, model = self._models.latest(), Codebook(self.read())
            for (batch_no,) in batch_numbers.toLocalIterator():
                if last_batch_no is not None and batch_no <= last_batch_no:
                    self._check_replay(batch_no, batch_id)
                    continue
                model = model.successor(
                    self._absorb(model, points.filter(f"batch_no = {batch_no}"))
                )
                snapshot = model.for_writing.selectExpr(
                    "*", f"{batch_id}L AS micro_batch"
                )
                self._models.save(snapshot, batch_no)

    def _absorb(self, model: Codebook, points: DataFrame) -> DataFrame:
        """Average each centroid with its new points, counting it as one point of decayed weight."""
        decayed_centroids = model.frame.selectExpr(
            "cid", "x", "y", f"weight * {self._decay}D AS w"
        )
        new_points = model.assign(points).selectExpr("cid", "x", "y", "1D AS w")
        mean_exprs = {
            c: f"if(count(*) = 1, max({c}), sum(w * {c}) / sum(w))" for c in "xy"
        }
        return cluster_means(
            decayed_centroids.union(new_points), **mean_exprs, weight="sum(w)"
        )

    def _check_replay(self, batch_no: int, batch_id: int) -> None:
        """Reject an old input batch unless the micro-batch that applied it is being replayed."""
        path = self._models.path(batch_no)
        if path is None or self._models.read(path).first().micro_batch != batch_id:
            raise ValueError(f"points of delivery {batch_no} arrived after its turn")
