"""Assign points to their nearest centroid."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from gridloom.functions.numeric import distance_sql, double_sql, finite_sql
from gridloom.operators.clustering.candidates import CandidateIndex, cell_sql
from gridloom.operators.clustering.neighbors import nearest_sites
from gridloom.plans.joins import lookup_join
from gridloom.plans.limits import fits_broadcast, max_model_bytes, max_model_rows
from gridloom.plans.models import local_frame, collect_if_small
from gridloom.plans.scratch import ScratchTable, discard, store, store_result

# Upper bound on the bytes each centroid adds to a row of candidate arrays.
BYTES_PER_CANDIDATE = 40

# Use only a few unroll lengths, so that successive steps can reuse their generated code.
_SPELLED_OUT = (4, 8, 12, 16, 32)
_ZOOM = ("_first_cell", "_centre_x", "_centre_y", "_radius_x", "_radius_y", "_side")
_RESULTS = {
    "cid": "cids",
    "centroid_x": "xs",
    "centroid_y": "ys",
    "distance": "_distances",
}


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Return the rows whose `x` and `y` are not null, NaN or infinite."""
    return points.filter(finite_sql("x", "y"))


def filter_invalid_points(points: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_points` drops."""
    return points.filter(f"NOT {finite_sql('x', 'y')}")


def assign_nearest(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each valid point to its nearest `(cid, x, y)` centroid, breaking ties by lowest `cid`.

    Sets `cid`, `centroid_x`, `centroid_y` and `distance`. Raises if no centroid is valid.
    """
    return Codebook.required(centroids).assign(
        filter_valid_points(points).drop(*_RESULTS)
    )


class Codebook:
    """A materialised set of `(cid, x, y, ...)` centroids that points can be assigned to.

    A set within the model size limit is collected to the driver and broadcast as a
    `CandidateIndex`, so assignment needs no shuffle. A larger one is stored and joined instead.
    With `by`, each group has its own centroids, and the points must also have that column.
    """

    def __init__(
        self, centroids: DataFrame, by: str | None = None, *, try_local: bool = True
    ):
        self.by = by
        self._source = filter_valid_points(centroids)
        self._rows = collect_if_small(self._source) if try_local else None
        self._max_listed = (
            max_model_bytes(centroids.sparkSession) // BYTES_PER_CANDIDATE
        )
        # Even a grid with no subdivisions needs two index entries per centroid.
        if self._rows is not None and 2 * len(self._rows) > self._max_listed:
            self._rows = None
        self._stored = store(self._source) if self._rows is None else None
        self._searches: list[ScratchTable] = []

    @classmethod
    def required(cls, centroids: DataFrame) -> Codebook:
        """Build a codebook from initial centroids, raising `ValueError` if none is valid."""
        codebook = cls(centroids.select("cid", "x", "y"))
        if not codebook:
            raise ValueError("the centroid set has no usable centroid")
        return codebook

    def __len__(self) -> int:
        return len(self._rows) if self.is_local else self._stored.rows

    @property
    def is_local(self) -> bool:
        """Whether the centroid set was small enough to keep on the driver."""
        return self._rows is not None

    @cached_property
    def frame(self) -> DataFrame:
        """The centroids as a DataFrame with truncated lineage."""
        if not self.is_local:
            return self._stored.frame
        return local_frame(self._source.sparkSession, self._rows, self._source.schema)

    @property
    def for_writing(self) -> DataFrame:
        """`frame`, coalesced to one partition (one output file) if the codebook is local."""
        return self.frame.coalesce(1) if self.is_local else self.frame

    def successor(self, centroids: DataFrame) -> Codebook:
        """Build the next step's codebook and discard the scratch tables created by `assign`.

        DataFrames from earlier `assign` calls on this codebook must not be evaluated again.
        """
        next_codebook = Codebook(centroids, self.by, try_local=self.is_local)
        discard(*self._searches)
        self._searches.clear()
        return next_codebook

    def largest(self, column: str) -> float | None:
        """Return the maximum of a column, or None if the codebook is empty."""
        if self.is_local:
            return max((row[column] for row in self._rows), default=None)
        return self.frame.agg(F.max(column)).first()[0]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add `cid`, `centroid_x`, `centroid_y` and `distance`. All points must be valid."""
        if not self:
            placeholders = ("array(0L) AS cids", "array(0D) AS xs", "array(0D) AS ys")
            return nearest_candidate(
                points.filter("false").selectExpr("*", *placeholders), 1
            )
        if not self.is_local:
            return self._within_group(points) if self.by else self._by_search(points)
        index, zoom_levels, cell_candidates = self._index
        join_keys = [self.by, "_cell"] if self.by else "_cell"
        with_cell = points.selectExpr(
            "*", f"{cell_sql([*map(double_sql, index.frame)])} AS _cell"
        )
        for level in zoom_levels:
            refined_cell = expr(f"coalesce(_first_cell + {cell_sql(_ZOOM[1:])}, _cell)")
            joined = with_cell.join(broadcast(level), join_keys, "left")
            with_cell = joined.withColumn("_cell", refined_cell).drop(*_ZOOM)
        candidates = with_cell.join(broadcast(cell_candidates), join_keys)
        return nearest_candidate(candidates.drop("_cell"), index.usual_length)

    @cached_property
    def _index(self) -> tuple[CandidateIndex, list[DataFrame], DataFrame]:
        """The candidate index, plus its zoom levels and candidate lists as DataFrames.

        Centroids are deduplicated by group and position, keeping the lowest `cid`.
        """
        cid_by_position = {}
        for row in sorted(
            self._rows, key=lambda row: (self.by and row[self.by], row.cid)
        ):
            cid_by_position.setdefault(
                (self.by and row[self.by], row.x, row.y), row.cid
            )
        groups, xs, ys = (pa.array(values) for values in zip(*cid_by_position))
        group_ids = groups.dictionary_encode(null_encoding="encode").indices.to_numpy()
        index = CandidateIndex(np.column_stack([xs, ys]), group_ids, self._max_listed)

        def build_lookup(columns: dict, centroid_indices: Sequence[int]) -> DataFrame:
            group_column = {self.by: groups.take(centroid_indices)} if self.by else {}
            return self._source.sparkSession.createDataFrame(
                pa.table(columns | group_column)
            )

        zoom_levels = []
        for level in index.zooms:
            members, *values = map(list, zip(*level))
            zoom_levels.append(
                build_lookup(dict(zip(("_cell", *_ZOOM), values)), members)
            )
        fields = {
            "cids": pa.array(cid_by_position.values(), pa.int64()),
            "xs": xs,
            "ys": ys,
        }
        cell_candidates = {"_cell": index.cells}
        for name, values in fields.items():
            cell_candidates[name] = pa.ListArray.from_arrays(
                index.offsets, values.take(index.members)
            )
        return (
            index,
            zoom_levels,
            build_lookup(cell_candidates, index.members[index.offsets[:-1]]),
        )

    def _within_group(self, points: DataFrame) -> DataFrame:
        """Assign per group: join small models as one row each, use neighbour search for others."""
        max_rows = max_model_rows(points.sparkSession)
        large_groups = store(
            self.frame.groupBy(self.by).count().filter(f"count > {max_rows}")
        )
        small_models = lookup_join(
            self.frame, large_groups.frame, self.by, "anti", rows=large_groups.rows
        )
        lookup = store(
            candidate_lists(small_models, self.by),
            length="coalesce(ceil(avg(size(cids))), 1)",
        )
        self._searches += [large_groups, lookup]
        row_bytes = BYTES_PER_CANDIDATE * lookup.metrics["length"]
        candidates = lookup_join(
            points, lookup.frame, self.by, rows=lookup.rows, payload_bytes=row_bytes
        )
        assigned = nearest_candidate(candidates, lookup.metrics["length"])
        for group, _ in large_groups.frame.toLocalIterator():
            assigned = assigned.unionByName(
                self._by_search(points, col(self.by) == group)
            )
        return assigned

    def _by_search(
        self, points: DataFrame, condition: Column | str = "true"
    ) -> DataFrame:
        points = points.filter(condition)
        row_bytes = 3 * BYTES_PER_CANDIDATE
        sites = store(
            self.frame.filter(condition)
            .groupBy("x", "y")
            .agg(expr("min(cid) AS site_id"))
        )
        nearest = store_result(
            points.sparkSession, partial(_nearest_site, points, sites)
        )
        self._searches += [sites, nearest]
        site_lookup = sites.frame.selectExpr(
            "site_id AS _site",
            "array(site_id) AS cids",
            "array(x) AS xs",
            "array(y) AS ys",
        )
        # Join broadcastable centroids last to avoid shuffling their coordinates.
        if fits_broadcast(site_lookup, sites.rows):
            with_site = lookup_join(
                points, nearest.frame, ["x", "y"], rows=nearest.rows
            )
            candidates = with_site.join(broadcast(site_lookup), "_site")
        else:
            position_lookup = lookup_join(
                nearest.frame, site_lookup, "_site", rows=sites.rows
            )
            candidates = lookup_join(
                points,
                position_lookup,
                ["x", "y"],
                rows=nearest.rows,
                payload_bytes=row_bytes,
            )
        return nearest_candidate(candidates.drop("_site"), 1)


def _nearest_site(points: DataFrame, sites: ScratchTable) -> DataFrame:
    """Return each distinct point position and the id of its nearest site as `(x, y, _site)`."""
    positions = store(points.select("x", "y").distinct())
    return nearest_sites(
        positions.frame,
        sites.frame,
        1,
        position_rows=positions.rows,
        site_rows=sites.rows,
    ).selectExpr("x", "y", "nearest[0].site_id AS _site")


def candidate_lists(centroids: DataFrame, by: str) -> DataFrame:
    """Aggregate centroids into one row per `by` value, as arrays for `nearest_candidate`."""
    models = centroids.groupBy(by).agg(
        expr("sort_array(collect_list(struct(cid, x, y))) AS c")
    )
    return models.selectExpr(by, "c.cid AS cids", "c.x AS xs", "c.y AS ys")


def nearest_candidate(points: DataFrame, typical_length: int) -> DataFrame:
    """Replace the arrays `cids`, `xs` and `ys` with the nearest candidate (the first on a tie).

    Higher-order array functions are interpreted and much slower than generated code, so distances
    are unrolled for arrays of about `typical_length`. Only longer arrays fall back to `zip_with`.
    """
    unroll_size = next(
        (length for length in _SPELLED_OUT if length >= typical_length),
        _SPELLED_OUT[-1],
    )
    unrolled = [
        distance_sql("x", "y", f"get(xs, {n})", f"get(ys, {n})")
        for n in range(unroll_size)
    ]
    fallback = f"zip_with(xs, ys, (cx, cy) -> {distance_sql('x', 'y', 'cx', 'cy')})"
    distances = (
        f"if(size(xs) <= {unroll_size}, array({', '.join(unrolled)}), {fallback})"
    )
    # The coalesce defaults are never used; they mark the results as non-nullable. Otherwise a later
    # join or filter would infer a null check and evaluate the whole expression a second time.
    results = [
        f"coalesce({array}[_first], 0) AS {name}" for name, array in _RESULTS.items()
    ]
    return (
        points.selectExpr("*", f"{distances} AS _distances")
        .selectExpr(
            "*", "int(array_position(_distances, array_min(_distances))) - 1 AS _first"
        )
        .selectExpr("* EXCEPT (cids, xs, ys, _distances, _first)", *results)
    )
