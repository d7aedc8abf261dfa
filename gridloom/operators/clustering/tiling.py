"""Spatial partitioning into tiles that each hold a bounded number of sites, at any input size.

A top-level k-d tree with a bounded number of regions is held in memory. If the regions are still
too large, each is subdivided using its own sample, which stays on the executors. Tile boundaries
affect only the load balance of a search, never its result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridloom.functions.numeric import uniform_sql
from gridloom.operators.clustering.kdtree import KdTree
from gridloom.plans.batches import columns_as_matrix
from gridloom.plans.joins import HotKeys
from gridloom.plans.limits import shuffle_partitions
from gridloom.plans.models import register_module_by_value
from gridloom.plans.scratch import store

register_module_by_value(__name__)

_SITES_PER_TILE = 16_000
_SAMPLES_PER_TILE = 32
# Caps the number of top-level regions, which bounds the sample collected to the driver.
_MAX_REGIONS = 2**17

_Rows = pa.RecordBatch | pa.Table


class Tiling:
    """Spatial partitioner for finding `count` neighbors among at most `rows` `(site_id, x, y)` sites."""

    def __init__(self, sites: DataFrame, rows: int, count: int):
        self._leaf_size = max(_SAMPLES_PER_TILE, 4 * count)
        num_tiles = max(
            rows // _SITES_PER_TILE, 3 * shuffle_partitions(sites.sparkSession)
        )
        num_regions = min(num_tiles, _MAX_REGIONS)

        def sample_sites(leaves: int) -> DataFrame:
            fraction = leaves * self._leaf_size / max(rows, 1)
            return sites.filter(f"{uniform_sql('site_id')} < {fraction}").select(
                "x", "y"
            )

        self._regions = KdTree(
            _positions(sample_sites(num_regions).toArrow()), self._leaf_size
        )
        self._region_samples: DataFrame | None = None
        if num_tiles >= 2 * num_regions:
            self._region_samples = store(
                self.locate(sample_sites(num_tiles), rows).drop("margin")
            ).frame

    def locate(self, points: DataFrame, rows: int) -> DataFrame:
        """Add `tile` and `margin` (distance to the tile boundary) to at most `rows` `(x, y)` rows."""
        return self._descend(
            points.selectExpr("*", "double('inf') AS margin"), rows, _assign_home_leaf
        )

    def within_reach(self, points: DataFrame, rows: int) -> DataFrame:
        """Replicate each of about `rows` `(x, y, reach)` rows to every `tile` within radius `reach`."""
        return self._descend(points, rows, _replicate_to_nearby_leaves)

    def _descend(
        self, points: DataFrame, rows: int, assign_fn: Callable[[KdTree, _Rows], _Rows]
    ) -> DataFrame:
        """Apply `assign_fn` to the top-level tree, then to each region's subtree, if any."""
        initial = points.selectExpr("*", "0L AS tile")
        leaf_size = self._leaf_size
        schema = initial.schema.toNullable()
        assign_regions = partial(assign_fn, self._regions)
        with_regions = initial.mapInArrow(
            lambda batches: map(assign_regions, batches), schema
        )
        if self._region_samples is None:
            return with_regions

        columns = initial.columns

        def assign_tiles(region_points: pa.Table, sample: pa.Table) -> pa.Table:
            return assign_fn(
                KdTree(_positions(sample), leaf_size), region_points.select(columns)
            )

        hot_keys = HotKeys(with_regions, ["tile"], rows)
        grouped_points = hot_keys.split(with_regions).groupBy(*hot_keys.keys)
        grouped_samples = hot_keys.replicate(self._region_samples).groupBy(
            *hot_keys.keys
        )
        return grouped_points.cogroup(grouped_samples).applyInArrow(
            assign_tiles, schema
        )


def _assign_home_leaf(tree: KdTree, rows: _Rows) -> _Rows:
    positions = _positions(rows)
    leaves = tree.leaf_of(positions)
    margins = np.minimum(rows["margin"].to_numpy(), tree.margins(positions, leaves))
    return _refine_tile_ids(_replace_column(rows, "margin", margins), leaves)


def _replicate_to_nearby_leaves(tree: KdTree, rows: _Rows) -> _Rows:
    row_indices, leaves = tree.leaves_within(_positions(rows), rows["reach"].to_numpy())
    return _refine_tile_ids(rows.take(row_indices), leaves)


def _refine_tile_ids(rows: _Rows, leaves: np.ndarray) -> _Rows:
    """Pack the parent region into the high 32 bits of `tile` and the leaf into the low 32 bits."""
    return _replace_column(rows, "tile", rows["tile"].to_numpy() << 32 | leaves)


def _replace_column(rows: _Rows, name: str, values: np.ndarray) -> _Rows:
    return rows.set_column(rows.schema.get_field_index(name), name, pa.array(values))


def _positions(rows: _Rows) -> np.ndarray:
    return columns_as_matrix(rows.select(["x", "y"]))
