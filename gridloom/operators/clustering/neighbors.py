"""Exact 2D nearest-neighbour joins, without broadcasting either side.

The plane is partitioned into tiles with roughly equal row counts. Each position is searched in its
own tile first, which bounds its search radius. Only positions whose radius crosses the tile
boundary are then replicated to the other tiles within that radius.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.functions.numeric import finite_sql
from gridloom.operators.clustering.kdtree import SiteIndex
from gridloom.operators.clustering.tiling import Tiling
from gridloom.plans.batches import columns_as_matrix
from gridloom.plans.joins import HotKeys, lookup_join
from gridloom.plans.models import register_module_by_value
from gridloom.plans.ranking import top_n_per_group
from gridloom.plans.scratch import store

register_module_by_value(__name__)

_LEAF_SIZE = 24
_QUERY_CHUNK = 2048
_BYTES_PER_NEIGHBOR = 40
_SEARCH_SCHEMA = (
    "x double, y double, nearest array<struct<distance: double, site_id: long>>,"
    " home long, reach double, near_border boolean"
)


def nearest_neighbors(points: DataFrame, k: int = 5) -> DataFrame:
    """Return each valid point's `k` nearest neighbours, excluding itself, as `(point_id, nearest)`.

    `nearest` is a sorted array of `(distance, site_id)`, so ties are broken by lowest id. The
    search runs once per distinct position and keeps only the first `k + 1` points at each, since
    later ones can never be selected. This bounds the search cost of duplicate coordinates.
    """
    valid_points = points.filter(finite_sql("x", "y")).select("point_id", "x", "y")
    sites = store(top_n_per_group(valid_points, ["x", "y"], "point_id", k + 1))
    neighbors = nearest_sites(
        sites.frame.filter("place = 1").select("x", "y"),
        sites.frame.selectExpr("point_id AS site_id", "x", "y"),
        k + 1,
        position_rows=sites.rows,
        site_rows=sites.rows,
    )
    exclude_self = (
        f"slice(filter(nearest, other -> other.site_id <> point_id), 1, {k}) AS nearest"
    )
    row_bytes = _BYTES_PER_NEIGHBOR * (k + 1)
    matched = lookup_join(
        valid_points, neighbors, ["x", "y"], rows=sites.rows, payload_bytes=row_bytes
    )
    return matched.selectExpr("point_id", exclude_self)


def nearest_sites(
    positions: DataFrame,
    sites: DataFrame,
    k: int,
    *,
    position_rows: int,
    site_rows: int,
) -> DataFrame:
    """Return the `k` nearest `(site_id, x, y)` sites per distinct position as `(x, y, nearest)`.

    `position_rows` and `site_rows` are upper bounds on the row counts of the two inputs.
    """
    tiling = Tiling(sites, site_rows, k)
    tiled_sites = tiling.locate(sites.select("site_id", "x", "y"), site_rows).drop(
        "margin"
    )

    def search(queries: DataFrame, num_rows: int) -> DataFrame:
        hot_tiles = HotKeys(queries, ["tile"], num_rows)
        query_groups = hot_tiles.split(queries).groupBy(*hot_tiles.keys)
        site_groups = hot_tiles.replicate(tiled_sites).groupBy(*hot_tiles.keys)
        return query_groups.cogroup(site_groups).applyInArrow(
            lambda left, right: _search_tile(left, right, k), _SEARCH_SCHEMA
        )

    tiled_queries = tiling.locate(positions.select("x", "y"), position_rows)
    border_cols = {
        name: expr(f"if(near_border, {name}, NULL)") for name in ("home", "reach")
    }
    neighbors = search(tiled_queries, position_rows).withColumns(border_cols)
    first_pass = store(neighbors, leaving="count_if(near_border)")
    output_cols = ["x", "y", "nearest"]
    if not first_pass.metrics["leaving"]:
        return first_pass.frame.select(output_cols)

    border_queries = first_pass.frame.filter("near_border")
    nearby_tiles = tiling.within_reach(
        border_queries.drop("nearest"), first_pass.metrics["leaving"]
    )
    replicated = store(
        nearby_tiles.filter("tile <> home").selectExpr("x", "y", "tile", "0D AS margin")
    )
    merged = (
        border_queries.unionByName(search(replicated.frame, replicated.rows))
        .groupBy("x", "y")
        .agg(
            expr(
                f"slice(sort_array(flatten(collect_list(nearest))), 1, {k}) AS nearest"
            )
        )
    )
    return (
        first_pass.frame.filter("NOT near_border")
        .select(output_cols)
        .unionByName(merged)
    )


def _search_tile(queries: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    """Find each query's nearest sites in one tile, and flag queries that may need other tiles."""
    # Use larger leaves when there are few queries (e.g. from other tiles), since a deep tree would
    # not be worth its build cost.
    leaf_scale = max(int(np.sqrt(len(sites) / max(len(queries), 1))), 1)
    coords = columns_as_matrix(sites.select(["x", "y"]))
    index = SiteIndex(sites["site_id"].to_numpy(), coords, k, _LEAF_SIZE * leaf_scale)

    results = []
    for start in range(0, max(len(queries), 1), _QUERY_CHUNK):
        chunk = queries.slice(start, _QUERY_CHUNK)
        neighbors = index.nearest(columns_as_matrix(chunk.select(["x", "y"])))
        nearest = pa.StructArray.from_arrays(
            [neighbors.distance, neighbors.site], ["distance", "site_id"]
        )
        columns = {
            "x": chunk["x"],
            "y": chunk["y"],
            "nearest": _to_list_array(neighbors.row, nearest, len(chunk)),
            "home": chunk["tile"],
            "reach": neighbors.reach,
            "near_border": neighbors.reach >= chunk["margin"].to_numpy(),
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _to_list_array(
    sorted_rows: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_rows, np.arange(num_rows + 1)), values
    )
