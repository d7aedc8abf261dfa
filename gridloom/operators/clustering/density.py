"""Density-based clustering: connected components of dense grid cells form clusters of any shape."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from gridloom.functions.numeric import double_sql
from gridloom.operators.clustering.nearest import filter_valid_points
from gridloom.plans.models import local_frame, collect_model_rows
from gridloom.plans.scratch import store


def density_clusters(
    points: DataFrame,
    cell_size: float = 1.0,
    min_points: int = 3,
    max_dense_cells: int = 2000,
) -> DataFrame:
    """Return `(point_id, cluster_id, size)`; the last two are null for points outside dense cells.

    A cell is dense if it holds at least `min_points` points and at least `1 / max_dense_cells` of
    all points. Adjacent dense cells form a cluster, identified by its smallest `point_id`. At most
    `max_dense_cells` cells are dense for any input size, so they are merged on the driver and
    broadcast.
    """
    point_cells = filter_valid_points(points).selectExpr(
        "point_id", *[f"{_cell_sql(axis, cell_size)} AS cell_{axis}" for axis in "xy"]
    )
    cell_counts = point_cells.groupBy("cell_x", "cell_y").agg(
        expr("count(*) AS n"), expr("min(point_id) AS first_id")
    )
    cells = store(cell_counts, points="coalesce(sum(n), 0)")
    dense_cells = cells.frame.filter(
        f"n >= {min_points} AND n * {max_dense_cells} >= {cells.metrics['points']}"
    )
    cell_clusters = local_frame(
        points.sparkSession,
        _merge_adjacent_cells(collect_model_rows(dense_cells, "dense cells")),
        "cell_x double, cell_y double, cluster_id long, size long",
    )
    cells.discard()
    clustered = point_cells.join(broadcast(cell_clusters), ["cell_x", "cell_y"], "left")
    return clustered.select("point_id", "cluster_id", "size")


def _cell_sql(axis: str, cell_size: float) -> str:
    """Build SQL for the cell coordinate as a double, since floor() would clamp it to 64 bits."""
    scaled = f"{axis} / {double_sql(cell_size)}"
    return f"if(abs({scaled}) < {2**53}, double(floor({scaled})), {scaled})"


def _merge_adjacent_cells(cells: list[Row]) -> list[tuple]:
    """Label each cell with the minimum point id and point count of its connected component."""
    unvisited = {(int(cell.cell_x), int(cell.cell_y)): cell for cell in cells}
    labelled_cells = []
    while unvisited:
        component = [unvisited.popitem()]
        for (x, y), _ in component:
            neighbours = product((x - 1, x, x + 1), (y - 1, y, y + 1))
            component += [
                (coords, unvisited.pop(coords))
                for coords in neighbours
                if coords in unvisited
            ]
        members = [cell for _, cell in component]
        cluster_id, size = min(cell.first_id for cell in members), sum(
            cell.n for cell in members
        )
        labelled_cells += [
            (cell.cell_x, cell.cell_y, cluster_id, size) for cell in members
        ]
    return labelled_cells
