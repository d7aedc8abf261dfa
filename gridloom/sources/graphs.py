"""Read and write adjacency lists (one `id,n1,n2,...` line per vertex) and partition size files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridloom.functions.parsing import parse_integer_list
from gridloom.plans.joins import HotKeys
from gridloom.plans.limits import min_hot_key_rows
from gridloom.plans.ranking import with_position
from gridloom.plans.scratch import store
from gridloom.sources.text import (
    LENIENT,
    LINE_ORDER,
    InvalidLinePolicy,
    delimited_line_sql,
    read_lines,
    write_lines,
)

ADJACENCY_LINE = "concat_ws(',', string(id), CAST(neighbors AS array<string>))"


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse `line` into `id` and `neighbors`, setting `valid` if all fields are 64-bit integers."""
    return lines.withColumn("ids", parse_integer_list("line")).selectExpr(
        "* EXCEPT (ids)",
        "get(ids, 0) AS id",
        "slice(ids, 2, size(ids)) AS neighbors",
        "coalesce(forall(ids, field -> field IS NOT NULL), false) AS valid",
    )


def read_adjacency_lines(
    spark: SparkSession, path: str, screening: InvalidLinePolicy = LENIENT
) -> DataFrame:
    """Read valid lines as `id`, `neighbors`, `width` (neighbour count) and `LINE_ORDER` columns.

    Lines are not grouped by vertex, so a hub spanning many lines is never collected into one row.
    """
    parsed = parse_adjacency(read_lines(spark, path))
    columns = ["id", "neighbors", "size(neighbors) AS width", *LINE_ORDER]
    return screening.valid_rows(parsed, columns, "graph")


def read_adjacency(
    spark: SparkSession, path: str, screening: InvalidLinePolicy = LENIENT
) -> DataFrame:
    """Read one `(id, neighbors, line_order)` row per declared vertex.

    `neighbors` concatenates the vertex's lines in file order, keeping duplicates. `line_order` is
    the 0-based position of its first line among the valid lines. The list must fit in a single
    row; the partitioning jobs use `read_adjacency_lines`, which has no such limit.
    """
    lines = with_position(
        read_adjacency_lines(spark, path, screening), LINE_ORDER, "line_order"
    )
    sorted_lines_sql = "sort_array(collect_list(struct(line_order, neighbors)))"
    return lines.groupBy("id").agg(
        expr(f"flatten({sorted_lines_sql}.neighbors) AS neighbors"),
        expr("min(line_order) AS line_order"),
    )


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into `(src, dst)` rows; an empty list yields a null `dst`."""
    return adjacency.selectExpr("id AS src", "explode_outer(neighbors) AS dst")


def distribute_edges(lines: DataFrame) -> DataFrame:
    """Convert `read_adjacency_lines` output to edges that are balanced for repeated scans.

    A hub's very long line must be read by a single task, so its edges are deduplicated and
    materialized once, which redistributes them across many tasks.
    """
    is_hub = f"width > {min_hot_key_rows(lines.sparkSession)}"
    if not lines.filter(is_hub).count():
        return adjacency_to_edges(lines)
    hub_edges = store(adjacency_to_edges(lines.filter(is_hub)).distinct())
    return adjacency_to_edges(lines.filter(f"NOT {is_hub}")).union(hub_edges.frame)


def edges_to_adjacency(edges: DataFrame, split_hubs: bool = False) -> DataFrame:
    """Group edges by `src` into `(id, neighbors)`, with neighbours ascending and duplicates kept.

    A hub's edges are pre-aggregated across many tasks, and the partial lists are then merged into
    one row. If a hub is too large for one row, set `split_hubs` to skip the merge; the resulting
    rows describe the same graph when written out.
    """
    edge_pairs = edges.select("src", "dst")
    hubs = HotKeys(edge_pairs, ["src"])
    # Map-side aggregation does not shrink lists, so shuffle the raw edges.
    shards = hubs.split(edge_pairs).repartition(*hubs.keys).groupBy(*hubs.keys)
    neighbors = shards.agg(expr("collect_list(dst) AS part"))
    if hubs and not split_hubs:
        neighbors = neighbors.groupBy("src").agg(
            expr("flatten(collect_list(part)) AS part")
        )
    return neighbors.selectExpr("src AS id", "sort_array(part) AS neighbors")


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write `(id, neighbors)` rows as `id,n1,n2,...` lines."""
    write_lines(adjacency, ADJACENCY_LINE, path)


def write_partition_sizes(
    sizes: DataFrame, path: str, order_by: Sequence[str] = ("label",)
) -> None:
    """Write tab-separated `label` and `size` lines."""
    write_lines(sizes, delimited_line_sql(["label", "size"], "\t"), path, order_by)


def read_partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_partition_sizes`."""
    return spark.read.csv(
        path, schema="label long, size long", sep="\t", mode="FAILFAST"
    )
