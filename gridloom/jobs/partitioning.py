"""Graph partitioning jobs for adjacency list files, seeded with the vertices on the first lines.

Invalid lines are written to `<output>-quarantine` unless `screening` specifies otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom import folders
from gridloom.operators.graph import partitions
from gridloom.operators.graph.edges import Graph
from gridloom.operators.graph.labels import (
    bfs_round,
    init_labels,
    compute_partition_sizes,
    with_unreached,
)
from gridloom.operators.graph.seeds import first_k_seeds
from gridloom.operators.graph.traversal import MAX_DEPTH, assign_nearest_seeds
from gridloom.plans.concurrency import run_concurrently
from gridloom.plans.scratch import observe, scratch_scope, store
from gridloom.sources.graphs import (
    read_adjacency_lines,
    read_partition_sizes,
    distribute_edges,
    write_partition_sizes,
)
from gridloom.sources.snapshots import SnapshotStore, checksum
from gridloom.sources.tables import save_table
from gridloom.sources.text import (
    LENIENT,
    LINE_ORDER,
    InvalidLinePolicy,
    read_tuples,
    write_tuples,
)

SEED_LINES = 10
PROPAGATION_ROUNDS = 6


def run_bfs(
    spark: SparkSession,
    graph: str,
    scratch: str,
    output: str,
    screening: InvalidLinePolicy = LENIENT,
    seed_lines: int = SEED_LINES,
    max_depth: int = MAX_DEPTH,
    resume: bool = False,
) -> DataFrame:
    """Partition a graph by breadth-first search and write the sizes as tab-separated lines.

    Returns `(label, size)`. See `run_bfs_rounds` for `scratch` and `resume`.
    """
    folders.require_path_absent(spark, output)
    screening = screening.beside(output)
    state = run_bfs_rounds(
        spark, graph, scratch, screening, seed_lines, max_depth, resume
    )
    write_partition_sizes(compute_partition_sizes(state), output)
    return read_partition_sizes(spark, output)


def run_bfs_rounds(
    spark: SparkSession,
    graph: str,
    scratch: str,
    screening: InvalidLinePolicy = LENIENT,
    seed_lines: int = SEED_LINES,
    max_depth: int = MAX_DEPTH,
    resume: bool = False,
) -> DataFrame:
    """Label the vertices within `max_depth` hops of a seed and return `(id, label, depth)`.

    The state is checkpointed to `<scratch>/round-00000` onwards, at the start and after each round,
    until the frontier is empty. With `resume`, the job continues from the last completed round of
    an earlier run, and fails if that run used a different graph or different seeds.
    """
    snapshots = SnapshotStore(spark, scratch, "round", "id long, label long, depth int")
    latest_round = snapshots.latest()
    if latest_round is not None and not resume:
        raise FileExistsError(
            f"{scratch} holds an earlier run; resume it or use another folder"
        )

    with scratch_scope(spark):
        lines = read_adjacency_lines(spark, graph, screening.beside(scratch))
        seeds = first_k_seeds(lines, seed_lines, LINE_ORDER)
        edges, *checksums = run_concurrently(
            spark,
            lambda: distribute_edges(lines),
            lambda: checksum(lines.select("id", "neighbors")),
            lambda: checksum(seeds),
        )
        snapshots.claim(*checksums)
        start_depth = min(latest_round or 0, max_depth)
        state = (
            snapshots.save(init_labels(lines, seeds), 0)
            if latest_round is None
            else snapshots.load(start_depth)
        )

        frontier_size = seed_lines if latest_round is None else None
        with Graph(edges) as bfs_graph:
            for depth in range(start_depth + 1, max_depth + 1):
                next_state = bfs_round(state, bfs_graph, depth, frontier_size)
                observed_state, metrics = observe(
                    next_state, frontier=f"count_if(depth = {depth})"
                )
                state = snapshots.save(observed_state, depth)
                frontier_size = metrics.get["frontier"]
                if not frontier_size:
                    break
    return state


def run_propagation(
    spark: SparkSession,
    graph: str,
    output: str,
    screening: InvalidLinePolicy = LENIENT,
    seed_lines: int = SEED_LINES,
    rounds: int = PROPAGATION_ROUNDS,
) -> DataFrame:
    """Propagate labels for a given number of rounds and write the sizes as (label,size) lines.

    Returns `(label, size)`.
    """
    folders.require_path_absent(spark, output)
    with scratch_scope(spark):
        lines = read_adjacency_lines(spark, graph, screening.beside(output))
        seeds = first_k_seeds(lines, seed_lines, LINE_ORDER)
        labels = assign_nearest_seeds(distribute_edges(lines), seeds, rounds)
        write_tuples(compute_partition_sizes(with_unreached(labels, lines)), output)
    return read_tuples(spark, output, "label long, size long")


def export_partitions(edges: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Write one subgraph per label, under `<output>/links` and `<output>/vertices`.

    Returns the vertices as `(label, id, owner, out_links)`. Large partitions span multiple files.
    """
    spark = edges.sparkSession
    folders.require_path_absent(spark, output)
    labeled_edges = store(partitions.label_edges(edges, labels))

    def write_partitioned(df: DataFrame, name: str) -> DataFrame:
        return save_table(df.hint("rebalance", "label"), f"{output}/{name}", "label")

    _, vertices = run_concurrently(
        spark,
        lambda: write_partitioned(
            partitions.get_subgraph_edges(labeled_edges.frame), "links"
        ),
        lambda: write_partitioned(
            partitions.get_subgraph_vertices(labeled_edges.frame), "vertices"
        ),
    )
    labeled_edges.discard()
    return vertices
