"""Graph partitioning and graph metric queries over the edge table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.partitioning import export_partitions
from gridloom.operators.graph import (
    communities,
    components,
    cores,
    markov,
    partitions,
    spectral,
    structure,
    traversal,
    walks,
)
from gridloom.operators.graph.labels import (
    labeled_vertices,
    compute_partition_sizes,
    with_unreached,
)
from gridloom.operators.graph.seeds import select_hub_seeds, rejected_seeds
from gridloom.plans.concurrency import run_concurrently
from gridloom.plans.scratch import scratch_folder
from gridloom.queries.inputs import load_edges_and_seeds, load_root_ids
from gridloom.sources.tables import load_table, save_table

logger = logging.getLogger(__name__)


def vertex_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each vertex's nearest seed and distance; also save the rejected seeds."""
    edges, labels = _load_edges_and_labels(spark, data_dir)
    work_dir = scratch_folder(spark, "labels")

    def report_rejected_seeds() -> None:
        rejected = rejected_seeds(
            load_root_ids(spark, data_dir), labeled_vertices(labels, 0)
        )
        if count := save_table(rejected, f"{work_dir}/rejected_seeds").count():
            logger.warning(
                "%d listed ids cannot be seeds; see %s/rejected_seeds", count, work_dir
            )

    state = with_unreached(labels, edges.selectExpr("src AS id"))
    return run_concurrently(
        spark, lambda: save_table(state, f"{work_dir}/state"), report_rejected_seeds
    )[0]


def contested_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices whose label was chosen by a tie-break between equidistant seeds."""
    return partitions.find_contested_vertices(*_load_edges_and_labels(spark, data_dir))


def partition_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's growth per hop with no depth limit, to help tune `max_depth`."""
    labels = traversal.assign_nearest_seeds(
        *load_edges_and_seeds(spark, data_dir), max_depth=None
    )
    return partitions.compute_partition_growth(labels)


def partition_edge_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partition's internal edges, cut edges and boundary vertices."""
    return partitions.compute_edge_cut(
        partitions.label_edges(*_load_edges_and_labels(spark, data_dir))
    )


def partition_quotient_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by source and destination partition."""
    return partitions.build_quotient_graph(
        partitions.label_edges(*_load_edges_and_labels(spark, data_dir))
    )


def partition_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one subgraph per partition and return the vertices of each subgraph."""
    output_path = f"{scratch_folder(spark, 'export')}/subgraphs"
    return export_partitions(*_load_edges_and_labels(spark, data_dir), output_path)


def partition_from_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partition sizes and depths, seeding from the top 100 vertices by out-degree."""
    edges = _edges(spark, data_dir)
    labels = traversal.assign_nearest_seeds(edges, select_hub_seeds(edges))
    state = with_unreached(labels, edges.selectExpr("src AS id"))
    return compute_partition_sizes(state, max_depth="max(depth)")


def seed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path to each labeled vertex from its seed, to explain the label."""
    return traversal.find_seed_paths(*load_edges_and_seeds(spark, data_dir))


def seed_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each seed to every vertex reachable within eight hops."""
    return traversal.compute_seed_distances(*load_edges_and_seeds(spark, data_dir))


def seed_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank (random walk with restart) from each seed."""
    return walks.personalized_pagerank(*load_edges_and_seeds(spark, data_dir))


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's PageRank using ten iterations."""
    return walks.pagerank(_edges(spark, data_dir))


def graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vertex degrees, mutual and duplicate edge counts, and self-loop/declared flags."""
    return structure.compute_degrees(_edges(spark, data_dir))


def graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and clustering coefficient."""
    return structure.count_triangles(_edges(spark, data_dir))


def graph_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's core number in the k-core decomposition."""
    return cores.core_numbers(_edges(spark, data_dir))


def graph_two_hop_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count two-hop walks per vertex pair and flag pairs that also have a direct edge."""
    return structure.count_two_hop_walks(_edges(spark, data_dir))


def reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within four hops."""
    return structure.reach_estimate(_edges(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components, ignoring edge direction."""
    return components.connected_components(_edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components."""
    return components.strong_components(_edges(spark, data_dir))


def majority_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with six iterations of majority-vote label propagation."""
    return communities.majority_communities(_edges(spark, data_dir))


def balanced_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the graph into eight balanced partitions with a small edge cut."""
    return communities.balanced_partition(_edges(spark, data_dir))


def spectral_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight partitions from the leading eigenvectors of the normalized adjacency matrix."""
    return spectral.spectral_partition(_edges(spark, data_dir))


def markov_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vertices with the Markov Cluster algorithm (MCL)."""
    return markov.markov_clusters(_edges(spark, data_dir))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "edges")


def _load_edges_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the edges and the labels propagated up to eight hops from the listed roots."""
    edges, seeds = load_edges_and_seeds(spark, data_dir)
    return edges, traversal.assign_nearest_seeds(edges, seeds)
