"""Near-duplicate vector detection by cosine similarity, using a pivot-permutation index.

Each vector is indexed by an ordered list of its nearest reference points (pivots). Similar vectors
have mostly the same pivots, so candidate pairs are those that appear in the same inverted list and
share enough pivots. Every candidate is then verified in double precision, so false negatives are
possible but false positives are not.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from gridloom.arguments import require_positive
from gridloom.llm.columns import with_computed_columns
from gridloom.llm.ragged import as_lists, as_struct
from gridloom.llm.stars import spanning_edges, star_components, with_component
from gridloom.llm.tiles import compare_tiles, split_into_tiles
from gridloom.plans.joins import lookup_join
from gridloom.plans.scratch import ScratchTable, store, store_result

# Minimum angle between pivots, as a multiple of the threshold angle. Closer pivots would separate
# near-duplicates, and a large cluster of near-duplicates would contribute many of them.
_PIVOT_SPACING = 3
_CELLS_PER_PRODUCT = 2**21

_VALID_EMBEDDING_CONDITION = (
    "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    " AND exists(embedding, x -> x != 0)"
)


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Each vector is indexed by its `prefix` nearest pivots, and two vectors are compared if they
    share at least `min_shared`. Pivots come from a hash sample whose size is `pivots_per_root`
    times the square root of the distinct vector count, capped at `max_pivot_bytes`. Inverted lists
    longer than `block_rows` are split across tasks, never truncated.
    """

    prefix: int = 12
    min_shared: int = 2
    pivots_per_root: int = 8
    max_pivot_bytes: int = 64 * 2**20
    block_rows: int = 1024


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding)` row.

    Two rows are linked if their cosine similarity is at least `threshold`. `n_links` counts a row's
    direct links, `component_id` is the smallest id in its connected component, and `kept` flags the
    row with that id. Exact duplicates are indexed once and are always linked.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different dimensions are never linked. A row with a null id has no links or
    component and is kept. Rows that share an id count as separate vectors in one component. Other
    columns are ignored, and empty input returns no rows.
    """
    require_positive(threshold=threshold, **vars(index))
    return store_result(
        vectors.sparkSession, partial(_flag_duplicates, vectors, threshold, index)
    ).frame


def _flag_duplicates(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & expr(_VALID_EMBEDDING_CONDITION)
    # Key each vector by a 128-bit digest. Invalid rows are salted by id to avoid join skew.
    df = vectors.select(
        col("vec_id").cast("long"), "embedding", is_valid.alias("usable")
    )
    hash_cols = [when(~col("usable"), F.hash("vec_id")), "embedding"]
    df = df.withColumns(
        {f"digest{seed}": xxhash64(lit(seed), *hash_cols) for seed in (0, 1)}
    )
    key_cols = ["digest0", "digest1"]
    distinct = store(
        df.filter("usable")
        .groupBy(*key_cols)
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )

    matches_df = distinct.frame.selectExpr(
        *key_cols, "first", "copies - 1 AS links", "first AS root"
    )
    for dim, count in distinct.frame.groupBy(size("embedding")).count().collect():
        if count > 1:
            same_dim_df = distinct.frame.filter(size("embedding") == dim)
            pivots = _choose_pivots(same_dim_df, count, dim, threshold, index)
            matches_df = matches_df.unionByName(
                _find_similar_vectors(
                    _assign_nearest_pivots(same_dim_df, pivots, index), threshold, index
                )
            )
    matches_df = store(matches_df).frame

    totals_df = matches_df.groupBy(*key_cols, "first").agg(
        F.sum("links").alias("n_links")
    )
    ids_df = df.select("vec_id", *key_cols)
    link_counts = store(
        lookup_join(ids_df, totals_df, key_cols, "left", rows=distinct.rows).drop(
            *key_cols
        )
    )
    edges_df = matches_df.select("first", "root").union(
        link_counts.frame.select("vec_id", "first")
    )
    return with_component(link_counts, "vec_id", star_components(edges_df)).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _normalize_rows(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, avoiding overflow on very large values."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    vectors: DataFrame, count: int, dim: int, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Greedily select pivots from a bounded sample, skipping any too close to an earlier pivot."""
    max_pivots = max(index.max_pivot_bytes // (8 * dim), 1)
    sample_size = min(index.pivots_per_root * math.isqrt(count), max_pivots)
    stride = max(count // (2 * sample_size + 64), 1)
    sample_df = (
        vectors.filter(pmod("digest0", lit(stride)) == 0)
        .orderBy("digest1")
        .limit(sample_size)
    )
    candidates = _normalize_rows(
        sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    )

    max_similarity = math.cos(
        min(_PIVOT_SPACING * math.acos(min(threshold, 1)), math.pi)
    )
    pivots = np.empty(candidates.shape, np.float32)
    num_pivots = 0
    for vector in candidates.astype(np.float32):
        if not (pivots[:num_pivots] @ vector > max_similarity).any():
            pivots[num_pivots] = vector
            num_pivots += 1
    return pivots[:num_pivots]


def _assign_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> ScratchTable:
    """Add a `pivots` column with the indices of each vector's nearest pivots, nearest first."""
    prefix_len = min(index.prefix, len(pivots))
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)

    def find_nearest_pivots(embeddings: pa.Array) -> pa.StructArray:
        distance = -(_normalize_rows(embeddings).astype(np.float32) @ pivots_bc.value.T)
        nearest = np.argpartition(distance, prefix_len - 1, axis=1)[:, :prefix_len]
        order = np.argsort(np.take_along_axis(distance, nearest, axis=1), axis=1)
        ranked = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
        return as_struct(
            pivots=as_lists(ranked.ravel(), np.full(len(ranked), prefix_len))
        )

    chunk_size = pivots.shape[1] * max(_CELLS_PER_PRODUCT // max(pivots.shape), 1)
    indexed_df = with_computed_columns(
        vectors, find_nearest_pivots, ["embedding"], "pivots array<int>", chunk_size
    )
    return store(indexed_df, prefix="max(size(pivots))")


def _find_similar_vectors(
    indexed: ScratchTable, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return the verified `links` count and local component `root` for each vector and tile."""
    prefix_len = indexed.metrics["prefix"]
    min_shared = min(index.min_shared, prefix_len)
    # A pair is compared under its lowest shared pivot, so the highest min_shared - 1 are skipped.
    blocking_keys = F.slice(sort_array("pivots"), 1, prefix_len - min_shared + 1)
    postings_df = indexed.frame.withColumns(
        {"group": explode(blocking_keys), "settled": lit(False)}
    )
    return compare_tiles(
        split_into_tiles(
            postings_df, prefix_len * indexed.rows, "digest0", index.block_rows
        ),
        partial(_compare_tile, threshold, min_shared),
        "digest0 long, digest1 long, first long, links long, root long",
    )


def _compare_tile(
    threshold: float,
    min_shared: int,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> dict[str, np.ndarray]:
    pivots = tile["pivots"].flatten().to_numpy().reshape(len(tile), -1)
    candidates = _candidate_pair_mask(
        pivots[left], pivots[right], tile["group"][0].as_py(), min_shared
    )
    if left[0] == right[0]:
        candidates = np.triu(candidates, 1)
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    candidates = candidates[left_mask][:, right_mask]

    normalized = _normalize_rows(tile["embedding"])
    rows, columns = np.nonzero(
        candidates & (normalized[left] @ normalized[right].T >= threshold)
    )
    src, dst = left[rows], right[columns]

    copies = tile["copies"].to_numpy()
    ids = tile["first"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = ids.copy()
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    member_idx, root_idx = spanning_edges(ids, src, dst)
    roots[member_idx] = ids[root_idx]
    linked_idx = np.flatnonzero(link_counts)
    key_cols = {
        name: tile[name].take(linked_idx) for name in ("digest0", "digest1", "first")
    }
    return key_cols | {"links": link_counts[linked_idx], "root": roots[linked_idx]}


def _candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, pivot: int, min_shared: int
) -> np.ndarray:
    """Return a mask of pairs that share at least `min_shared` pivots, with `pivot` the lowest."""
    unique_pivots, inverse = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    # Build the right side's inverted lists. Any pivot below `pivot` gets a weight above the maximum
    # shared count, so a single sum checks both conditions.
    penalty = left.shape[1] + 1
    inverted_lists = np.zeros(
        (len(unique_pivots), len(right)), np.min_scalar_type(penalty**2)
    )
    weights = np.where(right < pivot, penalty, 1)
    inverted_lists[inverse[len(left) :], np.arange(len(right))[:, None]] = weights
    overlap = sum(inverted_lists[column] for column in inverse[: len(left)].T)
    return (overlap >= min_shared) & (overlap < penalty)
