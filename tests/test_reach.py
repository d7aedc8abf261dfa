"""Tests that reach estimates match Spark's HLL sketches of the exact sets and use compact encodings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import hll_sketch_agg

from gridloom.operators.graph import reach
from gridloom.operators.graph.sketches import HllSketchArray
from gridloom.operators.graph.structure import reach_estimate
from gridloom.sources.tables import SCHEMAS
from tests import brute_force

# Star graphs of every size around the thresholds where a sketch switches from sparse to dense mode.
STAR_EDGES = [
    (2**40 + 100 * n, 2**40 + 100 * n + leaf) for n in range(1, 30) for leaf in range(n)
]
HUB_EDGES = [
    *((-1, n) for n in range(500)),
    *((n, -2) for n in range(0, 500, 3)),
    (-3, -1),
]
CHAIN_EDGES = [(n + 1, n) for n in range(499, 515)]
RANDOM_EDGES = list(
    map(tuple, np.random.default_rng(5).integers(0, 500, (1100, 2)).tolist())
)
EDGES = [
    *STAR_EDGES,
    *HUB_EDGES,
    *CHAIN_EDGES,
    *RANDOM_EDGES,
    *RANDOM_EDGES[:50],
    (7, None),
    (-9, None),
]


def reference_hll_reach(table, edges, hops, precision, id_type="long"):
    neighbors = brute_force.out_neighbors(edges)
    pairs = [
        (v, u) for v in neighbors for u in brute_force.bfs_distances(v, neighbors, hops)
    ]
    reachable_df = table(pairs, f"id {id_type}, other {id_type}")
    sketches_df = reachable_df.groupBy("id").agg(
        hll_sketch_agg("other", precision).alias("sketch")
    )
    return sketches_df.selectExpr(
        "id", "hll_sketch_estimate(hll_union(sketch, sketch)) AS reach"
    )


def assert_rows_equal(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("hops, precision", [(4, 8), (1, 8), (2, 4), (3, 7), (10, 12)])
def test_reach_estimate_matches_hll_sketch_of_exact_set(
    table, monkeypatch, hops, precision
):
    monkeypatch.setattr(reach, "_LINKS_PER_STRIP", 500)
    actual_df = reach_estimate(table(EDGES, SCHEMAS["edges"]), hops, precision)
    assert_rows_equal(actual_df, reference_hll_reach(table, EDGES, hops, precision))


@pytest.mark.parametrize(
    "edges, id_type",
    [
        ([], "long"),
        ([(3, None)], "long"),
        (RANDOM_EDGES, "int"),
        ([(str(src), str(dst)) for src, dst in RANDOM_EDGES], "string"),
    ],
    ids=["empty", "lone vertex", "int ids", "string ids"],
)
def test_reach_estimate_handles_edgeless_graphs_and_other_id_types(
    table, edges, id_type
):
    actual_df = reach_estimate(table(edges, f"src {id_type}, dst {id_type}"))
    assert_rows_equal(actual_df, reference_hll_reach(table, edges, 4, 8, id_type))


def test_hub_vertex_uses_one_slot_per_direction():
    edges = [*((0, n) for n in range(1, 200)), *((n, 0) for n in range(1, 200))]
    rows = [
        {"src": src, "dst": dst, "src_strip": 0, "dst_strip": 0} for src, dst in edges
    ]
    for block in reach._encode_tile_edges(pa.Table.from_pylist(rows * 2))["data"]:
        ids, next_slot = reach._unpack_block(block)
        assert len(ids) == 200 and 1 + next_slot.sum() == 2


def test_packing_preserves_register_values_wider_than_four_bits():
    sketches = HllSketchArray(1, 6)
    values = np.arange(1, 64, dtype=np.uint32)
    sketches.add(np.zeros(63, int), values << 26 | values)
    _, serialized_sketches = HllSketchArray.from_arrays(
        sketches.to_arrays(), 6
    ).to_columns()
    assert list(serialized_sketches[0].as_py()[-64:]) == list(range(64))
