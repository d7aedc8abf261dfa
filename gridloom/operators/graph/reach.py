"""Approximate per-vertex reachability using HyperLogLog sketches shuffled in compressed blocks.

Vertices are hash-partitioned into bounded-size strips, one per Spark partition. The edges between
two strips (a tile) are encoded once as a list of slots. Each hop then shuffles one block of
sketches per pair of strips, without vertex ids, instead of one row per edge.

An edge uses the slot of the endpoint with the higher degree within the tile. A hop therefore sends
at most one sketch per edge, and a hub sends or receives one per strip.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.operators.graph.sketches import HllSketchArray, coupon_sql
from gridloom.plans.models import register_module_by_value
from gridloom.plans.scratch import cached, store, store_result

register_module_by_value(__name__)

# Approximate limits on outgoing edges and HLL registers per strip. Below the minimum edge count,
# a strip is not worth the task overhead.
_LINKS_PER_STRIP = 2_000_000
_REGISTERS_PER_STRIP = 80_000_000
_LEAST_LINKS = 20_000
_HOPS_PER_PLAN = 8
# Sentinel in the `other` column that marks the sketches of a strip's own vertices.
_OWN = -1

_LAYOUT = "strip int, other int, data binary, side string"
_BLOCKS = "strip int, other int, data binary"


def estimate_reach(edges: DataFrame, hops: int, precision: int) -> DataFrame:
    """Return `(id, reach)` with the estimated number of vertices within `hops` of each vertex."""
    # Turn rows with one null endpoint into self-loops, which keep the vertex without adding reach.
    pairs = edges.selectExpr(
        "coalesce(src, dst) AS src", "coalesce(dst, src) AS dst"
    ).dropna()
    num_strips = _choose_num_strips(pairs, precision)
    id_type = dict(pairs.dtypes)["src"]

    def repartition_by_strip(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_strips, "strip")

    def apply_per_strip(df: DataFrame, step_fn: Callable, schema: str) -> DataFrame:
        cogrouped = layout.groupBy("strip").cogroup(
            repartition_by_strip(df).groupBy("strip")
        )
        return cogrouped.applyInArrow(
            lambda tiles, inputs: step_fn(_Strip(tiles, precision), inputs), schema
        )

    def compute_estimates() -> DataFrame:
        vertices = layout.groupBy("strip").applyInArrow(
            lambda tiles: _Strip(tiles, precision).vertices(),
            f"strip int, id {id_type}",
        )
        coupon = expr(f"{coupon_sql('id', precision)} AS coupon")
        vertex_coupons = (
            repartition_by_strip(vertices).groupBy("strip", "id").agg(coupon)
        )
        blocks = apply_per_strip(vertex_coupons, _Strip.start, _BLOCKS)
        for hop in range(1, hops):
            if hop % _HOPS_PER_PLAN == 0:
                blocks = store(blocks).frame
            blocks = apply_per_strip(blocks, _Strip.advance, _BLOCKS)
        sketches = apply_per_strip(
            blocks, _Strip.finish, f"id {id_type}, listed int, sketch binary"
        )
        return sketches.selectExpr(
            "id", "greatest(listed, hll_sketch_estimate(sketch)) AS reach"
        )

    strip_exprs = [
        f"int(pmod(xxhash64({side}), {num_strips})) AS {side}_strip"
        for side in pairs.columns
    ]
    encoded_tiles = (
        pairs.selectExpr("*", *strip_exprs)
        .repartition(min(num_strips, 4) * num_strips, "src_strip", "dst_strip")
        .groupBy("src_strip", "dst_strip")
        .applyInArrow(_encode_tile_edges, _LAYOUT)
    )
    with cached(
        repartition_by_strip(encoded_tiles).sortWithinPartitions("strip")
    ) as layout:
        # The planner only uses a cached table's partitioning once the cache is materialized.
        layout.count()
        return store_result(edges.sparkSession, compute_estimates).frame


def _choose_num_strips(edges: DataFrame, precision: int) -> int:
    """Choose the fewest strips within task limits to minimize shuffle, rounded up to use all cores."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
    num_edges, num_vertices = endpoints.selectExpr(
        "count(*) / 2", "approx_count_distinct(id)"
    ).first()
    min_strips = max(
        num_edges / _LINKS_PER_STRIP, num_vertices * 2**precision / _REGISTERS_PER_STRIP
    )
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    target_strips = min(
        math.ceil(min_strips / num_cores) * num_cores,
        math.ceil(num_edges / _LEAST_LINKS),
    )
    return max(2, math.ceil(min_strips), target_strips)


class _Strip:
    """One partition's vertices and their slots for sending (`dst`) and receiving (`src`) sketches."""

    def __init__(self, layout: pa.Table, precision: int):
        self._number = layout["strip"][0].as_py()
        self._precision = precision
        self._layout = layout
        endpoints = np.concatenate([_unpack_block(data)[0] for data in layout["data"]])
        self._ids = pd.Index(np.sort(pd.unique(endpoints)), endpoints.dtype)

    def vertices(self) -> pa.Table:
        """Return one `(strip, id)` row per vertex."""
        strip_ids = np.full(len(self._ids), self._number, np.int32)
        return pa.table({"strip": strip_ids, "id": self._ids.to_numpy()})

    def start(self, vertex_coupons: pa.Table) -> pa.Table:
        """Initialize sketches from each vertex's `coupon` and return the first hop's blocks."""
        sketches = HllSketchArray(len(self._ids), self._precision)
        coupons = np.frombuffer(b"".join(vertex_coupons["coupon"].to_numpy()), "<u4")
        sketches.add(self._ids.get_indexer(vertex_coupons["id"].to_numpy()), coupons)
        return pa.concat_tables([self._kept(sketches), *self._sent(sketches)])

    def advance(self, blocks: pa.Table) -> pa.Table:
        """Merge incoming blocks and return the next hop's blocks. Only deltas are sent along edges."""
        sketches = self._received(blocks)
        state_block = self._kept(sketches)
        sketches.subtract(self._sketches(_index_by_other_strip(blocks)[_OWN]))
        return pa.concat_tables([state_block, *self._sent(sketches)])

    def finish(self, blocks: pa.Table) -> pa.Table:
        """Return each vertex with its sketch's entry count if small, or the sketch itself otherwise."""
        entry_counts, serialized = self._received(blocks).to_columns()
        return pa.table(
            {"id": self._ids.to_numpy(), "listed": entry_counts, "sketch": serialized}
        )

    def _kept(self, sketches: HllSketchArray) -> pa.Table:
        return _pack_block(self._number, _OWN, *sketches.to_arrays())

    def _sent(self, sketches: HllSketchArray) -> Iterator[pa.Table]:
        for other, tile in self._tiles("dst").items():
            vertex_idx, slots = self._slots(tile)
            outgoing = HllSketchArray(slots[-1] + 1, self._precision)
            outgoing.merge(slots, sketches, vertex_idx)
            yield _pack_block(other, self._number, *outgoing.to_arrays())

    def _received(self, blocks: pa.Table) -> HllSketchArray:
        incoming = _index_by_other_strip(blocks)
        tiles = self._tiles("src")
        sketches = self._sketches(incoming.pop(_OWN))
        for other, data in incoming.items():
            vertex_idx, slots = self._slots(tiles[other])
            sketches.merge(vertex_idx, self._sketches(data), slots)
        return sketches

    def _sketches(self, data: pa.Scalar) -> HllSketchArray:
        return HllSketchArray.from_arrays(_unpack_block(data), self._precision)

    def _slots(self, tile: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        ids, slot_deltas = _unpack_block(tile)
        return self._ids.get_indexer(ids), np.cumsum(slot_deltas)

    def _tiles(self, side: str) -> dict[int, pa.Scalar]:
        return _index_by_other_strip(
            self._layout.filter(self._layout["side"].to_numpy() == side)
        )


def _encode_tile_edges(tile: pa.Table) -> pa.Table:
    """Deduplicate a tile's edges and encode them as each strip's vertex ids in slot order."""
    (src_idx, src_ids), (dst_idx, dst_ids) = (
        pd.factorize(tile[endpoint].to_numpy(), sort=True)
        for endpoint in ("src", "dst")
    )
    src_idx, dst_idx = np.divmod(
        np.sort(pd.unique(src_idx * len(dst_ids) + dst_idx)), len(dst_ids)
    )
    use_src_slot = np.bincount(src_idx)[src_idx] > np.bincount(dst_idx)[dst_idx]
    slots, _ = pd.factorize(np.where(use_src_slot, src_idx, len(src_ids) + dst_idx))

    def encode_side(
        side: str, other_side: str, ids: np.ndarray, indices: np.ndarray
    ) -> pa.Table:
        sorted_slots, vertex_idx = np.divmod(
            np.sort(pd.unique(slots * len(ids) + indices)), len(ids)
        )
        strip, other = (
            tile[f"{endpoint}_strip"][0].as_py() for endpoint in (side, other_side)
        )
        row = _pack_block(
            strip, other, ids[vertex_idx], np.diff(sorted_slots, prepend=0) > 0
        )
        return row.append_column("side", [[side]])

    return pa.concat_tables(
        [
            encode_side("src", "dst", src_ids, src_idx),
            encode_side("dst", "src", dst_ids, dst_idx),
        ]
    )


def _pack_block(strip: int, other: int, *arrays: np.ndarray) -> pa.Table:
    """Serialize the arrays, each compressed separately, into the `data` of one row for `strip`."""
    list_arrays = [pa.ListArray.from_arrays([0, len(array)], array) for array in arrays]
    batch = pa.record_batch(list_arrays, [""] * len(list_arrays))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    key_columns = {"strip": np.int32([strip]), "other": np.int32([other])}
    return pa.table({**key_columns, "data": [sink.getvalue().to_pybytes()]})


def _index_by_other_strip(rows: pa.Table) -> dict[int, pa.Scalar]:
    return dict(zip(rows["other"].to_pylist(), rows["data"]))


def _unpack_block(data: pa.Scalar) -> list[np.ndarray]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(data.as_buffer(), options=options).read_next_batch()
    return [column.values.to_numpy(zero_copy_only=False) for column in batch.columns]
