"""Per-task HyperLogLog sketches, stored as arrays for fast merging and good compression.

Spark hashes the values and computes the estimates. Its sketches are read and written in the
Apache DataSketches format. A sparse sketch stores a list of hashes, called coupons; a dense sketch
has one register per bucket. Merging here gives the same coupons or registers as `hll_union_agg`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from gridloom.plans.models import register_module_by_value

register_module_by_value(__name__)

# A coupon's low bits hold the register index; the bits from this offset up hold the register value.
_VALUE_BIT = 26
_REGISTERS_PER_CHUNK = 2**20
_MAX_BUFFERED_COUPONS = 2_000_000


def coupon_sql(value: str, precision: int) -> str:
    """Return aggregate SQL that extracts the four-byte coupon of a group with a single `value`."""
    return f"substring(hll_sketch_agg({value}, {precision}), 9, 4)"


class HllSketchArray:
    """An array of `size` initially empty sketches, each with 2 ** `precision` registers."""

    def __init__(self, size: int, precision: int):
        self._precision = precision
        self._most_coupons = 7 if precision < 8 else 3 * 2**precision // 32
        self._registers = np.zeros((size, 2**precision), np.uint8)
        self._full = np.zeros(size, bool)
        # Arrays of `sketch_index << 32 | coupon`. Only the first is sorted and deduplicated.
        self._listed = [np.empty(0, np.int64)]
        self._loose = 0

    def add(self, indices: np.ndarray, coupons: np.ndarray) -> None:
        """Add each coupon to the sketch at the corresponding index."""
        self._listed.append(indices.astype(np.int64) << 32 | coupons)
        self._loose += len(indices)
        if self._loose > _MAX_BUFFERED_COUPONS:
            self._settle()

    def merge(
        self, targets: np.ndarray, other: HllSketchArray, sources: np.ndarray
    ) -> None:
        """Merge the `other` sketches at `sources` into those at `targets`. Indices may repeat."""
        other._settle()
        packed = other._listed[0]
        start_keys = sources.astype(np.int64) << 32
        ends = np.searchsorted(packed, start_keys + 2**32)
        lengths = ends - np.searchsorted(packed, start_keys)
        offsets = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        self.add(np.repeat(targets, lengths), packed[offsets].astype(np.uint32))

        dense_indices = np.flatnonzero(other._full[sources])
        self._full[targets[dense_indices]] = True
        for chunk in self._in_parts(dense_indices[np.argsort(targets[dense_indices])]):
            indices, maxima = _max_by_sorted_key(
                targets[chunk], other._registers[sources[chunk]]
            )
            self._registers[indices] = np.maximum(self._registers[indices], maxima)

    def subtract(self, previous: HllSketchArray) -> None:
        """Keep only the coupons and registers that have changed since the `previous` state."""
        self._settle()
        previous._settle()
        packed = previous._listed[0]
        registers = self._registers.ravel()
        self._listed = [np.setdiff1d(self._listed[0], packed, assume_unique=True)]
        offsets, values = self._as_registers(packed[self._full[packed >> 32]])
        registers[offsets[registers[offsets] == values]] = 0
        for chunk in self._in_parts(np.flatnonzero(previous._full)):
            self._registers[chunk] *= (
                self._registers[chunk] > previous._registers[chunk]
            )

    def to_arrays(self) -> list[np.ndarray]:
        """Serialize to arrays with four bits per register, storing rare overflows separately."""
        lengths = self._lengths()
        registers = self._registers[self._full].ravel()
        nibbles = registers[::2] & 15 | registers[1::2] << 4
        overflow = np.flatnonzero(registers > 15)
        coupons = self._listed[0].astype("<u4").view(np.uint8).reshape(-1, 4)
        return [self._full, lengths, nibbles, overflow, registers[overflow], *coupons.T]

    @classmethod
    def from_arrays(
        cls, arrays: Sequence[np.ndarray], precision: int
    ) -> HllSketchArray:
        """Deserialize sketches from the output of `to_arrays`."""
        is_dense, lengths, nibbles, overflow, overflow_values, *coupon_bytes = arrays
        registers = np.column_stack([nibbles & 15, nibbles >> 4]).ravel()
        registers[overflow] = overflow_values
        coupons = np.column_stack(coupon_bytes).ravel().view("<u4")
        sketches = cls(len(is_dense), precision)
        sketches._full[:] = is_dense
        sketches._registers[is_dense] = registers.reshape(-1, 2**precision)
        sketches._listed = [
            np.repeat(np.arange(len(is_dense)) << 32, lengths) | coupons
        ]
        return sketches

    def to_columns(self) -> tuple[pa.Array, pa.ChunkedArray]:
        """Return sparse coupon counts and serialized dense sketches for `hll_sketch_estimate`."""
        lengths = self._lengths()
        serialized = [
            _serialize_sketches(
                self._registers[chunk], self._full[chunk], self._precision
            )
            for chunk in self._in_parts(np.arange(len(lengths)))
        ]
        return pa.array(lengths, mask=self._full), pa.chunked_array(
            serialized, pa.binary()
        )

    def _lengths(self) -> np.ndarray:
        self._settle()
        return np.bincount(self._listed[0] >> 32, minlength=len(self._full)).astype(
            np.int32
        )

    def _settle(self) -> None:
        """Deduplicate coupons and flush those of dense or over-capacity sketches to registers."""
        if len(self._listed) == 1:
            return
        packed = np.concatenate(self._listed)
        packed.sort()
        packed = packed[np.diff(packed, prepend=-1) != 0]
        self._full |= (
            np.bincount(packed >> 32, minlength=len(self._full)) > self._most_coupons
        )
        is_dense = self._full[packed >> 32]
        np.maximum.at(self._registers.ravel(), *self._as_registers(packed[is_dense]))
        self._listed, self._loose = [packed[~is_dense]], 0

    def _as_registers(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode packed coupons into offsets in the flattened register array and their values."""
        offsets = (packed >> 32 << self._precision) | (
            packed & (2**self._precision - 1)
        )
        return offsets, (packed.astype(np.uint32) >> _VALUE_BIT).astype(np.uint8)

    def _in_parts(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        chunk_size = max(1, _REGISTERS_PER_CHUNK >> self._precision)
        return (
            indices[start : start + chunk_size]
            for start in range(0, len(indices), chunk_size)
        )


def _max_by_sorted_key(
    keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key and its rows' maximum, reduced pairwise. `keys` must be sorted."""
    rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
    stride = 1
    while (right := np.flatnonzero(rank % (2 * stride) == stride)).size:
        rows[right - stride] = np.maximum(rows[right - stride], rows[right])
        stride *= 2
    return keys[rank == 0], rows[rank == 0]


def _serialize_sketches(
    registers: np.ndarray, is_dense: np.ndarray, precision: int
) -> pa.Array:
    """Serialize each row of registers as an HLL_8 sketch, or null where `is_dense` is false."""
    fields = [("head", "u1", 16), ("sums", "<f8", 2), ("zeros", "<i8")]
    records = np.zeros(len(registers), [*fields, ("registers", "u1", 2**precision)])
    # Header length, version, family, precision, no overflow table, "merged" flag, no offset, HLL_8.
    records["head"][:, :8] = 10, 1, 7, precision, 0, 16, 0, 10
    records["sums"][:, 0] = (0.5 ** np.arange(64))[registers].sum(axis=1)
    records["zeros"], records["registers"] = (registers == 0).sum(axis=1), registers
    rows = pa.array(
        records.view(f"S{records.itemsize}"),
        pa.binary(records.itemsize),
        mask=~is_dense,
    )
    return rows.cast(pa.binary())
