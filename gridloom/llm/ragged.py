"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with SplitMix64, a bijection where each bit depends on all input bits."""
    mixed = values + GOLDEN
    mixed ^= mixed >> 30
    mixed *= MIXERS[0]
    mixed ^= mixed >> 27
    mixed *= MIXERS[1]
    mixed ^= mixed >> 31
    return mixed


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def spans(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)`."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_heads(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and each element where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(sizes), pa.int32()), values)


def as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Convert the sequences to an Arrow binary array of their raw bytes."""
    offsets = pa.array(offsets_of(sizes) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_of(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or the byte length of each string. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunks(column: pa.Array, max_size: int, rows: int = 2**16) -> Iterator[slice]:
    """Yield column slices of at most `rows` values, with a total size of at most `max_size`.

    An oversized value gets its own chunk. Memory use per chunk is therefore proportional to
    `max_size` or to the largest value, regardless of Spark's batch size.
    """
    offsets = offsets_of(sizes_of(column))
    start = 0
    while start < len(column):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + rows)
        yield slice(start, stop)
        start = stop
