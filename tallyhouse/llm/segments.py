"""Utilities for flattened ragged arrays, where segment i is `values[bounds[i]:bounds[i + 1]]`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative bounds starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for each i."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def count_remaining(bounds: np.ndarray) -> np.ndarray:
    """Count the elements from each position to the end of its segment, inclusive."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    nonempty_idx = np.flatnonzero(np.diff(bounds))
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    totals[nonempty_idx] = np.add.reduceat(values, bounds[nonempty_idx], dtype=dtype)
    return totals


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one element per segment."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(array: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and bounds of an Arrow string or binary array."""
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    array = array.cast(pa.binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset).astype(
        np.int64
    )
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
