"""Helpers for ragged arrays, stored as flat values plus offsets (each list's start, then the last list's end)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Index pairs are produced in chunks of about this size, which bounds a task's memory.
CHUNK = 1 << 20


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray, chunk_size: int = CHUNK
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (range ids, indices) chunks that together cover every index of every range."""
    offsets = sizes_to_offsets(stops - starts)
    chunk_bounds = np.unique(
        [*np.searchsorted(offsets, np.arange(0, offsets[-1], chunk_size)), len(starts)]
    )
    for low, high in zip(chunk_bounds, chunk_bounds[1:]):
        range_ids = low + parent_indices(offsets[low : high + 1])
        yield range_ids, np.arange(offsets[low], offsets[high]) - offsets[
            range_ids
        ] + starts[range_ids]


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def run_offsets(values: np.ndarray, *other_arrays: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all given arrays are constant."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    for array in other_arrays:
        is_boundary[1:-1] |= array[1:] != array[:-1]
    return np.flatnonzero(is_boundary)


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys by binary search and return the indices of the matches in ``keys`` and in ``sorted_values``."""
    if not len(sorted_values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    match_indices = np.flatnonzero(sorted_values[positions] == keys)
    return match_indices, positions[match_indices]


def from_binary(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and offsets, in ``dtype`` units, of an Arrow string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of numbers as one value of an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize),
        pa.py_buffer(flat.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_bounded_slices(
    offsets: np.ndarray, most_size: int = CHUNK, most_rows: int = CHUNK
) -> Iterator[slice]:
    """Yield slices of at most ``most_size`` elements and ``most_rows`` rows. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + most_size, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest 0-based id in its connected component, given edges from ``a`` to ``b``."""
    root = np.arange(n_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
    return root
