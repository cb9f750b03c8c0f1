"""Multiply blocks of the incidence matrix within a task, one *panel* of rows at a time."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from scoreatlas.kernels.arrays import (
    find,
    label_components,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    iter_bounded_slices,
)
from scoreatlas.llm.batches import groups

LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"

# Dense multiplication is cheaper for columns that contribute to more than 1 / _SPARSE_LIMIT of the output cells.
_SPARSE_LIMIT = 512
_PANEL_ENTRIES = 1 << 17
_DENSE_COLUMNS = 2048


class Panel(NamedTuple):
    """Matrix rows in compressed sparse column form. A row represents ``weights`` documents with ``sizes`` shingles."""

    nodes: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        """Build a column-oriented panel from rows of ``node``, ``weight``, ``n_shingles`` and ``columns``."""
        columns = batch["columns"].flatten().to_numpy()
        order = np.argsort(columns)
        offsets = run_offsets(columns[order])
        nodes, weights, sizes = (
            batch[name].to_numpy() for name in ("node", "weight", "n_shingles")
        )
        rows = parent_indices(_row_offsets(batch))[order]
        return cls(
            nodes,
            weights.astype(float),
            sizes,
            columns[order[offsets[:-1]]],
            offsets,
            rows,
        )

    def entries(self, column_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the non-zero entries in the selected columns, and the count per column."""
        counts = self.offsets[column_idx + 1] - self.offsets[column_idx]
        return self.rows[concat_ranges(self.offsets[column_idx], counts)], counts

    def dense(self, column_idx: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense binary matrix."""
        matrix = np.zeros((len(column_idx), len(self.nodes)), np.float32)
        rows, counts = self.entries(column_idx)
        matrix[parent_indices(sizes_to_offsets(counts)), rows] = 1
        return matrix.T


def _row_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return sizes_to_offsets(batch["columns"].value_lengths().to_numpy())


def count_overlaps(left: Panel, right: Panel) -> np.ndarray:
    """Count the columns shared by each pair of rows by multiplying ``left`` by the transpose of ``right``."""
    shape = len(left.nodes), len(right.nodes)
    left_idx, right_idx = find(right.columns, left.columns)
    n_cells = np.diff(left.offsets)[left_idx] * np.diff(right.offsets)[right_idx]
    is_sparse = n_cells * _SPARSE_LIMIT <= shape[0] * shape[1]

    left_rows, n_left = left.entries(left_idx[is_sparse])
    right_rows, n_right = right.entries(np.repeat(right_idx[is_sparse], n_left))
    counts = np.bincount(
        np.repeat(left_rows * shape[1], n_right) + right_rows,
        minlength=shape[0] * shape[1],
    )
    counts = counts.reshape(shape)

    dense_idx = np.flatnonzero(~is_sparse)
    for start in range(0, len(dense_idx), _DENSE_COLUMNS):
        chunk = dense_idx[start : start + _DENSE_COLUMNS]
        counts += (
            left.dense(left_idx[chunk]) @ right.dense(right_idx[chunk]).T
        ).astype(np.int64)
    return counts


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest id in each node's connected component. ``left`` and ``right`` are the row and column node ids."""
    a = np.flatnonzero(adjacency.any(axis=1))
    # Each row's first link already connects most of a large component, so only enumerate links between its parts.
    roots = label_components(left[a], right[adjacency.argmax(axis=1)[a]], right[-1] + 1)
    b = np.flatnonzero(adjacency.any(axis=0))
    roots = label_components(
        roots[left[adjacency.argmax(axis=0)[b]]], roots[right[b]], len(roots)
    )[roots]
    a, b = np.nonzero(adjacency & (roots[left][:, None] != roots[right]))
    return label_components(roots[left[a]], roots[right[b]], len(roots))[roots]


def _compute_links(left: Panel, right: Panel, threshold: Fraction) -> np.ndarray:
    """Return the stacked node ids, component roots and weighted link counts of linked nodes, rather than every pair."""
    p, q = threshold.as_integer_ratio()
    adjacency = (
        count_overlaps(left, right) * (p + q)
        >= (p * left.sizes)[:, None] + p * right.sizes
    )
    if left is right:
        np.fill_diagonal(adjacency, False)
        nodes = left.nodes
        n_links = adjacency @ right.weights
    else:
        nodes = np.append(left.nodes, right.nodes)
        n_links = np.append(adjacency @ right.weights, left.weights @ adjacency)
    roots = _find_component_roots(
        adjacency,
        np.arange(len(left.nodes)),
        np.arange(len(nodes) - len(right.nodes), len(nodes)),
    )
    return np.array([nodes, nodes[roots], n_links.astype(np.int64)])[:, n_links > 0]


def _merge_links(links: list[np.ndarray]) -> pa.RecordBatch:
    """Merge the links from several panel products into one row per node."""
    stacked = np.hstack(links)
    nodes, (node, root) = np.unique(stacked[:2], return_inverse=True)
    n_links = np.bincount(node, stacked[2], len(nodes)).astype(np.int64)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[label_components(node, root, len(nodes))],
            "n_links": n_links,
        }
    )


def _iter_panels(batches: Iterable[pa.RecordBatch], panel_rows: int) -> Iterator[Panel]:
    for batch in batches:
        yield from (
            Panel.of(batch[row_slice])
            for row_slice in iter_bounded_slices(
                _row_offsets(batch), _PANEL_ENTRIES, panel_rows
            )
        )


def multiply_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, panel_rows: int
) -> Iterator[pa.RecordBatch]:
    """Buffer the block of each ``tile`` and multiply it by the streamed ``visiting`` rows.

    When ``turn`` is 0, also multiply the block by itself.
    """
    for _, tile in groups(batches, "tile"):
        sides = (side for _, side in groups(tile, "visiting"))
        buffered_batches = list(next(sides))
        buffered_panels = list(_iter_panels(buffered_batches, panel_rows))
        if buffered_batches[0]["turn"][0].as_py() == 0:
            yield _merge_links(
                [
                    _compute_links(*pair, threshold)
                    for pair in combinations_with_replacement(buffered_panels, 2)
                ]
            )
        for streamed_panel in _iter_panels(next(sides, ()), panel_rows):
            yield _merge_links(
                [
                    _compute_links(streamed_panel, panel, threshold)
                    for panel in buffered_panels
                ]
            )
