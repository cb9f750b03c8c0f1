"""Clip and normalize batches of rings for map tiles."""

import numpy as np

from scoreatlas.kernels.arrays import parent_indices
from scoreatlas.kernels.rings import Rings


def clip_to_band(rings: Rings, axis: str, low: float, high: float) -> Rings:
    """Clip rings to a range along one axis (Sutherland and Hodgman, 1974)."""
    rotation = 1 if axis == "x" else 1j
    p = rings.points / rotation
    q = p[rings.following]
    candidates = [p]
    masks = [(low <= p.real) & (p.real <= high)]
    for bound in (np.where(p.real < low, low, high), np.where(p.real < low, high, low)):
        crosses = (p.real < bound) != (q.real < bound)
        t = (bound - p.real) / np.where(crosses, q.real - p.real, 1)
        candidates.append(bound + 1j * (p.imag + t * (q.imag - p.imag)))
        masks.append(crosses)
    return rings.with_points(
        np.column_stack(candidates)[np.column_stack(masks)] * rotation,
        np.sum(masks, axis=0),
    )


def _shoelace(rings: Rings, factor: np.ndarray | float = 1.0) -> np.ndarray:
    terms = (rings.points.conj() * rings.points[rings.following]).imag * factor
    return np.bincount(rings.ring, terms, minlength=len(rings.ring_offsets) - 1)


def normalize_tile_rings(rings: Rings) -> Rings:
    """Round to integers, drop closing points, orient holes opposite to outer rings, and empty zero-area rings."""
    points = np.round(rings.points)
    differs_from_next = points != points[rings.following]
    rings = rings.with_points(points[differs_from_next], differs_from_next)
    points = rings.points
    first = rings.ring_offsets[:-1]
    last = rings.ring_offsets[1:] - 1

    # A figure eight with equal lobes has zero signed area, and renderers skip zero-area rings.
    # Shift one point by one unit so that the ring is still rendered.
    endpoint_sums = points + points[rings.following] - 2 * points[first[rings.ring]]
    is_figure_eight = (_shoelace(rings) == 0) & (
        (_shoelace(rings, endpoint_sums.real) != 0)
        | (_shoelace(rings, endpoint_sums.imag) != 0)
    )
    points[first[is_figure_eight]] += np.round(
        1j * np.sign(points[first[is_figure_eight] + 1] - points[last[is_figure_eight]])
    )

    area = _shoelace(rings)
    outer = rings.polygon_offsets[parent_indices(rings.polygon_offsets)]
    needs_reversal = ((area > 0) != (outer == np.arange(len(area))))[rings.ring]
    index = np.arange(len(points))
    oriented_points = points[
        np.where(needs_reversal, (first + last)[rings.ring] - index, index)
    ]
    keep_mask = ((area != 0) & (area[outer] != 0))[rings.ring]
    return rings.with_points(oriented_points[keep_mask], keep_mask)
