"""Exact segment predicates and a sweep-line search for candidate pairs. Points are complex numbers."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from scoreatlas.kernels.arrays import expand_ranges
from scoreatlas.kernels.rings import Rings

# Relative error bound of a double-precision cross product (Shewchuk, 1997), rounded up.
_CROSS_PRODUCT_ERROR = 4e-16

# Borders often follow a meridian or a parallel. A slanted sweep line gives their segments distinct sort keys.
_SWEEP_SLANT = 0.618

# Approximate chunk size. Bounds memory use, since testing a segment pair takes a few hundred bytes.
SEGMENT_PAIRS_PER_CHUNK = 1 << 16


def _exact_orientation(a: complex, b: complex, p: complex) -> int:
    ax, ay, bx, by, px, py = map(
        Fraction, (a.real, a.imag, b.real, b.imag, p.real, p.imag)
    )
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return (cross > 0) - (cross < 0)


def orientation(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return 1 where ``p`` is left of the line from ``a`` to ``b``, -1 where it is right, and 0 where collinear."""
    ab, ap = b - a, p - a
    det_left = ab.real * ap.imag
    det_right = ab.imag * ap.real
    signs = np.sign(det_left - det_right)
    needs_exact = (
        np.abs(det_left - det_right)
        < _CROSS_PRODUCT_ERROR * (np.abs(det_left) + np.abs(det_right))
    ) & (p != b)
    signs[needs_exact] = [
        _exact_orientation(*triple)
        for triple in zip(a[needs_exact], b[needs_exact], p[needs_exact])
    ]
    return signs


def segments_cross(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return whether segments ``ab`` and ``cd`` intersect at a single point interior to both."""
    return (orientation(a, b, c) * orientation(a, b, d) < 0) & (
        orientation(c, d, a) * orientation(c, d, b) < 0
    )


def bounding_boxes(
    a: np.ndarray, b: np.ndarray, margin: float | np.ndarray = 0.0
) -> np.ndarray:
    """Return the segments' bounding boxes as four rows: west, south, east and north."""
    lower_bounds = [
        np.minimum(a.real, b.real) - margin,
        np.minimum(a.imag, b.imag) - margin,
    ]
    return np.array(
        [
            *lower_bounds,
            np.maximum(a.real, b.real) + margin,
            np.maximum(a.imag, b.imag) + margin,
        ]
    )


def find_overlapping_boxes(
    group: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of unique index pairs whose boxes are in the same group and overlap or touch."""
    west, south, east, north = bounds
    start_keys = group + 1j * (west + _SWEEP_SLANT * south)
    end_keys = group + 1j * (east + _SWEEP_SLANT * north)
    order = np.argsort(start_keys)
    stops = np.searchsorted(start_keys[order], end_keys[order], side="right")
    for first, second in expand_ranges(
        np.arange(len(order)) + 1, stops, SEGMENT_PAIRS_PER_CHUNK
    ):
        i, j = order[first], order[second]
        overlaps = (
            (west[i] <= east[j])
            & (west[j] <= east[i])
            & (south[i] <= north[j])
            & (south[j] <= north[i])
        )
        yield i[overlaps], j[overlaps]


def _segments_at_latitude(
    query_points: np.ndarray, points: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of (query index, a, b) for the segments of each query point's ring that span its latitude."""
    rings, query_ring = np.unique(starts + 1j * stops, return_inverse=True)
    start = rings.real.astype(np.int64)
    stop = rings.imag.astype(np.int64)
    order = np.lexsort((query_points.imag, query_ring))
    sorted_keys = (query_ring + 1j * query_points.imag)[order]
    for ring, index in expand_ranges(start, stop):
        a = points[index]
        b = points[np.where(index + 1 == stop[ring], start[ring], index + 1)]
        low = np.searchsorted(sorted_keys, ring + 1j * np.minimum(a.imag, b.imag))
        high = np.searchsorted(
            sorted_keys, ring + 1j * np.maximum(a.imag, b.imag), side="right"
        )
        for segment, position in expand_ranges(low, high):
            yield order[position], a[segment], b[segment]


def locate_points_in_rings(
    query_points: np.ndarray, points: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return 1, 0 or -1 for each query point that is inside, on or outside its ring ``points[start:stop]``."""
    crossings = np.zeros(len(query_points), dtype=np.int64)
    on_boundary = np.zeros(len(query_points), dtype=bool)
    for query_idx, a, b in _segments_at_latitude(query_points, points, starts, stops):
        p, (west, _, east, _) = query_points[query_idx], bounding_boxes(a, b)
        signs = orientation(a, b, p)
        on_boundary[query_idx[(signs == 0) & (west <= p.real) & (p.real <= east)]] = (
            True
        )
        crosses_ray = ((a.imag > p.imag) != (b.imag > p.imag)) & (
            (signs > 0) == (b.imag > a.imag)
        )
        crossings += np.bincount(query_idx[crosses_ray], minlength=len(query_points))
    return np.where(on_boundary, 0, crossings % 2 * 2 - 1)


def has_self_crossing(rings: Rings, feature_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the features selected by ``feature_mask`` that have two crossing segments."""
    start, end = rings.segments(feature_mask[rings.feature])
    a = rings.points[start]
    b = rings.points[end]
    feature = rings.feature[start]
    has_crossing = np.zeros(rings.n_features, dtype=bool)
    for i, j in find_overlapping_boxes(feature, bounding_boxes(a, b)):
        has_crossing[feature[i[segments_cross(a[i], b[i], a[j], b[j])]]] = True
    return has_crossing
