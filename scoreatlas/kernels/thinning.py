"""Douglas-Peucker (1973) simplification, vectorized over a batch of rings one recursion level at a time.

A *span* is a run of dropped points between two retained points, and its *shortcut* is the segment joining those two.
Point selection is independent of traversal direction, so adjacent features simplify
their shared boundary identically.
"""

import numpy as np

from scoreatlas.kernels.predicates import (
    bounding_boxes,
    segments_cross,
    locate_points_in_rings,
    find_overlapping_boxes,
    has_self_crossing,
)
from scoreatlas.kernels.rings import Rings

MIN_RING_POINTS = 4


def _point_segment_distance(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    origin = np.minimum(a, b)
    direction = np.maximum(a, b) - origin
    offset = p - origin
    length_squared = direction.real**2 + direction.imag**2
    t = (offset.real * direction.real + offset.imag * direction.imag) / np.where(
        length_squared > 0, length_squared, 1
    )
    return np.abs(offset - np.clip(t, 0, 1) * direction)


def _find_farthest_points(
    points: np.ndarray, keep_mask: np.ndarray, dropped_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each span in ``dropped_idx``, the point farthest from the shortcut, its distance and the span size."""
    retained_idx = np.flatnonzero(keep_mask)
    starts = np.flatnonzero(np.diff(dropped_idx, prepend=-2) > 1)
    sizes = np.diff(starts, append=len(dropped_idx))
    span = np.repeat(np.searchsorted(retained_idx, dropped_idx[starts]), sizes)
    distance = _point_segment_distance(
        points[dropped_idx], points[retained_idx[span - 1]], points[retained_idx[span]]
    )
    max_distance = np.maximum.reduceat(distance, starts)
    candidates = np.flatnonzero(distance == np.repeat(max_distance, sizes))
    candidates = candidates[
        np.lexsort((points[dropped_idx[candidates]], span[candidates]))
    ]
    return (
        dropped_idx[candidates[np.diff(span[candidates], prepend=-1) > 0]],
        max_distance,
        sizes,
    )


def refine(points: np.ndarray, keep_mask: np.ndarray, tolerance: float) -> np.ndarray:
    """Extend ``keep_mask`` until every dropped point is within ``tolerance`` of its shortcut.

    The mask must already include all ring endpoints.
    """
    keep_mask = keep_mask.copy()
    dropped_idx = np.flatnonzero(~keep_mask)
    while len(dropped_idx):
        farthest, distance, sizes = _find_farthest_points(
            points, keep_mask, dropped_idx
        )
        keep_mask[farthest[distance > tolerance]] = True
        dropped_idx = dropped_idx[
            np.repeat(distance > tolerance, sizes) & ~keep_mask[dropped_idx]
        ]
    return keep_mask


def split_at_farthest_points(
    points: np.ndarray, keep_mask: np.ndarray, split_mask: np.ndarray
) -> np.ndarray:
    """Extend ``keep_mask`` with the farthest point of each span in ``split_mask``, regardless of its distance."""
    keep_mask = keep_mask.copy()
    keep_mask[
        _find_farthest_points(
            points, keep_mask, np.flatnonzero(split_mask & ~keep_mask)
        )[0]
    ] = True
    return keep_mask


def _find_topology_violations(
    rings: Rings, keep_mask: np.ndarray, feature_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Flag spans whose shortcut crosses a segment or puts a retained point on the other side (Saalfeld, 1999)."""
    start, end = rings.segments(keep_mask & feature_mask[rings.feature])
    a = rings.points[start]
    b = rings.points[end]
    is_shortcut = end > start + 1
    violations = np.zeros(len(keep_mask), dtype=bool)
    for pairs in find_overlapping_boxes(
        rings.feature[start], bounding_boxes(a, b, tolerance * is_shortcut)
    ):
        for i, j in (pairs, pairs[::-1]):
            is_candidate = is_shortcut[i] & (a[j] != a[i]) & (a[j] != b[i])
            i, j = i[is_candidate], j[is_candidate]
            violations[start[i[segments_cross(a[i], b[i], a[j], b[j])]]] = True
            within_tolerance = _point_segment_distance(a[j], a[i], b[i]) <= tolerance
            i, j = i[within_tolerance], j[within_tolerance]
            violations[
                start[
                    i[
                        locate_points_in_rings(a[j], rings.points, start[i], end[i] + 1)
                        >= 0
                    ]
                ]
            ] = True
    last_retained_idx = np.maximum.accumulate(
        np.where(keep_mask, np.arange(len(keep_mask)), 0)
    )
    return violations[last_retained_idx] & ~keep_mask


def simplify_preserving_topology(rings: Rings, tolerance: float) -> np.ndarray:
    """Return a mask of points to keep so that no ring collapses, gains a crossing, or changes sides of another ring."""
    points = rings.points
    keep_mask = refine(points, rings.ends(), tolerance)
    while (
        collapsed := (np.bincount(rings.ring, keep_mask) < MIN_RING_POINTS)[rings.ring]
        & ~keep_mask
    ).any():
        keep_mask = refine(
            points, split_at_farthest_points(points, keep_mask, collapsed), tolerance
        )

    def to_feature_mask(point_mask: np.ndarray) -> np.ndarray:
        return np.bincount(rings.feature[point_mask], minlength=rings.n_features) > 0

    violations = _find_topology_violations(
        rings, keep_mask, np.ones(rings.n_features, dtype=bool), tolerance
    )
    violations &= ~has_self_crossing(rings, to_feature_mask(violations))[rings.feature]
    while violations.any():
        keep_mask = refine(
            points, split_at_farthest_points(points, keep_mask, violations), tolerance
        )
        violations = _find_topology_violations(
            rings, keep_mask, to_feature_mask(violations), tolerance
        )
    return keep_mask
