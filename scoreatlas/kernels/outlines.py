"""Vectorized conversion between rings and directed edges. Points are complex numbers on an integer grid."""

from typing import NamedTuple

import numpy as np

from scoreatlas.kernels.arrays import (
    expand_ranges,
    label_components,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
)
from scoreatlas.kernels.predicates import (
    SEGMENT_PAIRS_PER_CHUNK,
    bounding_boxes,
    segments_cross,
    find_overlapping_boxes,
    orientation,
)
from scoreatlas.kernels.rings import Rings

# Grid points per degree. Products of two coordinate differences still fit a 64-bit integer.
GRID_SCALE = 10_000_000


class Edges(NamedTuple):
    """Directed segments from ``a`` to ``b``. Each group is processed independently."""

    group: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def take(self, selector: np.ndarray) -> "Edges":
        """Select edges by index array or boolean mask."""
        return Edges(*(values[selector] for values in self))

    def turned(self, mask: np.ndarray) -> "Edges":
        """Return all edges, reversing those selected by ``mask``."""
        return Edges(
            self.group, np.where(mask, self.b, self.a), np.where(mask, self.a, self.b)
        )


def _sort_and_group(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by ``keys`` and the offsets of each run of equal keys in that order."""
    order = np.lexsort(keys[::-1])
    return order, run_offsets(*(key[order] for key in keys))


def _snap_intersection(a: complex, b: complex, c: complex, d: complex) -> complex:
    """Snap the intersection of two segments to the nearest grid point, using exact arithmetic so all tasks agree."""
    (ux, uy), (vx, vy), (wx, wy) = (
        (int(z.real), int(z.imag)) for z in (b - a, d - c, c - a)
    )
    numerator = wx * vy - wy * vx
    denominator = ux * vy - uy * vx
    return a + complex(
        *(
            (2 * delta * numerator + denominator) // (2 * denominator)
            for delta in (ux, uy)
        )
    )


def find_split_points(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return the (segment indices, points) at which to split segments so that they meet only at endpoints.

    Uses snap rounding (Hobby, 1999): each segment is routed through the centre of every hot pixel it touches
    (a unit square containing an endpoint or intersection), so rounding introduces no new crossings.
    """
    group, a, b = edges
    groups, centres = [group, group], [a, b]
    for i, j in find_overlapping_boxes(group, bounding_boxes(a, b)):
        endpoints = np.array([a[i], b[i], a[j], b[j]])
        crosses = segments_cross(*endpoints)
        groups.append(group[i[crosses]])
        centres.append(
            [
                _snap_intersection(*pair_endpoints)
                for pair_endpoints in endpoints.T[crosses]
            ]
        )
    groups = np.concatenate(groups)
    centres = np.concatenate(centres)
    order, runs = _sort_and_group(groups, centres)
    groups = groups[order[runs[:-1]]]
    centres = centres[order[runs[:-1]]]

    segments = [np.empty(0, dtype=int)]
    points = [np.empty(0, dtype=complex)]
    for pair in find_overlapping_boxes(
        np.append(group, groups),
        np.hstack([bounding_boxes(a, b), bounding_boxes(centres, centres)]),
    ):
        i, j = np.minimum(*pair), np.maximum(*pair) - len(a)
        i, p = i[(i < len(a)) & (j >= 0)], centres[j[(i < len(a)) & (j >= 0)]]
        dx, dy, px, py = (
            coords.astype(np.int64)
            for z in (b[i] - a[i], p - a[i])
            for coords in (z.real, z.imag)
        )
        twice_cross = 2.0 * (dx * py - dy * px)
        # Pixels are half-open: of the four corners, only the south-west one is included.
        hits_pixel = (
            ((np.abs(twice_cross) < np.abs(dx) + np.abs(dy)) | (twice_cross == dx - dy))
            & (p != a[i])
            & (p != b[i])
        )
        segments.append(i[hits_pixel])
        points.append(p[hits_pixel])
    return np.concatenate(segments), np.concatenate(points)


def _odd_count_edges(edges: Edges) -> Edges:
    """Return the segments that occur an odd number of times, oriented north (or east if horizontal)."""
    edges = edges.take(edges.a != edges.b)
    delta = edges.b - edges.a
    edges = edges.turned((delta.imag < 0) | ((delta.imag == 0) & (delta.real < 0)))
    order, runs = _sort_and_group(*edges)
    return edges.take(order[runs[:-1][np.diff(runs) % 2 == 1]])


def _split_edges(edges: Edges) -> Edges:
    split_segments, points = find_split_points(edges)
    segment = np.concatenate([split_segments, *[np.arange(len(edges.a))] * 2])
    points = np.concatenate([points, edges.a, edges.b])
    delta = points - edges.a[segment]
    order = np.lexsort((np.abs(delta.real) + np.abs(delta.imag), segment))
    segment, points = segment[order], points[order]
    return Edges(edges.group[segment[1:]], points[:-1], points[1:]).take(
        segment[1:] == segment[:-1]
    )


def _is_interior_east_or_north(edges: Edges) -> np.ndarray:
    """Return whether the interior lies east of each northward edge, or north of each horizontal edge."""
    group, a, b = edges
    midpoints = (a + b) / 2
    order = np.lexsort((midpoints.imag, group))
    sorted_keys = (group + 1j * midpoints.imag)[order]
    crossings = np.zeros(len(a), np.int64)
    low, high = (
        np.searchsorted(sorted_keys, group + 1j * endpoint.imag) for endpoint in (a, b)
    )
    for edge, position in expand_ranges(low, high, SEGMENT_PAIRS_PER_CHUNK):
        edge, query_idx = (
            edge[edge != order[position]],
            order[position][edge != order[position]],
        )
        np.add.at(
            crossings,
            query_idx[orientation(a[edge], b[edge], midpoints[query_idx]) > 0],
            1,
        )
    return crossings % 2 == 1


def build_outline_edges(rings: Rings) -> Edges:
    """Build each feature's outline as grid-snapped edges that meet only at endpoints, with the interior on the right."""
    points = np.round(rings.points * GRID_SCALE)
    edges = _odd_count_edges(
        _split_edges(
            _odd_count_edges(Edges(rings.feature, points, points[rings.following]))
        )
    )
    return edges.turned(
        _is_interior_east_or_north(edges) == (edges.a.imag == edges.b.imag)
    )


def _find_next_edges(edges: Edges, sharp_right: bool) -> np.ndarray:
    """Return the index of each outline edge's successor, taking the sharpest right or left turn."""
    group, a, b = edges
    out_angle = np.angle(b - a)
    in_angle = np.angle(a - b)
    outgoing = np.lexsort((out_angle, a, group))
    incoming = np.lexsort((in_angle, b, group))
    runs = run_offsets(group[outgoing], a[outgoing])
    run_start = runs[parent_indices(runs)]
    out_degree = np.diff(runs)[parent_indices(runs)]
    # Outgoing and incoming edges alternate around a vertex, so their sorted positions differ by at most one.
    outgoing_first = out_angle[outgoing[run_start]] < in_angle[incoming[run_start]]
    next_edge = np.empty(len(a), np.int64)
    next_edge[incoming] = outgoing[
        run_start
        + (np.arange(len(a)) - run_start + outgoing_first - (not sharp_right))
        % out_degree
    ]
    return next_edge


def separate_faces(edges: Edges) -> Edges:
    """Regroup outline edges to separate faces that touch only at points. A group's id is one of its edge indices."""
    edge_ids = np.arange(len(edges.a))
    return edges._replace(
        group=label_components(
            edge_ids, _find_next_edges(edges, sharp_right=True), len(edge_ids)
        )
    )


def chain_rings(edges: Edges) -> list[tuple[int, np.ndarray]]:
    """Chain the outline edges of connected faces into (group, closed ring in degrees) pairs. No ring self-touches."""
    edge_ids = np.arange(len(edges.a))
    next_edge = _find_next_edges(edges, sharp_right=False)
    first_edge = label_components(edge_ids, next_edge, len(edge_ids))
    # Pointer jumping finds each edge's distance to the last edge of its ring in O(log n) iterations.
    jump = np.where(next_edge == first_edge, edge_ids, next_edge)
    distance = (next_edge != first_edge).astype(np.int64)
    while (jump[jump] != jump).any():
        jump, distance = jump[jump], distance + distance[jump]
    order = np.lexsort((-distance, first_edge))
    runs = run_offsets(first_edge[order])
    starts = order[runs[:-1]]
    points = np.insert(edges.a[order], runs[1:], edges.a[starts])
    rings = np.split(
        points.real / GRID_SCALE + 1j * (points.imag / GRID_SCALE),
        sizes_to_offsets(np.diff(runs) + 1)[1:-1],
    )
    return list(zip(edges.group[starts], rings))
