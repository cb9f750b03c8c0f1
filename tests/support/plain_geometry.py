"""Reference geometry algorithms on lists of (x, y) tuples, processing one point or pair at a time."""

import math
from fractions import Fraction
from itertools import pairwise, permutations

import numpy as np


def points_of(ring):
    return [(point["x"], point["y"]) for point in ring]


def get_rings(geometry):
    """Return the rings of a stored geometry, keyed by (polygon_no, ring_no)."""
    return {
        (polygon_no, ring_no): points_of(ring)
        for polygon_no, polygon in enumerate(geometry or [], start=1)
        for ring_no, ring in enumerate(polygon, start=1)
    }


def get_segments(ring):
    return [(a, b) for a, b in zip(ring, ring[1:] + ring[:1]) if a != b]


def signed_area(ring):
    exact_points = [(Fraction(x), Fraction(y)) for x, y in ring]
    return float(
        sum(ax * by - bx * ay for (ax, ay), (bx, by) in get_segments(exact_points)) / 2
    )


def distance_to_segment(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = (
        min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy)))
        if a != b
        else 0
    )
    return math.dist(p, (a[0] + t * dx, a[1] + t * dy))


def is_inside(point, rings):
    x, y = point
    segments = (segment for ring in rings for segment in get_segments(ring))
    ray_crossings = (
        (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay)
        for (ax, ay), (bx, by) in segments
    )
    return sum(ray_crossings) % 2 == 1


def _orientation(*points):
    (ax, ay), (bx, by), (cx, cy) = [map(Fraction, point) for point in points]
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def has_crossing(rings):
    segments = [segment for ring in rings for segment in get_segments(ring)]
    endpoints = np.array(segments).reshape(-1, 2, 2)
    bbox_min = endpoints.min(axis=1)
    bbox_max = endpoints.max(axis=1)
    for i, (a, b) in enumerate(segments):
        for j in np.flatnonzero(
            ((bbox_min[:i] <= bbox_max[i]) & (bbox_max[:i] >= bbox_min[i])).all(axis=1)
        ):
            c, d = segments[j]
            if (
                len({a, b, c, d}) == 4
                and _orientation(a, b, c) * _orientation(a, b, d) < 0
                and _orientation(c, d, a) * _orientation(c, d, b) < 0
            ):
                return True
    return False


def douglas_peucker(path, tolerance):
    """Return the vertex indices retained by the standard Douglas-Peucker algorithm."""
    retained, spans = (
        ({0, len(path) - 1}, [(0, len(path) - 1)]) if path else (set(), [])
    )
    while spans:
        first, last = spans.pop()
        distances = [
            (distance_to_segment(path[i], path[first], path[last]), i)
            for i in range(first + 1, last)
        ]
        max_distance, farthest = max(distances, default=(0, None))
        if max_distance > tolerance:
            retained.add(farthest)
            spans += [(first, farthest), (farthest, last)]
    return retained


def assert_within_tolerance(ring, indices, tolerance):
    """Assert that dropped vertices are within tolerance. ``indices`` lists the retained vertices of ``ring`` in ascending order."""
    assert indices == sorted(set(indices))
    assert not ring or (indices[0], indices[-1]) == (0, len(ring) - 1)
    for first, last in pairwise(indices):
        assert all(
            distance_to_segment(p, ring[first], ring[last]) <= tolerance + 1e-9
            for p in ring[first + 1 : last]
        )


def assert_valid_simplification(rings, indices_by_ring, tolerance):
    """Assert that a simplified feature is within tolerance, with no collapsed rings, new crossings or nesting changes."""
    simplified = {}
    for ring_key, ring in rings.items():
        indices = indices_by_ring.get(ring_key, [])
        assert_within_tolerance(ring, indices, tolerance)
        assert len(indices) >= min(4, len(ring))
        simplified[ring_key] = [ring[i] for i in indices]
    if has_crossing(rings.values()):
        return
    assert not has_crossing(simplified.values())
    for inner, outer in permutations(rings, 2):
        for point in simplified[inner][:3]:
            if all(
                distance_to_segment(point, *segment) > 1e-12
                for segment in get_segments(rings[outer])
            ):
                assert is_inside(point, [rings[outer]]) == is_inside(
                    point, [simplified[outer]]
                )


def kept_indices(vertices):
    """Return the 0-based indices of one feature's retained vertex rows, keyed by (polygon_no, ring_no)."""
    indices_by_ring = {}
    for row in sorted(vertices, key=lambda row: row["point_no"]):
        indices_by_ring.setdefault((row["polygon_no"], row["ring_no"]), []).append(
            row["point_no"] - 1
        )
    return indices_by_ring


def mercator(point, world_size):
    latitude = math.radians(max(-85.0511287798, min(85.0511287798, point[1])))
    return (
        world_size * (point[0] + 180) / 360,
        world_size * (1 - math.asinh(math.tan(latitude)) / math.pi) / 2,
    )
