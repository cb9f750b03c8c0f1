"""Assign holes to their enclosing outer rings. Outer rings are clockwise, and points are complex numbers."""

import numpy as np

from scoreatlas.kernels.arrays import expand_ranges, sizes_to_offsets
from scoreatlas.kernels.predicates import locate_points_in_rings, find_overlapping_boxes
from scoreatlas.kernels.rings import twice_signed_area


def _find_parent_rings(rings: list[np.ndarray]) -> np.ndarray:
    """Map each non-clockwise ring to its smallest enclosing clockwise ring, if any. Other rings map to themselves."""
    points = np.concatenate(rings)
    offsets = sizes_to_offsets([len(ring) for ring in rings])
    areas = np.array([twice_signed_area(ring) for ring in rings])
    non_empty = np.flatnonzero(np.diff(offsets))
    bounds = [
        ufunc.reduceat(coords, offsets[non_empty])
        for ufunc in (np.minimum, np.maximum)
        for coords in (points.real, points.imag)
    ]
    containments = []
    for i, j in find_overlapping_boxes(np.zeros(len(non_empty)), np.array(bounds)):
        pairs = non_empty[np.hstack([[i, j], [j, i]])]
        hole, outer = pairs[:, (areas[pairs[0]] >= 0) & (areas[pairs[1]] < 0)]
        inside = np.ones(len(hole), dtype=bool)
        for pair, index in expand_ranges(offsets[hole], offsets[hole + 1]):
            inside[
                pair[
                    locate_points_in_rings(
                        points[index],
                        points,
                        offsets[outer[pair]],
                        offsets[outer[pair] + 1],
                    )
                    < 0
                ]
            ] = False
        containments += zip(areas[outer[inside]], hole[inside], outer[inside])
    parents = np.arange(len(rings))
    # Clockwise areas are negative, so the smallest enclosing ring is assigned last. Ties go to the lowest index.
    for _, hole, outer in sorted(containments, key=lambda entry: (entry[0], -entry[2])):
        parents[hole] = outer
    return parents


def nest_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group a feature's rings into polygons, preserving their order."""
    if len(rings) <= 1:
        return [[ring] for ring in rings]
    parents = _find_parent_rings(rings)
    polygons = {i: [rings[i]] for i, parent in enumerate(parents) if parent == i}
    for i, parent in enumerate(parents):
        if parent != i:
            polygons[parent].append(rings[i])
    return list(polygons.values())
