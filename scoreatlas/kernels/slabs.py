"""Intersection areas by slab decomposition, regardless of winding order or self-intersections.

Vertical lines through all endpoints and intersections split the plane into slabs in which no segments cross. Sorting
a slab's segments from south to north then identifies the trapezoids inside every shape under the even-odd rule.
"""

from collections.abc import Sequence

import numpy as np

from scoreatlas.kernels.arrays import (
    sizes_to_offsets,
    concat_ranges,
    iter_bounded_slices,
)
from scoreatlas.kernels.predicates import bounding_boxes, find_overlapping_boxes
from scoreatlas.kernels.rings import Rings


def _interpolate_y(west: np.ndarray, east: np.ndarray, x: np.ndarray) -> np.ndarray:
    return west.imag + (east - west).imag * ((x - west.real) / (east - west).real)


def _slab_boundaries(row: np.ndarray, west: np.ndarray, east: np.ndarray) -> np.ndarray:
    """Return the distinct x coordinates of all endpoints and intersections, as sorted ``row + 1j * x`` keys."""
    boundaries = [row + 1j * west.real, row + 1j * east.real]
    for i, j in find_overlapping_boxes(row, bounding_boxes(west, east)):
        start, stop = np.maximum(west[i].real, west[j].real), np.minimum(
            east[i].real, east[j].real
        )
        dy_start, dy_stop = (
            _interpolate_y(west[i], east[i], x) - _interpolate_y(west[j], east[j], x)
            for x in (start, stop)
        )
        crosses = dy_start * dy_stop < 0
        boundaries.append(
            row[i[crosses]]
            + 1j
            * (
                start[crosses]
                + (stop - start)[crosses]
                * dy_start[crosses]
                / (dy_start - dy_stop)[crosses]
            )
        )
    return np.unique(np.concatenate(boundaries))


def intersection_areas(layers: Sequence[Rings]) -> np.ndarray:
    """Return the intersection area of each row's features across all layers. One layer gives each feature's area."""
    layer = np.repeat(np.arange(len(layers)), [len(rings.points) for rings in layers])
    segments = [
        (rings.feature, rings.points, rings.points[rings.following]) for rings in layers
    ]
    row, a, b = map(np.concatenate, zip(*segments))
    west, east = np.where(a.real < b.real, a, b), np.where(a.real < b.real, b, a)
    starts, stops = np.full(
        (2, len(layers), layers[0].n_features), [[[np.inf]], [[-np.inf]]]
    )
    np.minimum.at(starts, (layer, row), west.real)
    np.maximum.at(stops, (layer, row), east.real)
    start, stop = starts.max(axis=0)[row], stops.min(axis=0)[row]
    in_range = np.maximum(west.real, start) < np.minimum(east.real, stop)
    layer, row, west, east, start, stop = (
        values[in_range] for values in (layer, row, west, east, start, stop)
    )

    boundaries = _slab_boundaries(row, west, east)
    first = np.searchsorted(boundaries, row + 1j * np.maximum(west.real, start))
    last = np.searchsorted(boundaries, row + 1j * np.minimum(east.real, stop))
    segments_per_slab = np.cumsum(
        np.bincount(first, minlength=len(boundaries))
        - np.bincount(last, minlength=len(boundaries))
    )
    areas = np.zeros(layers[0].n_features)
    for chunk in iter_bounded_slices(sizes_to_offsets(segments_per_slab)):
        first_in_chunk = np.maximum(first, chunk.start)
        counts = np.maximum(np.minimum(last, chunk.stop) - first_in_chunk, 0)
        segment = np.repeat(np.arange(len(row)), counts)
        slab = concat_ranges(first_in_chunk, counts)
        y = _interpolate_y(
            west[segment],
            east[segment],
            (boundaries[slab].imag + boundaries[slab + 1].imag) / 2,
        )
        order = np.lexsort((y, slab))
        segment = segment[order]
        slab = slab[order]
        y = y[order]
        # Each shape crosses a slab an even number of times, so the parity bits need no reset between slabs.
        lower_edges = np.flatnonzero(
            np.bitwise_xor.accumulate(1 << layer[segment]) == (1 << len(layers)) - 1
        )
        widths = (
            boundaries[slab[lower_edges] + 1].imag - boundaries[slab[lower_edges]].imag
        )
        areas += np.bincount(
            row[segment[lower_edges]],
            widths * (y[lower_edges + 1] - y[lower_edges]),
            len(areas),
        )
    return areas
