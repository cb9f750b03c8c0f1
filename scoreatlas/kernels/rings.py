"""Flat-array representation of a batch of nested geometries for vectorized NumPy operations."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from scoreatlas.kernels.arrays import (
    sizes_to_offsets,
    parent_indices,
    iter_bounded_slices,
)

# Outline operations need roughly 40x the memory of their input points, so process about this many at a time.
MAX_SLICE_POINTS = 1 << 15


def twice_signed_area(ring: np.ndarray) -> float:
    """Return twice the signed area of a ring of complex points, positive if it is counter-clockwise."""
    return np.vdot(ring[:-1] - ring[:1], ring[1:] - ring[:1]).imag


def _unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    return (
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def slice_by_point_count(nested: pa.Array) -> Iterator[slice]:
    """Split a nested list column into slices bounded by point or edge count. An oversized row gets its own slice."""
    offsets = np.arange(len(nested) + 1)
    while pa.types.is_list(nested.type):
        child_offsets, nested = _unnest(nested)
        offsets = child_offsets[offsets]
    return iter_bounded_slices(offsets, MAX_SLICE_POINTS)


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``func`` to process a batch in bounded slices. It must handle each geometry independently."""

    def wrapper(geometry: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(geometry[row_slice]) for row_slice in slice_by_point_count(geometry)]
        )

    return wrapper


@dataclass
class Rings:
    """Points as complex numbers, with the offsets that group them into rings, polygons and features."""

    points: np.ndarray
    ring_offsets: np.ndarray
    polygon_offsets: np.ndarray
    feature_offsets: np.ndarray
    is_null: pa.Array

    @classmethod
    def from_arrow(cls, geometry: pa.Array) -> "Rings":
        """Build from an Arrow geometry column."""
        feature_offsets, polygons = _unnest(geometry)
        polygon_offsets, rings = _unnest(polygons)
        ring_offsets, point_structs = _unnest(rings)
        points = np.empty(len(point_structs), dtype=complex)
        points.real, points.imag = (
            point_structs.field(axis).to_numpy(zero_copy_only=False) for axis in "xy"
        )
        return cls(
            points, ring_offsets, polygon_offsets, feature_offsets, geometry.is_null()
        )

    @classmethod
    def from_lists(
        cls, features: Sequence[Sequence[Sequence[np.ndarray]] | None]
    ) -> "Rings":
        """Build from features given as lists of polygons, each a list of arrays of complex points."""
        polygons = [polygon for feature in features for polygon in feature or ()]
        rings = [ring for polygon in polygons for ring in polygon]
        return cls(
            np.concatenate([np.empty(0, dtype=complex), *rings]),
            sizes_to_offsets([len(ring) for ring in rings]),
            sizes_to_offsets([len(polygon) for polygon in polygons]),
            sizes_to_offsets([len(feature or ()) for feature in features]),
            pa.array([feature is None for feature in features], pa.bool_()),
        )

    @property
    def n_features(self) -> int:
        return len(self.feature_offsets) - 1

    @cached_property
    def ring(self) -> np.ndarray:
        """The ring index of each point."""
        return parent_indices(self.ring_offsets)

    @cached_property
    def point_offsets(self) -> np.ndarray:
        """The offset of each feature in ``points``."""
        return self.ring_offsets[self.polygon_offsets[self.feature_offsets]]

    @cached_property
    def feature(self) -> np.ndarray:
        """The feature index of each point."""
        return parent_indices(self.point_offsets)

    @cached_property
    def following(self) -> np.ndarray:
        """The index of each point's successor in its ring, wrapping from the last point to the first."""
        return self.segments(np.ones(len(self.points), dtype=bool))[1]

    @cached_property
    def point_no(self) -> np.ndarray:
        """The 1-based position of each point in its ring."""
        return (np.arange(len(self.points)) - self.ring_offsets[self.ring] + 1).astype(
            np.int32
        )

    def ends(self) -> np.ndarray:
        """Return a mask of the first and last point of every ring."""
        return (self.point_no == 1) | (
            self.point_no == np.diff(self.ring_offsets)[self.ring]
        )

    def segments(self, keep_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end indices of the segments between retained points, including ring-closing segments."""
        start = np.flatnonzero(keep_mask)
        ring = self.ring[start]
        return start, np.where(
            start == self.ring_offsets[ring + 1] - 1,
            self.ring_offsets[ring],
            np.roll(start, -1),
        )

    def with_points(
        self, points: np.ndarray, counts: np.ndarray | None = None
    ) -> "Rings":
        """Return a copy with new points. ``counts`` gives the number of new points that replace each existing one."""
        ring_offsets = (
            self.ring_offsets
            if counts is None
            else sizes_to_offsets(counts)[self.ring_offsets]
        )
        return replace(self, points=points, ring_offsets=ring_offsets)

    def to_arrow(self, **fields: np.ndarray) -> pa.Array:
        """Convert to an Arrow geometry column, adding any extra ``fields`` to the point structs."""
        columns = {"x": self.points.real, "y": self.points.imag, **fields}
        points = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        polygons = pa.ListArray.from_arrays(
            self.polygon_offsets, pa.ListArray.from_arrays(self.ring_offsets, points)
        )
        return pa.ListArray.from_arrays(
            self.feature_offsets, polygons, mask=self.is_null
        )

    def numbered(self, keep_mask: np.ndarray, **fields: np.ndarray) -> pa.Array:
        """Return a geometry column of the retained points, with their original ``point_no`` and any extra fields."""
        filtered_fields = {
            name: values[keep_mask]
            for name, values in {"point_no": self.point_no, **fields}.items()
        }
        return self.with_points(self.points[keep_mask], keep_mask).to_arrow(
            **filtered_fields
        )
