"""Simplify a whole layer while keeping shared borders identical between neighbours.

An aggregation over all points finds the junctions (the ``anchors`` column): coordinates where a ring
ends, reverses direction or meets a third border. Between two junctions, all rings along a border have
the same points. Simplification is direction-independent, so each feature can then be processed separately.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import sizes_to_offsets
from scoreatlas.kernels.rings import Rings
from scoreatlas.kernels.thinning import refine, split_at_farthest_points
from scoreatlas.operators.simplify import NUMBERED_GEOMETRY_TYPE
from scoreatlas.storage.scratch import stage
from scoreatlas.tasks import batch_udf

MIN_RING_LOCATIONS = 3


def _find_junctions(features: DataFrame) -> DataFrame:
    """Return the coordinates that do not always lie between the same two distinct adjacent points."""
    deduplicated_sql = "transform(flatten(geometry), ring -> filter(ring, (p, i) -> NOT p <=> get(ring, i + 1)))"
    rings = features.selectExpr(f"explode({deduplicated_sql}) AS point").selectExpr(
        "point", "array_prepend(point, NULL) AS a", "slice(point, 2, size(point)) AS b"
    )
    vertices = (
        rings.selectExpr("inline(arrays_zip(a, point, b))")
        .filter("point IS NOT NULL")
        .select("point.*", "a", "b")
    )
    neighbour_coords = [
        f"{func}(a, b).{axis}" for func in ("least", "greatest") for axis in "xy"
    ]
    neighbours_differ_sql = " OR ".join(
        f"min({coord}) <> max({coord})" for coord in neighbour_coords
    )
    is_junction = F.expr(
        f"bool_or(a IS NULL OR b IS NULL OR a = b) OR {neighbours_differ_sql} AS anchor"
    )
    return vertices.groupBy("x", "y").agg(is_junction).filter("anchor").drop("anchor")


def _with_positions(
    features: DataFrame, locations: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the indices of each feature's flattened points that match one of ``locations``."""
    points = features.select(
        key, F.expr("posexplode(flatten(flatten(geometry))) AS (position, point)")
    )
    matched = points.select(key, "position", "point.*").join(
        locations, ["x", "y"], "left_semi"
    )
    return features.join(
        matched.groupBy(key).agg(F.collect_list("position").alias(output_col)),
        key,
        "left",
    )


def _positions_to_mask(rings: Rings, positions: pa.Array) -> np.ndarray:
    mask = np.zeros(len(rings.points), dtype=bool)
    mask[
        rings.point_offsets[positions.value_parent_indices().to_numpy()]
        + positions.flatten().to_numpy()
    ] = True
    return mask


def _extend_mask_to_duplicates(rings: Rings, keep_mask: np.ndarray) -> np.ndarray:
    """Extend the mask to a whole run of consecutive duplicate points if any of them is retained."""
    run_ids = np.cumsum(np.diff(rings.points, prepend=np.nan) != 0)
    return (np.bincount(run_ids, keep_mask) > 0)[run_ids]


def _flag_collapsed_rings(rings: Rings, keep_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the points in rings that retain too few distinct coordinates."""
    indices = np.flatnonzero(keep_mask)
    indices = indices[np.lexsort((rings.points[indices], rings.ring[indices]))]
    is_first = np.zeros(len(keep_mask), dtype=bool)
    is_first[indices] = (np.diff(rings.points[indices], prepend=np.nan) != 0) | (
        np.diff(rings.ring[indices], prepend=-1) != 0
    )
    return (
        np.diff(sizes_to_offsets(is_first)[rings.ring_offsets]) < MIN_RING_LOCATIONS
    )[rings.ring]


def simplify_shared_borders(
    features: DataFrame, tolerance: float, key: str = "fid"
) -> DataFrame:
    """Simplify all features consistently, so each coordinate is either retained or dropped everywhere.

    A ring that would collapse retains extra support points (the ``props`` column). Like junctions,
    these are joined back to all features, because neighbouring rings must retain them too.
    """

    def find_support_points(geometry: pa.Array, junctions: pa.Array) -> pa.Array:
        rings = Rings.from_arrow(geometry)
        keep_mask = initial_mask = refine(
            rings.points, _positions_to_mask(rings, junctions), tolerance
        )
        while (collapsed := _flag_collapsed_rings(rings, keep_mask) & ~keep_mask).any():
            keep_mask = _extend_mask_to_duplicates(
                rings, split_at_farthest_points(rings.points, keep_mask, collapsed)
            )
        return rings.numbered(keep_mask & ~initial_mask)

    def simplify_batch(
        geometry: pa.Array, junctions: pa.Array, support_points: pa.Array
    ) -> pa.Array:
        rings = Rings.from_arrow(geometry)
        keep_mask = refine(
            rings.points, _positions_to_mask(rings, junctions), tolerance
        ) | _positions_to_mask(rings, support_points)
        return rings.numbered(
            _extend_mask_to_duplicates(
                rings, refine(rings.points, keep_mask, tolerance)
            )
        )

    with_junctions = stage(
        _with_positions(features, _find_junctions(features), key, "anchors").withColumn(
            "own_props",
            batch_udf(find_support_points, NUMBERED_GEOMETRY_TYPE)(
                "geometry", "anchors"
            ),
        )
    )
    support_points = (
        with_junctions.selectExpr("inline(flatten(flatten(own_props)))")
        .select("x", "y")
        .distinct()
    )
    with_support_points = _with_positions(
        with_junctions.drop("own_props"), support_points, key, "props"
    )
    simplified = batch_udf(simplify_batch, NUMBERED_GEOMETRY_TYPE)(
        "geometry", "anchors", "props"
    )
    return with_support_points.withColumn("geometry", simplified).select(
        *features.columns
    )
