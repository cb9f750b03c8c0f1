"""Simplify boundaries to the resolution of a map.

Simplified geometry retains every polygon and ring, and each point records its original position in
``point_no``. :func:`strip_point_metadata` removes that field.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.functions.mercator import TILE_PIXELS, to_unit_square
from scoreatlas.kernels.rings import Rings
from scoreatlas.kernels.thinning import refine, simplify_preserving_topology
from scoreatlas.operators.vertices import (
    POSITION_COLUMNS,
    attribute_columns,
    explode_points,
)
from scoreatlas.tasks import batch_udf

# Simplification tolerances in degrees for static and interactive maps, and the interactive zoom levels.
STATIC_TOLERANCE = 0.025
INTERACTIVE_TOLERANCE = 0.008
ZOOMS = (4, 5, 6, 7, 8)

# Simplification tolerances in screen pixels for cities and states at each zoom level.
CITY_TOLERANCE_PX = 0.9
STATE_TOLERANCE_PX = 0.5

NUMBERED_GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double,point_no:int>>>>"


def simplify_boundaries(
    features: DataFrame, tolerance: float, preserve_topology: bool = True
) -> DataFrame:
    """Simplify features independently, without a shuffle. Dropped points lie within ``tolerance`` of the result.

    With ``preserve_topology``, rings retain at least four points, and a feature without self-crossings gains
    none and keeps the nesting of its holes and islands. Borders shared with neighbours may still diverge.
    """

    def simplify_batch(geometry: pa.Array) -> pa.Array:
        rings = Rings.from_arrow(geometry)
        if preserve_topology:
            return rings.numbered(simplify_preserving_topology(rings, tolerance))
        return rings.numbered(refine(rings.points, rings.ends(), tolerance))

    return features.withColumn(
        "geometry", batch_udf(simplify_batch, NUMBERED_GEOMETRY_TYPE)("geometry")
    )


def strip_point_metadata(features: DataFrame) -> DataFrame:
    """Drop all point fields except ``x`` and ``y`` from simplified geometry."""
    xy_only_sql = "transform(geometry, polygon -> transform(polygon, ring -> transform(ring, p -> struct(p.x, p.y))))"
    return features.withColumn("geometry", F.expr(xy_only_sql))


def _with_min_zoom(
    features: DataFrame, tolerance_px: float, zooms: Sequence[int]
) -> DataFrame:
    """Project features onto the Web Mercator unit square and tag each point with its ``min_zoom``.

    At each zoom level, points with ``min_zoom <= zoom`` approximate the feature to within ``tolerance_px``.
    Each level only adds points to the previous one, so one copy of the geometry serves all levels.
    """

    def assign_min_zoom(geometry: pa.Array) -> pa.Array:
        rings = Rings.from_arrow(geometry)
        keep_mask = rings.ends()
        min_zoom = np.full(len(keep_mask), min(zooms), dtype=np.int32)
        for zoom in sorted(zooms):
            refined_mask = refine(
                rings.points, keep_mask, tolerance_px / (TILE_PIXELS << zoom)
            )
            min_zoom[refined_mask & ~keep_mask] = zoom
            keep_mask = refined_mask
        return rings.numbered(keep_mask, min_zoom=min_zoom)

    min_zoom_udf = batch_udf(
        assign_min_zoom,
        "array<array<array<struct<x:double,y:double,point_no:int,min_zoom:int>>>>",
    )
    return features.withColumn("geometry", min_zoom_udf(to_unit_square()))


def project_zoom_levels(
    features: DataFrame, tolerance_px: float, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Return the points visible at each ``zoom``, with Web Mercator pixel coordinates ``px`` and ``py``."""
    points = explode_points(_with_min_zoom(features, tolerance_px, zooms))
    visible_points = points.withColumn("zoom", F.explode(F.lit(list(zooms)))).filter(
        "zoom >= min_zoom"
    )
    pixel_coords = [
        F.expr(f"{axis} * shiftleft({TILE_PIXELS}L, zoom) AS p{axis}") for axis in "xy"
    ]
    return visible_points.select(
        "zoom", *attribute_columns(features), *POSITION_COLUMNS, *pixel_coords
    )
