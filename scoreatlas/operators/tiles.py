"""Index features by web map tile and clip their geometry to those tiles."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.functions.geometry import GEOMETRY_TYPE, get_coordinates, count_points
from scoreatlas.functions.mercator import (
    TILE_PIXELS,
    tile_number_sql,
    to_unit_square,
    unit_x_sql,
    unit_y_sql,
)
from scoreatlas.kernels.clipping import clip_to_band, normalize_tile_rings
from scoreatlas.kernels.rings import Rings
from scoreatlas.kernels.thinning import refine
from scoreatlas.operators.measures import with_bounding_box
from scoreatlas.operators.simplify import ZOOMS
from scoreatlas.operators.vertices import attribute_columns
from scoreatlas.tasks import batch_udf

# Tile side length and clipping buffer, in tile units. The buffer lets strokes join across tile edges.
TILE_EXTENT = 4096
TILE_BUFFER = 64
_UNITS_PER_PIXEL = TILE_EXTENT // TILE_PIXELS

TILE_KEYS = ("zoom", "tile_x", "tile_y")


def build_tile_index(features: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Return one row per zoom level, feature and tile that intersects the feature's bounding box."""

    def explode_tiles_sql(min_coord: str, max_coord: str) -> str:
        return f"explode(sequence({tile_number_sql(min_coord)}, {tile_number_sql(max_coord)}))"

    return (
        with_bounding_box(features.filter(count_points() > 0))
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumn(
            "tile_x",
            F.expr(explode_tiles_sql(unit_x_sql("x_min"), unit_x_sql("x_max"))),
        )
        .withColumn(
            "tile_y",
            F.expr(explode_tiles_sql(unit_y_sql("y_max"), unit_y_sql("y_min"))),
        )
        .select(*TILE_KEYS, *attribute_columns(features))
    )


def _explode_zoom_levels(
    features: DataFrame, tolerance_px: float, zooms: Sequence[int]
) -> DataFrame:
    """Explode features by ``zoom`` and simplify them, in tile units from the world's north-west corner."""

    def simplify_batch(geometry: pa.Array, zoom: pa.Array) -> pa.Array:
        rings = Rings.from_arrow(geometry)
        points = rings.points * (TILE_EXTENT * 2.0 ** zoom.to_numpy())[rings.feature]
        keep_mask = refine(points, rings.ends(), tolerance_px * _UNITS_PER_PIXEL)
        return normalize_tile_rings(
            rings.with_points(points[keep_mask], keep_mask)
        ).to_arrow()

    x, y = (f"p.{axis} * shiftleft({TILE_EXTENT}L, zoom)" for axis in "xy")
    corner_offsets = (
        (0, 0),
        (_UNITS_PER_PIXEL, 0),
        (_UNITS_PER_PIXEL, _UNITS_PER_PIXEL),
        (0, _UNITS_PER_PIXEL),
    )
    corners_sql = ", ".join(
        f"({x} + {dx} AS x, {y} + {dy} AS y)" for dx, dy in corner_offsets
    )
    fallback_pixel = F.expr(
        f"transform(slice(flatten(flatten(geometry)), 1, 1), p -> array(array({corners_sql})))"
    )
    return (
        features.filter(count_points() > 0)
        .withColumn("geometry", to_unit_square())
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumn(
            "thinned", batch_udf(simplify_batch, GEOMETRY_TYPE)("geometry", "zoom")
        )
        .withColumn(
            "geometry",
            F.when(count_points("thinned") > 0, F.col("thinned")).otherwise(
                fallback_pixel
            ),
        )
        .drop("thinned")
    )


def _clip_along_axis(features: DataFrame, axis: str) -> DataFrame:
    """Explode features by the tile columns or rows they overlap, clipping to each in tile-local coordinates."""

    def clip_batch(geometry: pa.Array, tile: pa.Array) -> pa.Array:
        rings = Rings.from_arrow(geometry)
        tile_origin = (tile.to_numpy() * float(TILE_EXTENT))[rings.feature] * (
            1 if axis == "x" else 1j
        )
        local_rings = rings.with_points(rings.points - tile_origin)
        return normalize_tile_rings(
            clip_to_band(local_rings, axis, -TILE_BUFFER, TILE_EXTENT + TILE_BUFFER)
        ).to_arrow()

    min_tile = F.greatest(
        F.floor((F.array_min(get_coordinates(axis)) - TILE_BUFFER) / TILE_EXTENT),
        F.lit(0),
    )
    max_tile = F.least(
        F.floor((F.array_max(get_coordinates(axis)) + TILE_BUFFER) / TILE_EXTENT),
        F.expr("(1 << zoom) - 1"),
    )
    return (
        features.withColumn(
            f"tile_{axis}",
            F.explode(F.sequence(min_tile.cast("int"), max_tile.cast("int"))),
        )
        .withColumn(
            "geometry", batch_udf(clip_batch, GEOMETRY_TYPE)("geometry", f"tile_{axis}")
        )
        .filter(count_points() > 0)
    )


def clip_to_tiles(
    features: DataFrame, tolerance_px: float, zooms: Sequence[int] = ZOOMS
) -> DataFrame:
    """Return one row per tile and feature in it, simplified to ``tolerance_px`` and clipped, without a shuffle.

    Coordinates are whole tile units from the tile's north-west corner. Rings are open, or empty if collapsed
    or clipped away. Exterior rings have positive area and holes have negative area. A feature that would
    collapse during simplification is drawn as one pixel, so every feature appears at every zoom level.
    """
    clipped = _clip_along_axis(
        _clip_along_axis(_explode_zoom_levels(features, tolerance_px, zooms), "x"), "y"
    )
    return clipped.select(*TILE_KEYS, *attribute_columns(features), "geometry")
