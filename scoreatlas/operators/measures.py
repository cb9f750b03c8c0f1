"""Feature extents, areas and centroids, and projection onto a canvas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.functions.geometry import (
    NEGLIGIBLE_AREA,
    area_moment_sql,
    get_coordinates,
    count_points,
    signed_area_sql,
)
from scoreatlas.operators.vertices import attribute_columns, explode_points

BBOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")


def with_bounding_box(features: DataFrame) -> DataFrame:
    """Add bounding box columns, which are null for features with no points."""
    bound_funcs = {"min": F.array_min, "max": F.array_max}
    return features.withColumns(
        {
            f"{axis}_{bound}": func(get_coordinates(axis))
            for bound, func in bound_funcs.items()
            for axis in "xy"
        }
    )


def compute_feature_extents(features: DataFrame) -> DataFrame:
    """Replace each feature's geometry with its ``n_points`` and bounding box."""
    return with_bounding_box(features.withColumn("n_points", count_points())).drop(
        "geometry"
    )


def compute_spatial_extent(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_points`` and the bounding box per group, or over all features if ``by`` is empty."""
    bbox_aggs = [
        F.expr(f"{column[-3:]}({column}) AS {column}") for column in BBOX_COLUMNS
    ]
    return (
        compute_feature_extents(features)
        .groupBy(*by)
        .agg(F.expr("coalesce(sum(n_points), 0) AS n_points"), *bbox_aggs)
    )


def project_equal_aspect(features: DataFrame, size: float = 1000.0) -> DataFrame:
    """Project each point to (``px``, ``py``) on a canvas whose longer side is ``size``, preserving aspect ratio."""
    scale = f"coalesce(try_divide({size}D, greatest(x_max - x_min, y_max - y_min)), 0)"
    canvas = (
        compute_spatial_extent(features)
        .selectExpr(f"struct(x_min, y_min, {scale} AS scale)")
        .scalar()
    )
    points = explode_points(features.withColumn("canvas", canvas))
    projected = {
        f"p{axis}": F.expr(f"({axis} - canvas.{axis}_min) * canvas.scale")
        for axis in "xy"
    }
    return points.withColumns(projected).drop("canvas", "x", "y")


def compute_area_and_centroid(features: DataFrame) -> DataFrame:
    """Replace each feature's geometry with its ``area_deg2`` and centroid. Holes are subtracted."""
    ring_sql = f"""named_struct(
        'area', {signed_area_sql("ring")}, 'role', IF(place = 0, 1, -1), 'origin', get(ring, 0),
        'x', {area_moment_sql("ring", "x")}, 'y', {area_moment_sql("ring", "y")})"""
    rings_sql = f"""filter(
        flatten(transform(geometry, polygon -> transform(polygon, (ring, place) -> {ring_sql}))),
        r -> abs(r.area) >= {NEGLIGIBLE_AREA})"""
    totals_sql = f"""aggregate({rings_sql}, named_struct('area', 0D, 'x', 0D, 'y', 0D), (total, r) -> named_struct(
        'area', total.area + r.role * abs(r.area),
        'x', total.x + r.role * abs(r.area) * (r.origin.x + r.x / r.area),
        'y', total.y + r.role * abs(r.area) * (r.origin.y + r.y / r.area)))"""
    centroid_cols = [
        F.expr(
            f"IF(totals.area >= {NEGLIGIBLE_AREA}, totals.{axis} / totals.area, NULL) AS centroid_{axis}"
        )
        for axis in "xy"
    ]
    return features.withColumn("totals", F.expr(totals_sql)).select(
        *attribute_columns(features),
        F.expr("coalesce(totals.area, 0) AS area_deg2"),
        *centroid_cols,
    )
