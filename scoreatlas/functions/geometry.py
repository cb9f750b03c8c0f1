"""Expressions over geometry stored as nested arrays of polygons, rings and points.

The first ring of a polygon is its exterior and the others are holes. Coordinates are planar.
Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RING_TYPE = "array<struct<x:double,y:double>>"
GEOMETRY_TYPE = f"array<array<{RING_TYPE}>>"

# Below this area, in square degrees, a ring's winding order and centroid are unreliable.
NEGLIGIBLE_AREA = 1e-10


def count_points(geometry: str = "geometry") -> Column:
    """Return the number of points in a geometry, or 0 if it is null."""
    return F.expr(
        f"coalesce(aggregate(flatten({geometry}), 0L, (n, ring) -> n + size(ring)), 0L)"
    )


def get_coordinates(axis: str, geometry: str = "geometry") -> Column:
    """Return all ``x`` or all ``y`` values of a geometry, in stored order."""
    return F.expr(f"flatten(flatten({geometry})).{axis}")


def get_first_point(geometry: str = "geometry") -> Column:
    """Return the first point of a geometry, or null if it has none."""
    return F.expr(f"get(flatten(flatten({geometry})), 0)")


def is_open_sql(ring: str) -> str:
    """Return SQL that checks whether a ring's first and last points differ."""
    first = f"get({ring}, 0)"
    last = f"try_element_at({ring}, -1)"
    return f"(size({ring}) > 0 AND ({first}.x <> {last}.x OR {first}.y <> {last}.y))"


def closed_sql(ring: str) -> str:
    """Return SQL that closes an open ring by appending its first point."""
    return f"IF({is_open_sql(ring)}, concat({ring}, slice({ring}, 1, 1)), {ring})"


def _shoelace_sql(ring: str, factor: str) -> str:
    # Use a fan triangulation from the first point. Coordinates relative to that point preserve precision
    # for small rings far from the origin, and open rings are closed implicitly.
    cross = (
        f"({ring}[i].x - {ring}[0].x) * ({ring}[i + 1].y - {ring}[0].y)"
        f" - ({ring}[i + 1].x - {ring}[0].x) * ({ring}[i].y - {ring}[0].y)"
    )
    total = f"aggregate(sequence(1, size({ring}) - 2), 0D, (total, i) -> total + ({cross}) * {factor})"
    return f"IF(size({ring}) < 3, 0D, {total})"


def signed_area_sql(ring: str) -> str:
    """Return SQL for a ring's signed area, which is positive for counter-clockwise rings."""
    return _shoelace_sql(ring, "0.5D")


def area_moment_sql(ring: str, axis: str) -> str:
    """Return SQL for the signed area times the centroid's offset from the first point along ``axis``."""
    origin = f"{ring}[0].{axis}"
    return _shoelace_sql(
        ring, f"(({ring}[i].{axis} - {origin}) + ({ring}[i + 1].{axis} - {origin})) / 6"
    )


def path_length(path: str) -> Column:
    """Return the sum of the distances between a path's consecutive points."""
    segment_length = (
        f"hypot({path}[i].x - {path}[i - 1].x, {path}[i].y - {path}[i - 1].y)"
    )
    total = f"aggregate(sequence(1, size({path}) - 1), 0D, (total, i) -> total + {segment_length})"
    return F.expr(f"IF(size({path}) < 2, 0D, {total})")
