"""Web Mercator projection onto a unit square with its origin in the north-west."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LATITUDE = 85.0511287798
TILE_PIXELS = 256


def unit_x_sql(longitude: str) -> str:
    """Return SQL that projects a longitude to x, from 0 (west) to 1 (east)."""
    return f"(({longitude} + 180) / 360)"


def unit_y_sql(latitude: str) -> str:
    """Return SQL that projects a latitude to y, from 0 (north) to 1 (south). Polar latitudes are clamped."""
    clamped = f"greatest(least({latitude}, {MAX_LATITUDE}D), -{MAX_LATITUDE}D)"
    return f"((1 - asinh(tan(radians({clamped}))) / pi()) / 2)"


def to_unit_square(geometry: str = "geometry") -> Column:
    """Project each point of a geometry from degrees onto the unit square."""
    point = f"named_struct('x', {unit_x_sql('p.x')}, 'y', {unit_y_sql('p.y')})"
    return F.expr(
        f"transform({geometry}, polygon -> transform(polygon, ring -> transform(ring, p -> {point})))"
    )


def tile_number_sql(position: str, zoom: str = "zoom") -> str:
    """Return SQL for the tile column or row that contains a position on the unit square."""
    n_tiles = f"shiftleft(1, {zoom})"
    return f"int(greatest(least(floor({position} * {n_tiles}), {n_tiles} - 1), 0))"
