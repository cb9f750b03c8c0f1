"""Colour ramps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreatlas.functions.numbers import TIE_TOLERANCE

# Evenly spaced colours of the magma colour map, reversed so that high values are dark.
REVERSED_MAGMA = ("#FCFDBF", "#FE9F6D", "#DE4968", "#8C2981", "#3B0F70", "#000004")
MISSING_FILL = "#808080"


def ramp_color(
    position: str, anchors: Sequence[str] = REVERSED_MAGMA, missing: str = MISSING_FILL
) -> Column:
    """Return the ``#RRGGBB`` colour at a position in [0, 1], linearly interpolated between the two nearest anchors."""
    if len(anchors) < 2:
        raise ValueError("A colour ramp needs at least two anchors")
    scaled = f"(`{position}` * {len(anchors) - 1})"
    lower_index = f"int(least(floor({scaled}), {len(anchors) - 2}))"

    def lerp_sql(levels: Sequence[int]) -> str:
        low, high = (
            f"array{tuple(levels)}[{lower_index} + {offset}]" for offset in (0, 1)
        )
        level = f"floor({low} + ({high} - {low}) * ({scaled} - {lower_index}) + {0.5 + TIE_TOLERANCE}D)"
        return f"lpad(hex({level}), 2, '0')"

    red, green, blue = zip(
        *(bytes.fromhex(anchor.removeprefix("#")) for anchor in anchors)
    )
    return F.coalesce(
        F.expr(f"concat('#', {lerp_sql(red)}, {lerp_sql(green)}, {lerp_sql(blue)})"),
        F.lit(missing),
    )
