"""Axis labels and popups for maps. The display text is in Portuguese."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreatlas.exam import COMPOSITE_SCORE, HEAD_COUNT
from scoreatlas.functions.numbers import format_decimal

# Popup captions and the placeholder for missing values.
CITY_CAPTION = "Cidade"
STATE_CAPTION = "Estado"
SCORE_CAPTION = "Média das notas"
COUNT_CAPTION = "nº de provas analisadas"
MISSING = "NA"


def _format_degree_label(column: str, positive: str, negative: str) -> Column:
    degrees = F.col(column).try_cast("double")
    suffix = F.when(degrees > 0, positive).when(degrees < 0, negative).otherwise("°")
    return F.concat(format_decimal(F.abs(degrees)), suffix)


def lon_label(column: str, east: str = "° E", west: str = "° O") -> Column:
    """Format a longitude as ``50° O``, ``10° E`` or ``0°``."""
    return _format_degree_label(column, east, west)


def lat_label(column: str, north: str = "° N", south: str = "° S") -> Column:
    """Format a latitude as ``20° S``, ``5° N`` or ``0°``."""
    return _format_degree_label(column, north, south)


def escape_html(column: str) -> Column:
    """Escape a string column for use between HTML tags."""
    return F.expr(
        f"replace(replace(replace(`{column}`, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


def build_popup(lines: Sequence[tuple[str, Column]]) -> Column:
    """Build popup HTML with one line per (caption, text) pair. The result is never null."""
    return F.concat_ws(
        "<br>",
        *[
            F.concat(
                F.lit(f"<strong>{caption}: </strong>"), F.coalesce(text, F.lit(MISSING))
            )
            for caption, text in lines
        ],
    )


def _format_metrics(score: str, count: str) -> list[tuple[str, Column]]:
    return [
        (SCORE_CAPTION, format_decimal(F.col(score))),
        (COUNT_CAPTION, F.col(count).cast("string")),
    ]


def build_city_popup(
    name: str = "nome",
    state: str = "sg_uf",
    score: str = COMPOSITE_SCORE,
    count: str = HEAD_COUNT,
) -> Column:
    """Build a popup with a city's name, state, composite score and candidate count."""
    return build_popup(
        [
            (CITY_CAPTION, escape_html(name)),
            (STATE_CAPTION, escape_html(state)),
            *_format_metrics(score, count),
        ]
    )


def build_state_popup(
    name: str = "nome", score: str = COMPOSITE_SCORE, count: str = HEAD_COUNT
) -> Column:
    """Build a popup with a state's name, composite score and candidate count."""
    return build_popup(
        [(STATE_CAPTION, escape_html(name)), *_format_metrics(score, count)]
    )
