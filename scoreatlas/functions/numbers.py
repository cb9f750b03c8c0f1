"""Rounding and number formatting for display."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The low-order bits of a floating-point mean depend on summation order. Treating near ties as ties
# makes the displayed value independent of partitioning.
TIE_TOLERANCE = 1e-9


def round_score(column: str, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with ties to even, so 712.25 gives 712.2 and 512.35 gives 512.4."""
    scale = 10**digits
    scaled = f"(`{column}` * {scale}D)"
    nearest_half = f"(rint({scaled} * 2) / 2)"
    snapped = f"IF(abs({scaled} - {nearest_half}) <= {TIE_TOLERANCE * scale}D, {nearest_half}, {scaled})"
    return F.expr(
        f"IF(abs({scaled}) < 1e15, rint({snapped}) / {scale} + 0D, `{column}`)"
    )


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of ``columns``, summed in the given order, or null if any is null."""
    return F.expr(
        f"({' + '.join(f'`{column}`' for column in columns)}) / {len(columns)}"
    )


def format_decimal(value: Column) -> Column:
    """Format a number without an exponent, thousands separator or trailing zeros, e.g. 560 or 712.2."""
    return F.call_function("format_number", value, F.lit("0." + "#" * 30))
