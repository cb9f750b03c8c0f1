"""Colour scales, legends and grid lines, each fitted to the range of its own layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.functions.colors import REVERSED_MAGMA, ramp_color
from scoreatlas.functions.labels import lat_label, lon_label
from scoreatlas.functions.numbers import format_decimal
from scoreatlas.operators.measures import compute_spatial_extent

LEGEND_PREFIX = "   "
NUM_INTERVALS = 5


def compute_value_domain(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a column's ``domain_min`` and ``domain_max``, per group or globally."""
    return df.groupBy(*by).agg(
        F.min(value_col).alias("domain_min"), F.max(value_col).alias("domain_max")
    )


def _apply_color_ramp(
    df: DataFrame, value_col: str, anchors: Sequence[str]
) -> DataFrame:
    scaled_sql = f"""CASE
        WHEN `{value_col}` IS NULL THEN NULL
        WHEN domain_min = domain_max THEN 0.5D
        ELSE (`{value_col}` - domain_min) / (domain_max - domain_min)
    END"""
    return df.withColumn("scaled", F.expr(scaled_sql)).withColumn(
        "fill", ramp_color("scaled", anchors)
    )


def apply_color_scale(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    anchors: Sequence[str] = REVERSED_MAGMA,
) -> DataFrame:
    """Add the domain of ``value_col``, each row's min-max ``scaled`` value and its ``fill`` colour.

    Each ``by`` group has its own domain. ``df`` is read twice, so stage any expensive inputs first.
    """
    domains = compute_value_domain(df, value_col, by)
    if by:
        with_domain = df.join(domains, list(by), "left")
    else:
        domain = domains.selectExpr("struct(domain_min, domain_max)").scalar()
        with_domain = df.withColumn("domain", domain).select("*", "domain.*")
    return _apply_color_ramp(
        with_domain.select(*df.columns, "domain_min", "domain_max"), value_col, anchors
    )


def generate_nice_breaks(
    ranges: DataFrame, low: str, high: str, n_intervals: int = NUM_INTERVALS
) -> DataFrame:
    """Add ``break_no`` and ``break_value``, with one row per multiple of a round step within each range.

    The step is the smallest of 1, 2 or 5 times a power of ten that covers the range in ``n_intervals``.
    Values are built as decimal strings and parsed to avoid floating-point error, so 3 times 0.1 is 0.3.
    """
    span_sql = f"coalesce(double(try_cast({high} AS DECIMAL(37, 20)) - try_cast({low} AS DECIMAL(37, 20))), {high} - {low})"

    def to_double_sql(mantissa: str) -> str:
        return f"double(concat({mantissa}, 'E', exponent))"

    multiples_sql = f"sequence(floor({low} / {to_double_sql('digit')}), ceil({high} / {to_double_sql('digit')}))"
    breaks_sql = f"filter(transform({multiples_sql}, k -> {to_double_sql('k * digit')}), v -> v BETWEEN {low} AND {high})"
    return (
        ranges.filter(f"{low} IS NOT NULL")
        .withColumn("span", F.expr(span_sql))
        .withColumn("exponent", F.expr(f"floor(log10(span / {n_intervals}))"))
        .withColumn(
            "digit",
            F.expr(
                f"get(filter(array(1, 2, 5, 10), d -> {to_double_sql(f'd * {n_intervals}')} >= span), 0)"
            ),
        )
        .select(
            *ranges.columns,
            F.expr(
                f"posexplode(IF(span = 0, array({low}), {breaks_sql})) AS (break_no, break_value)"
            ),
        )
        .withColumn("break_no", F.expr("break_no + 1"))
    )


def build_legend_breaks(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    anchors: Sequence[str] = REVERSED_MAGMA,
) -> DataFrame:
    """Build the legend for :func:`apply_color_scale`: round values in the domain, with ``fill`` and ``break_label``."""
    breaks = generate_nice_breaks(
        compute_value_domain(df, value_col, by), "domain_min", "domain_max"
    )
    label = F.concat(F.lit(LEGEND_PREFIX), format_decimal(F.col("break_value"))).alias(
        "break_label"
    )
    return _apply_color_ramp(breaks, "break_value", anchors).select(
        *by, "break_no", "break_value", "fill", label
    )


def graticule(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate labelled grid lines at round longitudes and latitudes across the features' extent."""
    axes = F.expr(
        "stack(2, 'lon', x_min, x_max, 'lat', y_min, y_max) AS (axis, low, high)"
    )
    lines = generate_nice_breaks(
        compute_spatial_extent(features, by).select(*by, axes), "low", "high"
    )
    label = F.when(F.col("axis") == "lon", lon_label("break_value")).otherwise(
        lat_label("break_value")
    )
    return lines.select(
        *by,
        "axis",
        F.expr("break_no AS line_no"),
        F.expr("break_value AS coordinate"),
        label.alias("line_label"),
    )
