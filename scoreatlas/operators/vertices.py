"""Conversions between nested geometry and flat tables of rings, points and segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.functions.geometry import closed_sql, path_length
from scoreatlas.operators.ranking import with_running_totals

POSITION_COLUMNS = ("polygon_no", "ring_no", "point_no")
SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")
# True if the segment from a to b points north, or east when horizontal.
IS_NORTHWARD = "a.y < b.y OR (a.y = b.y AND a.x < b.x)"


def attribute_columns(features: DataFrame) -> list[str]:
    """Return all column names except ``geometry``."""
    return [column for column in features.columns if column != "geometry"]


def explode_rings(features: DataFrame) -> DataFrame:
    """Return one row per ring with the attributes, 1-based ``polygon_no`` and ``ring_no``, and ``ring``."""
    attribute_cols = attribute_columns(features)
    return (
        features.select(
            *attribute_cols, F.expr("posexplode(geometry) AS (polygon_no, polygon)")
        )
        .select(
            *attribute_cols,
            "polygon_no",
            F.expr("posexplode(polygon) AS (ring_no, ring)"),
        )
        .withColumns(
            {"polygon_no": F.expr("polygon_no + 1"), "ring_no": F.expr("ring_no + 1")}
        )
    )


def _explode_ring_points(rings: DataFrame) -> DataFrame:
    other_cols = [column for column in rings.columns if column != "ring"]
    fields = rings.schema["ring"].dataType.elementType.names
    points = rings.select(*other_cols, F.expr("posexplode(ring) AS (position, point)"))
    point_no = F.expr(
        "point.point_no" if "point_no" in fields else "position + 1"
    ).alias("point_no")
    return points.select(
        *other_cols,
        point_no,
        *[f"point.{field}" for field in fields if field != "point_no"],
    )


def explode_points(features: DataFrame) -> DataFrame:
    """Return one row per point with the attributes, position columns, ``x`` and ``y``.

    Points of a simplified geometry keep their original ``point_no``.
    """
    return _explode_ring_points(explode_rings(features))


def explode_vertices(features: DataFrame, key_col: str = "fid") -> DataFrame:
    """Build the vertex table that plotting tools use to draw polygons.

    Extends :func:`explode_points` with a ``hole`` flag, ``piece`` (the ring's number within its
    feature) and ``ring_group`` (a ring ID that is unique across features).
    """
    ring_offsets_sql = "aggregate(geometry, array(0), (sums, p) -> array_append(sums, element_at(sums, -1) + size(p)))"
    rings = (
        explode_rings(features.withColumn("rings_before", F.expr(ring_offsets_sql)))
        .withColumns(
            {
                "hole": F.expr("ring_no > 1"),
                "piece": F.expr("rings_before[polygon_no - 1] + ring_no"),
            }
        )
        .withColumn("ring_group", F.concat_ws(".", key_col, "piece"))
        .drop("rings_before")
    )
    other_cols = [column for column in attribute_columns(features) if column != key_col]
    return _explode_ring_points(rings).select(
        key_col, *POSITION_COLUMNS, "x", "y", "hole", "piece", "ring_group", *other_cols
    )


def explode_segments(features: DataFrame) -> DataFrame:
    """Return one row per segment of non-zero length, treating open rings as closed.

    Segments are oriented northwards from (``x1``, ``y1``) to (``x2``, ``y2``), or eastwards when
    horizontal, so features that share a border produce identical segment coordinates.
    """
    attribute_cols = attribute_columns(features)
    rings = features.select(
        *attribute_cols, F.expr("explode(flatten(geometry)) AS ring")
    ).filter("size(ring) > 1")
    next_points = F.expr(
        "concat(slice(ring, 2, size(ring) - 1), slice(ring, 1, 1)) AS b"
    )
    pairs = rings.select(*attribute_cols, F.col("ring").alias("a"), next_points)
    return orient_segments(
        pairs.select(*attribute_cols, F.expr("inline(arrays_zip(a, b))"))
    )


def orient_segments(endpoints: DataFrame) -> DataFrame:
    """Convert points ``a`` and ``b`` to the columns of :func:`explode_segments`, dropping zero-length segments."""
    start_cols = {
        f"{axis}1": F.expr(f"IF({IS_NORTHWARD}, a.{axis}, b.{axis})") for axis in "xy"
    }
    end_cols = {
        f"{axis}2": F.expr(f"IF({IS_NORTHWARD}, b.{axis}, a.{axis})") for axis in "xy"
    }
    return (
        endpoints.filter("a.x <> b.x OR a.y <> b.y")
        .withColumns(start_cols | end_cols)
        .drop("a", "b")
    )


def extract_boundary_lines(features: DataFrame) -> DataFrame:
    """Return each non-empty ring as a closed ``outline`` path with its ``n_points`` and ``length_deg``."""
    outlines = (
        explode_rings(features)
        .filter("size(ring) > 0")
        .withColumn("outline", F.expr(closed_sql("ring")))
    )
    return outlines.select(
        *attribute_columns(features),
        "polygon_no",
        "ring_no",
        F.size("outline").alias("n_points"),
        path_length("outline").alias("length_deg"),
        "outline",
    )


def join_vertex_attributes(
    vertices: DataFrame, attributes: DataFrame, join_keys: Sequence[str] = ("fid",)
) -> DataFrame:
    """Left join feature attributes onto an existing vertex table."""
    return vertices.join(attributes, list(join_keys), "left")


def replace_geometry(
    features: DataFrame, geometries: DataFrame, join_keys: Sequence[str] = ("fid",)
) -> DataFrame:
    """Replace each feature's geometry with its match in ``geometries``, or null if there is no match."""
    joined = features.drop("geometry").join(
        geometries.select(*join_keys, "geometry"), list(join_keys), "left"
    )
    return joined.select(*attribute_columns(features), "geometry")


def assign_feature_ids(features: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``feature_id``, the 1-based row number as a string, ordered by ``order_cols`` with nulls last."""
    numbered = with_running_totals(
        features, by=[], order=[F.asc_nulls_last(column) for column in order_cols]
    )
    return numbered.select(
        *features.columns, F.expr("string(rows_before + 1) AS feature_id")
    )


def collect_region_parts(
    features: DataFrame, region_col: str, key_col: str = "fid", keep: Sequence[str] = ()
) -> DataFrame:
    """Collect the polygons of each region code into one multipolygon, in ascending ``key_col`` order.

    Columns in ``keep`` take their first non-null value. Each region must fit in a single row. If a
    region may be too large, skip this step: the other operators accept unmerged features.
    """
    first_value_aggs = [
        F.expr(
            f"min_by(`{name}`, `{key_col}`) FILTER (WHERE `{name}` IS NOT NULL)"
        ).alias(name)
        for name in keep
    ]
    parts_agg = F.expr(
        f"collect_list(struct(`{key_col}`, geometry)) FILTER (WHERE size(geometry) > 0) AS parts"
    )
    grouped = (
        features.dropna(subset=region_col)
        .groupBy(region_col)
        .agg(*first_value_aggs, F.count("*").alias("n_features"), parts_agg)
    )
    merged = grouped.withColumn(
        "geometry", F.expr("flatten(sort_array(parts).geometry)")
    )
    return merged.select(
        region_col,
        *keep,
        "n_features",
        F.size("geometry").alias("n_polygons"),
        "geometry",
    )
