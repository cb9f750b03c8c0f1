"""Export features as newline-delimited GeoJSON (RFC 7946) using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreatlas.functions.geometry import closed_sql, signed_area_sql
from scoreatlas.storage.versions import new_version

_GEOMETRY_KEY = ',"geometry":'


def to_geojson_coordinates(geometry: str = "geometry") -> Column:
    """Convert a geometry column to MultiPolygon coordinates.

    Rings are closed, with outer rings oriented counter-clockwise and holes clockwise. Degenerate rings
    (fewer than four points once closed) are dropped. Dropping an outer ring also drops its holes.
    """
    closed_polygons = f"transform({geometry}, polygon -> transform(polygon, ring -> {closed_sql('ring')}))"
    oriented_ring = (
        f"IF({signed_area_sql('ring')} * IF(place = 0, 1, -1) < 0, reverse(ring), ring)"
    )
    return F.expr(f"""transform(
            filter({closed_polygons}, polygon -> size(get(polygon, 0)) >= 4),
            polygon -> transform(
                filter(polygon, ring -> size(ring) >= 4),
                (ring, place) -> transform({oriented_ring}, p -> array(p.x, p.y))))""")


def to_geojson_lines(features: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Serialize features to a single JSON column, ``feature``. Features without polygons get a null geometry."""
    geometry = "IF(size(coordinates) > 0, named_struct('type', 'MultiPolygon', 'coordinates', coordinates), NULL)"
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*properties).alias("properties"),
        F.expr(geometry).alias("geometry"),
    )
    with_coordinates = features.withColumn("coordinates", to_geojson_coordinates())
    return with_coordinates.select(
        F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    )


def read_geojson(
    spark: SparkSession, path: str, properties_schema: StructType
) -> DataFrame:
    """Read exported GeoJSON lines into property columns, ``n_polygons``, ``n_points`` and the raw ``feature`` text."""
    # Geometry is the last field on each line. Count its parts by their bracket separators to avoid parsing coordinates.
    lines = spark.read.text(path).withColumn(
        "geometry", F.substring_index("value", _GEOMETRY_KEY, -1)
    )
    json_without_geometry = F.concat(
        F.expr(f"left(value, length(value) - length(geometry) - {len(_GEOMETRY_KEY)})"),
        F.lit("}"),
    )

    def count_parts(separator: str) -> Column:
        separator_count = f"(octet_length(geometry) - octet_length(replace(geometry, '{separator}'))) DIV {len(separator)}"
        return F.expr(f"IF(startswith(geometry, 'null'), 0, {separator_count} + 1)")

    return lines.withColumn(
        "parsed",
        F.from_json(
            json_without_geometry, StructType().add("properties", properties_schema)
        ),
    ).select(
        "parsed.properties.*",
        count_parts("]]],[[[").cast("int").alias("n_polygons"),
        count_parts("],[").alias("n_points"),
        F.col("value").alias("feature"),
    )


def write_geojson(
    features: DataFrame, path: str, properties: Sequence[str]
) -> DataFrame:
    """Write UTF-8 GeoJSON lines to ``path``, which must not exist, and read them back with :func:`read_geojson`."""
    to_geojson_lines(features, properties).write.text(path)
    return read_geojson(
        features.sparkSession, path, features.select(*properties).schema
    )


def export_geojson(
    features: DataFrame, folder: str, layer: str, properties: Sequence[str]
) -> DataFrame:
    """Export a layer to its own folder, replacing the previous version."""
    with new_version(f"{folder}/{layer}") as path:
        return write_geojson(features, path, properties)
