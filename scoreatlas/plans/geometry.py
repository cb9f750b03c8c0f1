"""Geometry queries that use only the boundary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.operators import (
    measures,
    shared_borders,
    simplify,
    tiles,
    validation,
    vertices,
)
from scoreatlas.operators.layers import union_layers
from scoreatlas.plans.common import read_all_boundaries, cities, states


def assign_feature_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each city feature a consecutive, deterministic string ID, ordered by city code."""
    return vertices.assign_feature_ids(
        cities(spark, data_dir).select("fid", "geocodigo"), ["geocodigo", "fid"]
    )


def collect_region_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one multipolygon per city code, including exclaves."""
    return vertices.collect_region_parts(
        cities(spark, data_dir), "geocodigo", keep=["nome"]
    )


def explode_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every city vertex with its drawing order and feature attributes."""
    return vertices.explode_vertices(cities(spark, data_dir))


def boundary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city and state ring as an outline path with its length."""
    return vertices.extract_boundary_lines(read_all_boundaries(spark, data_dir))


def spatial_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of each feature and each layer. Layer rows have a null ``fid``."""
    layer_extents = union_layers(
        city=measures.compute_spatial_extent(cities(spark, data_dir)),
        state=measures.compute_spatial_extent(states(spark, data_dir)),
    )
    return measures.compute_feature_extents(
        read_all_boundaries(spark, data_dir)
    ).unionByName(layer_extents, allowMissingColumns=True)


def project_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all city and state points onto one 1,000-unit canvas, preserving the aspect ratio."""
    return measures.project_equal_aspect(read_all_boundaries(spark, data_dir))


def area_and_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and centroid of each city feature, for label placement."""
    return measures.compute_area_and_centroid(
        cities(spark, data_dir, spread=True).select("fid", "geometry")
    )


def validate_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag geometry errors in each city and state feature."""
    return validation.validate_boundaries(
        read_all_boundaries(spark, data_dir, spread=True)
    ).drop("geometry")


def repair_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city boundaries with invalid geometries rebuilt as valid polygons covering the same area."""
    return validation.repair_boundaries(cities(spark, data_dir, spread=True))


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify both layers at the static and interactive map tolerances and return the retained points."""
    features = read_all_boundaries(spark, data_dir, spread=True)
    coarse, fine = (
        simplify.simplify_boundaries(features, tolerance).withColumn(
            "tolerance_deg", F.lit(tolerance)
        )
        for tolerance in (simplify.STATIC_TOLERANCE, simplify.INTERACTIVE_TOLERANCE)
    )
    return vertices.explode_points(
        coarse.union(fine).select("layer", "tolerance_deg", "fid", "geometry")
    )


def simplify_shared_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify adjacent cities together to avoid gaps along shared borders, and return the retained points."""
    features = cities(spark, data_dir, spread=True).select("fid", "geometry")
    return vertices.explode_points(
        shared_borders.simplify_shared_borders(features, simplify.INTERACTIVE_TOLERANCE)
    )


def project_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project both layers to pixel outlines for zoom levels 4 to 8, simplified to each level's resolution."""
    return union_layers(
        city=simplify.project_zoom_levels(
            cities(spark, data_dir, spread=True).select("fid", "geometry"),
            simplify.CITY_TOLERANCE_PX,
        ),
        state=simplify.project_zoom_levels(
            states(spark, data_dir).select("fid", "geometry"),
            simplify.STATE_TOLERANCE_PX,
        ),
    )


def tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the web map tiles that intersect each city feature's bounding box at zoom levels 4 to 8."""
    return tiles.build_tile_index(cities(spark, data_dir).drop("nome"))
