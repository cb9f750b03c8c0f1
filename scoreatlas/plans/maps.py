"""Queries that save or export maps. Outputs go to a new shared scratch folder unless ``output`` is given."""

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.exam import COMPOSITE_SCORE, HEAD_COUNT
from scoreatlas.functions.colors import MISSING_FILL
from scoreatlas.jobs.interactive_maps import build_interactive_maps
from scoreatlas.jobs.static_maps import build_static_maps
from scoreatlas.operators.layers import union_layers
from scoreatlas.operators.shared_borders import simplify_shared_borders
from scoreatlas.operators.simplify import (
    CITY_TOLERANCE_PX,
    INTERACTIVE_TOLERANCE,
    STATE_TOLERANCE_PX,
    STATIC_TOLERANCE,
    strip_point_metadata,
)
from scoreatlas.operators.tiles import clip_to_tiles
from scoreatlas.operators.vertices import (
    POSITION_COLUMNS,
    explode_points,
    join_vertex_attributes,
)
from scoreatlas.plans.common import landed_folders, load_score_maps
from scoreatlas.sinks import geojson
from scoreatlas.sinks.layers import load_layer, save_layer
from scoreatlas.sinks.vector_tiles import write_vector_tiles
from scoreatlas.storage.scratch import new_scratch_path, stage

WEB_PROPERTIES = ("fid", "sg_uf", COMPOSITE_SCORE, "fill", "popup")


def _resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "maps")


def static_city_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the vertices of the static city map: a choropleth overlaid with state outlines."""
    vertices = explode_points(
        load_score_maps(spark, data_dir, STATIC_TOLERANCE).city_map()
    )
    layer = vertices.select(
        "layer",
        "z",
        "fid",
        "sg_uf",
        *POSITION_COLUMNS,
        "x",
        "y",
        "nome",
        HEAD_COUNT,
        COMPOSITE_SCORE,
        "fill",
    )
    return save_layer(layer, _resolve_output_folder(spark, output), "static_city")


def static_state_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the vertices of the static state map. States without a score are grey."""
    vertices = explode_points(
        load_score_maps(spark, data_dir, STATIC_TOLERANCE).styled_states()
    )
    layer = vertices.select(
        "fid",
        *POSITION_COLUMNS,
        "x",
        "y",
        "sigla",
        "nome",
        HEAD_COUNT,
        COMPOSITE_SCORE,
        "fill",
    )
    return save_layer(layer, _resolve_output_folder(spark, output), "static_state")


def seamless_city_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the vertices of a static city map with no gaps or slivers between adjacent cities.

    All cities are simplified together, so cities without a score are included and filled grey.
    """
    maps = load_score_maps(spark, data_dir, spread=True)
    vertices = explode_points(
        simplify_shared_borders(maps.cities.drop("geocodigo"), STATIC_TOLERANCE)
    )
    attributes = maps.styled_cities().select(
        "fid", "sg_uf", HEAD_COUNT, COMPOSITE_SCORE, "fill"
    )
    layer = join_vertex_attributes(vertices, attributes).fillna({"fill": MISSING_FILL})
    return save_layer(layer, _resolve_output_folder(spark, output), "seamless_city")


def _export_and_reload(
    features: DataFrame, folder: str, layer_name: str, properties: list[str]
) -> DataFrame:
    staged = stage(strip_point_metadata(features.select(*properties, "geometry")))
    geojson.export_geojson(staged, folder, layer_name, properties)
    return staged


def interactive_city_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and return the interactive city map's features: cities with popups, overlaid with state outlines."""
    features = load_score_maps(spark, data_dir, INTERACTIVE_TOLERANCE).city_map()
    return _export_and_reload(
        features,
        _resolve_output_folder(spark, output),
        "interactive_city",
        ["layer", "z", *WEB_PROPERTIES],
    )


def interactive_state_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and return the interactive state map's features, each with its own popup."""
    features = load_score_maps(spark, data_dir, INTERACTIVE_TOLERANCE).styled_states()
    properties = ["fid", "sigla", COMPOSITE_SCORE, "fill", "popup"]
    return _export_and_reload(
        features, _resolve_output_folder(spark, output), "interactive_state", properties
    )


def save_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save both styled layers at full resolution, overwrite only the state layer, and reload both."""
    maps = load_score_maps(spark, data_dir)
    folder = _resolve_output_folder(spark, output)
    styled_layers = {"city": maps.styled_cities(), "state": maps.styled_states()}
    for layer_name in ("city", "state", "state"):
        features = styled_layers[layer_name].select(
            "fid", "sg_uf", "nome", HEAD_COUNT, COMPOSITE_SCORE, "fill", "geometry"
        )
        save_layer(features, folder, layer_name)
    return union_layers(
        **{
            layer_name: load_layer(spark, folder, layer_name)
            for layer_name in styled_layers
        }
    )


def export_geojson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both styled layers at full resolution as newline-delimited GeoJSON and read them back."""
    maps = load_score_maps(spark, data_dir, spread=True)
    folder = _resolve_output_folder(spark, output)
    exported = union_layers(
        city=geojson.export_geojson(
            maps.styled_cities(), folder, "city", WEB_PROPERTIES
        ),
        state=geojson.export_geojson(
            maps.styled_states(), folder, "state", WEB_PROPERTIES
        ),
    )
    return exported.select("layer", "fid", "sg_uf", "n_polygons", "n_points", "feature")


def vector_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both styled layers as vector tiles for zoom levels 4 to 8. Return one row per written file."""
    maps = load_score_maps(spark, data_dir, spread=True)
    clipped_features = union_layers(
        city=clip_to_tiles(maps.styled_cities(), CITY_TOLERANCE_PX),
        state=clip_to_tiles(maps.styled_states(), STATE_TOLERANCE_PX),
    )
    return write_vector_tiles(
        clipped_features,
        f"{_resolve_output_folder(spark, output)}/tiles",
        WEB_PROPERTIES,
    )


def static_maps_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the static maps from delimited files and shapefiles. Return one row per mapped feature."""
    csv_folder, shapefile_folder = landed_folders(
        spark, data_dir, "csv_files", "shape_files"
    )
    return build_static_maps(
        spark, csv_folder, shapefile_folder, _resolve_output_folder(spark, output)
    ).features


def interactive_maps_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the interactive maps from zip archives and shapefiles. Return one row per mapped feature."""
    archive_folder, shapefile_folder = landed_folders(
        spark, data_dir, "zip_archives", "shape_files"
    )
    exported = build_interactive_maps(
        spark, archive_folder, shapefile_folder, _resolve_output_folder(spark, output)
    )
    return exported.filter("layer <> 'outline'").drop("z", "n_polygons", "feature")
