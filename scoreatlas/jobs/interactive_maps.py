"""Build GeoJSON for the interactive city and state maps from zip archives and shapefiles."""

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.exam import COMPOSITE_SCORE
from scoreatlas.jobs.inputs import load_map_boundaries, read_archive_records
from scoreatlas.jobs.steps import run_concurrently
from scoreatlas.operators.layers import ScoreMaps, stack_layers, union_layers
from scoreatlas.operators.profiles import aggregate_city_totals
from scoreatlas.operators.scales import build_legend_breaks
from scoreatlas.operators.simplify import INTERACTIVE_TOLERANCE
from scoreatlas.sinks.geojson import write_geojson
from scoreatlas.storage.scratch import stage, workspace
from scoreatlas.storage.versions import new_version

PROPERTIES = (
    "layer",
    "z",
    "source",
    "record_no",
    "sg_uf",
    "code",
    COMPOSITE_SCORE,
    "fill",
    "popup",
)


def build_interactive_maps(
    spark: SparkSession,
    archive_folder: str,
    shape_folder: str,
    output: str,
    tolerance: float = INTERACTIVE_TOLERANCE,
) -> DataFrame:
    """Export ``city_map`` and ``state_map`` as GeoJSON lines and their ``legends`` as JSON lines.

    The previous output is replaced atomically. Extracted files and staging tables are cleaned up even
    if the run fails. Returns all exported features, including state outlines, read back from the output.
    """
    with workspace(spark), new_version(output) as path:
        totals, (cities, states) = run_concurrently(
            spark,
            lambda: stage(
                aggregate_city_totals(
                    read_archive_records(
                        spark, archive_folder, f"{path}/unreadable_archives"
                    )
                )
            ),
            lambda: load_map_boundaries(spark, shape_folder, tolerance, path),
        )
        maps = ScoreMaps(totals, cities, states, tolerance)
        scored_df = union_layers(city=maps.scored_cities(), state=maps.scored_states())
        city_map, state_map, _ = run_concurrently(
            spark,
            lambda: write_geojson(maps.city_map(), f"{path}/city_map", PROPERTIES),
            lambda: write_geojson(
                stack_layers(state=maps.styled_states()),
                f"{path}/state_map",
                PROPERTIES,
            ),
            lambda: build_legend_breaks(
                scored_df, COMPOSITE_SCORE, by=["layer"]
            ).write.json(f"{path}/legends"),
        )
    return city_map.unionByName(state_map)
