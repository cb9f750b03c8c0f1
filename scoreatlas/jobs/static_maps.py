"""Build the tables for the static city and state maps from delimited files and shapefiles."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.exam import COMPOSITE_SCORE, HEAD_COUNT
from scoreatlas.functions.geometry import count_points
from scoreatlas.jobs.inputs import load_map_boundaries, raw_records
from scoreatlas.jobs.steps import run_concurrently
from scoreatlas.operators.layers import ScoreMaps, stack_layers, union_layers
from scoreatlas.operators.profiles import aggregate_city_totals
from scoreatlas.operators.scales import graticule, build_legend_breaks
from scoreatlas.operators.simplify import STATIC_TOLERANCE
from scoreatlas.operators.vertices import explode_points
from scoreatlas.sources.folders import list_files
from scoreatlas.storage.scratch import stage, workspace, write_table
from scoreatlas.storage.versions import load_table, new_version

_ID_COLUMNS = ("source", "record_no", "sg_uf", "code", "nome")
_METRIC_COLUMNS = (HEAD_COUNT, COMPOSITE_SCORE, "fill")


class StaticMaps(NamedTuple):
    """The job's output tables. In ``legends`` and ``grid_lines``, the ``layer`` column identifies the map."""

    features: DataFrame
    city_map: DataFrame
    state_map: DataFrame
    legends: DataFrame
    grid_lines: DataFrame


def _build_map_tables(maps: ScoreMaps) -> StaticMaps:
    styled_df = union_layers(city=maps.styled_cities(), state=maps.styled_states())
    styled_df = stage(
        styled_df.select("layer", *_ID_COLUMNS, *_METRIC_COLUMNS, "geometry")
    )
    cities, states = (
        styled_df.filter(styled_df.layer == layer).drop("layer")
        for layer in ("city", "state")
    )
    city_map = stack_layers(
        city=cities, outline=maps.outlines().select(*_ID_COLUMNS, "geometry")
    )
    return StaticMaps(
        features=styled_df.withColumn("n_points", count_points()).drop("geometry"),
        city_map=explode_points(city_map),
        state_map=explode_points(states),
        legends=build_legend_breaks(styled_df, COMPOSITE_SCORE, by=["layer"]),
        grid_lines=graticule(
            union_layers(city=city_map.drop("layer"), state=states), by=["layer"]
        ),
    )


def build_static_maps(
    spark: SparkSession,
    csv_folder: str,
    shape_folder: str,
    output: str,
    tolerance: float = STATIC_TOLERANCE,
) -> StaticMaps:
    """Write both maps as vertex tables, with legends and grid lines, and return the reloaded tables.

    The previous output is replaced atomically, and staging tables are cleaned up even if the run fails.
    """
    with workspace(spark), new_version(output) as path:
        totals, (cities, states) = run_concurrently(
            spark,
            lambda: stage(
                aggregate_city_totals(raw_records(list_files(spark, csv_folder)))
            ),
            lambda: load_map_boundaries(spark, shape_folder, tolerance, path),
        )
        tables = _build_map_tables(
            ScoreMaps(totals, cities, states, tolerance)
        )._asdict()
        saved_tables = run_concurrently(
            spark,
            *[
                partial(write_table, table, f"{path}/{name}")
                for name, table in tables.items()
            ],
        )
    return StaticMaps(*saved_tables)


def load_static_maps(spark: SparkSession, output: str) -> StaticMaps:
    """Load the map tables written by :func:`build_static_maps`."""
    return StaticMaps(*[load_table(spark, output, name) for name in StaticMaps._fields])
