"""Shared ingestion steps that load input folders into tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import ANALYSIS_COLUMNS
from scoreatlas.jobs.steps import run_concurrently
from scoreatlas.operators.columns import select_typed_columns
from scoreatlas.operators.simplify import simplify_boundaries
from scoreatlas.operators.vertices import attribute_columns
from scoreatlas.sinks.reports import report
from scoreatlas.sources.archives import unpack_archives, list_unpacked_csv_files
from scoreatlas.sources.crs import MAPPABLE_STATUSES, validate_layer_crs, read_crs
from scoreatlas.sources.delimited import (
    find_malformed_lines,
    read_all_columns,
    read_delimited,
)
from scoreatlas.sources.folders import list_files
from scoreatlas.sources.shapefiles import read_boundaries
from scoreatlas.storage.scratch import new_scratch_path, stage, workspace, write_table
from scoreatlas.storage.versions import new_version, publish_table

# The subfolders of a shapefile folder that hold city and state layers.
CITY_LAYER_PREFIX = "municipios/"
STATE_LAYER_PREFIX = "uf/"


def raw_records(files: DataFrame, charset: str | None = None) -> DataFrame:
    """Read delimited files, returning ``file_path`` and the twelve analysis columns as strings."""
    return read_delimited(files, ANALYSIS_COLUMNS, charset=charset)


def read_typed_records(files: DataFrame, charset: str | None = None) -> DataFrame:
    """Read records with :func:`raw_records` and parse the boolean and numeric columns."""
    return select_typed_columns(raw_records(files, charset), keep=["file_path"])


def read_archive_records(
    spark: SparkSession, archive_folder: str, report_path: str
) -> DataFrame:
    """Extract archives and read their data files with :func:`raw_records`. Unreadable archives are reported."""
    extract_path = new_scratch_path(spark, "unpacked")
    manifest = unpack_archives(list_files(spark, archive_folder), extract_path)
    report(
        manifest.filter("status = 'unreadable'").drop("path", "charset"),
        "Unreadable archives",
        report_path,
    )
    return raw_records(stage(list_unpacked_csv_files(manifest, extract_path)))


def ingest_microdata(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    name: str = "candidates",
    charset: str | None = None,
) -> DataFrame:
    """Load a folder of delimited files into the typed table ``<output>/<name>`` and register the view ``name``.

    A rerun replaces the table.
    """
    published_df = publish_table(
        read_typed_records(list_files(spark, csv_folder), charset), f"{output}/{name}"
    )
    published_df.createOrReplaceTempView(name)
    return published_df


def quarantine_malformed_lines(
    spark: SparkSession, csv_folder: str, output: str
) -> DataFrame:
    """Publish the lines with too few or too many fields, replacing any previous quarantine table."""
    return publish_table(find_malformed_lines(list_files(spark, csv_folder)), output)


def register_raw_table(spark: SparkSession, csv_folder: str, name: str) -> DataFrame:
    """Register delimited files as a temporary view with the union of their header columns, all as strings."""
    records = read_all_columns(list_files(spark, csv_folder))
    records.createOrReplaceTempView(name)
    return records


def _build_layer_report_steps(
    unreadable: DataFrame, layers: DataFrame, folder: str
) -> list[Callable[[], None]]:
    unmappable = layers.filter(~F.col("status").isin(*MAPPABLE_STATUSES))
    return [
        partial(
            report,
            unreadable,
            "Unreadable boundary layers",
            f"{folder}/unreadable_layers",
        ),
        partial(
            report,
            unmappable,
            "Boundary layers that are not in degrees",
            f"{folder}/layers_not_in_degrees",
        ),
    ]


def ingest_boundaries(
    spark: SparkSession, shape_folder: str, output: str, name: str = "boundaries"
) -> DataFrame:
    """Ingest all layers in a shapefile folder, with all attributes and their CRS, and return the stored rows.

    Writes the reports and two tables to ``<output>/<name>``: ``features``, also registered as the view ``name``,
    and ``set_aside`` for layers that are not in degrees. A rerun replaces all outputs atomically.
    """
    with workspace(spark), new_version(f"{output}/{name}") as path:
        files = list_files(spark, shape_folder)
        features, unreadable = read_boundaries(files, attributes=None)
        layers = stage(validate_layer_crs(features, read_crs(files)))
        validated_df = features.join(layers, "source").select(
            *attribute_columns(features), *layers.columns[1:], "geometry"
        )
        mappable_df, unmappable_df, *_ = run_concurrently(
            spark,
            partial(
                write_table,
                validated_df.filter(F.col("status").isin(*MAPPABLE_STATUSES)),
                f"{path}/features",
            ),
            partial(
                write_table,
                validated_df.filter(~F.col("status").isin(*MAPPABLE_STATUSES)),
                f"{path}/set_aside",
            ),
            *_build_layer_report_steps(unreadable, layers, path),
        )
    mappable_df.createOrReplaceTempView(name)
    return mappable_df.union(unmappable_df)


def load_map_boundaries(
    spark: SparkSession, shape_folder: str, tolerance: float, report_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load city and state features from a shapefile folder, simplifying the states with ``tolerance``.

    Layers that are unreadable or not in degrees are reported.
    """
    path, source = F.col("file_path"), F.col("source")
    files = list_files(spark, shape_folder).filter(
        path.startswith(CITY_LAYER_PREFIX) | path.startswith(STATE_LAYER_PREFIX)
    )
    read_steps = partial(read_boundaries, files), lambda: stage(read_crs(files))
    (features, unreadable), crs_df = run_concurrently(spark, *read_steps)
    states = simplify_boundaries(
        features.filter(source.startswith(STATE_LAYER_PREFIX)), tolerance
    )
    report_steps = _build_layer_report_steps(
        unreadable, validate_layer_crs(features, crs_df), report_folder
    )
    states, *_ = run_concurrently(spark, partial(stage, states), *report_steps)
    cities = features.filter(source.startswith(CITY_LAYER_PREFIX))
    return cities.withColumn("geocodigo", F.col("code")), states.withColumn(
        "sigla", F.col("code")
    )
