"""Regional statistics and maps from exam microdata. Folders are local paths or URIs of shared storage."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scoreatlas.jobs.inputs import ingest_boundaries, ingest_microdata
from scoreatlas.jobs.interactive_maps import build_interactive_maps
from scoreatlas.jobs.static_maps import build_static_maps
from scoreatlas.session import build_session
from scoreatlas.sources.archives import extract_archives
from scoreatlas.sources.folders import list_files
from scoreatlas.storage.scratch import workspace
from scoreatlas.storage.versions import publish_table, require_version


def extract(spark: SparkSession, archive_folder: str, output: str) -> None:
    """extract zip archives into one folder, with later archives taking precedence"""
    extract_archives(list_files(spark, archive_folder), output).groupBy(
        "status"
    ).count().show()
    print(require_version(output).path)


def ingest(spark: SparkSession, csv_folder: str, output: str) -> None:
    """load delimited files into the typed table OUTPUT/candidates"""
    ingest_microdata(spark, csv_folder, output, "candidates")
    print(require_version(f"{output}/candidates").path)


def boundaries(spark: SparkSession, shape_folder: str, output: str) -> None:
    """load shapefiles, with all their attributes, into the tables under OUTPUT/boundaries"""
    ingest_boundaries(spark, shape_folder, output, "boundaries")
    print(require_version(f"{output}/boundaries").path)


def static_maps(
    spark: SparkSession, csv_folder: str, shape_folder: str, output: str
) -> None:
    """write the tables for the static city and state maps"""
    build_static_maps(spark, csv_folder, shape_folder, output)
    print(require_version(output).path)


def interactive_maps(
    spark: SparkSession, archive_folder: str, shape_folder: str, output: str
) -> None:
    """export the interactive city and state maps as GeoJSON lines"""
    build_interactive_maps(spark, archive_folder, shape_folder, output)
    print(require_version(output).path)


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """store the result of a query in scoreatlas.plans, such as profiles.build_city_profile, as Parquet"""
    publish_table(
        pkgutil.resolve_name(f"scoreatlas.plans.{name}")(spark, data_dir), output
    )
    print(require_version(output).path)


COMMANDS = {
    extract: ("archive_folder", "output"),
    ingest: ("csv_folder", "output"),
    boundaries: ("shape_folder", "output"),
    static_maps: ("csv_folder", "shape_folder", "output"),
    interactive_maps: ("archive_folder", "shape_folder", "output"),
    query: ("name", "data_dir", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch data."""
    parser = argparse.ArgumentParser(prog="scoreatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, parameters in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in parameters:
            subparser.add_argument(parameter, metavar=parameter.upper())
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session()
    with workspace(spark):
        args.pop("command")(spark, **args)
