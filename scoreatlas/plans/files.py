"""Ingestion queries for source archives, delimited files and shapefiles.

The input tables store one file per row. Each query writes those files to a landing folder and reads
them from there. Outputs go to a new shared scratch folder unless ``output`` is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import ANALYSIS_COLUMNS, CANDIDATE_ID
from scoreatlas.jobs import inputs
from scoreatlas.operators import quality
from scoreatlas.plans.common import landed_files, landed_folder
from scoreatlas.sinks.reports import report
from scoreatlas.sources import archives, crs, delimited, shapefiles
from scoreatlas.storage.scratch import new_scratch_path

RAW_TABLE = "raw_records"

COLUMN_PROFILE_QUERY = f"""
    WITH cells AS (SELECT posexplode(CAST(array(*) AS array<string>)) AS (place, value) FROM {RAW_TABLE}),
    contents AS (
        SELECT place, sum(nvl2(value, n, 0)) AS n_filled, sum(nvl2(value, 0, n)) AS n_null,
               count(value) AS n_distinct, min(value) AS min_value, max(value) AS max_value
        FROM (SELECT place, value, count(*) AS n FROM cells GROUP BY place, value)
        GROUP BY place)
    SELECT column_name, coalesce(n_filled, 0) AS n_filled, coalesce(n_null, 0) AS n_null,
           coalesce(n_distinct, 0) AS n_distinct, min_value, max_value
    FROM (SELECT posexplode(CAST(:columns AS array<string>)) AS (place, column_name)) LEFT JOIN contents USING (place)
"""


def extract_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract all archives into one folder and return the manifest. Later deliveries take precedence."""
    folder = output or new_scratch_path(spark, "unpacked")
    return archives.extract_archives(
        landed_files(spark, data_dir, "zip_archives"), folder
    )


def profile_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delimited file's encoding with the one inferred from its first 1,000 lines."""
    return delimited.profile_encodings(landed_files(spark, data_dir, "csv_files"))


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delimited file's header columns and flag schema drift from the most common header."""
    return delimited.discover_columns(landed_files(spark, data_dir, "csv_files"))


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delimited files into one DataFrame of string columns."""
    return delimited.read_delimited(landed_files(spark, data_dir, "csv_files"))


def register_raw_table(
    spark: SparkSession, data_dir: str, statement: str = COLUMN_PROFILE_QUERY
) -> DataFrame:
    """Register all source columns as the view ``raw_records`` and run a SQL statement against it.

    The default statement profiles each column. ``:columns`` is bound to the array of column names.
    """
    records = inputs.register_raw_table(
        spark, landed_folder(spark, data_dir, "csv_files"), RAW_TABLE
    )
    return spark.sql(statement, args={"columns": F.array(*map(F.lit, records.columns))})


def ingest_microdata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delimited files into the typed table ``candidates`` and return it."""
    csv_folder = landed_folder(spark, data_dir, "csv_files")
    return inputs.ingest_microdata(
        spark, csv_folder, output or new_scratch_path(spark, "tables")
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the lines that a permissive read would silently pad or truncate."""
    csv_folder = landed_folder(spark, data_dir, "csv_files")
    return inputs.quarantine_malformed_lines(
        spark, csv_folder, output or new_scratch_path(spark, "quarantine")
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates with duplicate records and report whether those records conflict."""
    files = landed_files(spark, data_dir, "csv_files")
    records = delimited.read_delimited(
        files, [CANDIDATE_ID, *ANALYSIS_COLUMNS], keep=["file_path", "delivered_at"]
    )
    return quality.find_duplicate_records(records)


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of all readable polygon layers, and report the other layers with a failure reason."""
    features, unreadable = shapefiles.read_boundaries(
        landed_files(spark, data_dir, "shape_files")
    )
    report(
        unreadable,
        "Unreadable boundary layers",
        new_scratch_path(spark, "unreadable_layers"),
    )
    return features


def ingest_boundaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all features with their full attributes and CRS, quarantining those not in degrees."""
    shapefile_folder = landed_folder(spark, data_dir, "shape_files")
    return inputs.ingest_boundaries(
        spark, shapefile_folder, output or new_scratch_path(spark, "tables")
    )


def unreadable_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shapefile layers that yield no features, with reasons, for reporting to the data provider."""
    return shapefiles.read_boundaries(
        landed_files(spark, data_dir, "shape_files")
    ).unreadable


def read_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each layer's coordinate reference system, to catch unexpected datums or units before mapping."""
    return crs.read_crs(landed_files(spark, data_dir, "shape_files"))
