"""Input table schemas and readers. Explicit schemas avoid a schema inference job for every query."""

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.exam import ANALYSIS_COLUMNS, CANDIDATE_ID, RECORD_COLUMNS
from scoreatlas.functions.geometry import GEOMETRY_TYPE


def _string_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "microdata": f"{CANDIDATE_ID} bigint, {_string_columns_ddl(RECORD_COLUMNS[1:])}",
    "corrections": (
        f"correction_id bigint, {CANDIDATE_ID} bigint, change_type string, "
        f"issued_at timestamp_ntz, received_at timestamp_ntz, {_string_columns_ddl(ANALYSIS_COLUMNS)}"
    ),
    "csv_files": "file_path string, delivered_at timestamp_ntz, content binary",
    "zip_archives": "archive_path string, delivered_at timestamp_ntz, content binary",
    "shape_files": "file_path string, content binary",
    "city_boundaries": f"fid bigint, geocodigo string, nome string, geometry {GEOMETRY_TYPE}",
    "state_boundaries": f"fid bigint, sigla string, nome string, regiao string, geometry {GEOMETRY_TYPE}",
    "data_dictionary": (
        "entry_id bigint, column_name string, description string, kind string, "
        "code string, code_label string, min_value double, max_value double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a DataFrame with few input files across all cores, for work that costs far more than the scan.

    A DataFrame with at least as many input files as cores is returned unchanged, avoiding a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, partition_key) if len(df.inputFiles()) < n_cores else df
    )
