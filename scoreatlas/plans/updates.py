"""Incremental table updates from corrections and streams, written to a new shared folder unless ``output`` is set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import SCORES
from scoreatlas.functions.numbers import row_mean
from scoreatlas.jobs import corrections
from scoreatlas.operators.profiles import in_cohort
from scoreatlas.plans.common import landed_folder, read_microdata
from scoreatlas.sources.folders import list_files
from scoreatlas.sources.tables import read_table
from scoreatlas.storage.scratch import new_scratch_path
from scoreatlas.storage.versions import get_current_version, load_table
from scoreatlas.streaming.corrections import (
    load_latest_corrections,
    track_daily_corrections,
    track_latest_corrections,
)
from scoreatlas.streaming.ingest import ingest_arriving_files, load_ingested
from scoreatlas.streaming.profiles import track_city_profile
from scoreatlas.streaming.runner import REPLAY_BATCHES, replay_table, get_table_folder


def upsert_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the candidate table if it does not exist, merge the corrections, and return the updated table."""
    folder = output or new_scratch_path(spark, "candidates")
    if get_current_version(folder) is None:
        corrections.store_candidates(read_microdata(spark, data_dir), folder)
    corrections.merge_corrections(read_table(spark, data_dir, "corrections"), folder)
    return corrections.load_candidates(spark, folder)


def refresh_city_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply batches of corrections in arrival order and return the stored city profile."""
    changes = read_table(spark, data_dir, "corrections")
    folder = output or new_scratch_path(spark, "profile")
    return corrections.refresh_city_profile(
        read_microdata(spark, data_dir), changes, folder
    )


def stream_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all candidate records and return the published city profile."""
    output = new_scratch_path(spark, "stream")
    track_city_profile(
        replay_table(spark, data_dir, "microdata"), output
    ).awaitTermination()
    return load_table(spark, get_table_folder(output))


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full corrections feed and return the latest correction for each candidate."""
    output = new_scratch_path(spark, "stream")
    track_latest_corrections(
        replay_table(spark, data_dir, "corrections"), output
    ).awaitTermination()
    return load_latest_corrections(spark, output)


def stream_daily_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full corrections feed and count corrections, deletes and late arrivals per day and state."""
    output = new_scratch_path(spark, "stream")
    track_daily_corrections(
        replay_table(spark, data_dir, "corrections"), output
    ).awaitTermination()
    return load_table(spark, get_table_folder(output))


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delimited files into one typed table and return record counts per source file."""
    landing_dir = landed_folder(spark, data_dir, "csv_files")
    output = new_scratch_path(spark, "stream")
    files_per_batch = list_files(spark, landing_dir).count() // REPLAY_BATCHES + 1
    ingest_arriving_files(
        spark, landing_dir, output, files_per_batch
    ).awaitTermination()
    records = load_ingested(spark, output)
    is_in_cohort = in_cohort(records)
    return records.groupBy("file_path").agg(
        F.count("*").alias("n_records"),
        F.count_if(is_in_cohort).alias("n_cohort"),
        F.count_if(is_in_cohort & row_mean(SCORES).isNotNull()).alias("n_complete"),
    )
