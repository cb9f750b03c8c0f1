"""Exactly-once streaming ingestion of delimited files.

Spark's built-in file source skips names that start with ``.`` or ``_``, so inbox files are recorded in a
delivery manifest and the stream reads that instead. The manifest holds only paths and sizes; the files in
each batch are then read by byte range, like any other delimited files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreatlas.exam import ANALYSIS_COLUMNS
from scoreatlas.jobs.inputs import read_typed_records
from scoreatlas.operators.columns import select_typed_columns
from scoreatlas.sources.folders import list_files
from scoreatlas.storage.filesystem import qualify_path, resolve_filesystem
from scoreatlas.storage.scratch import stage_with_metric, workspace
from scoreatlas.storage.versions import append_table, get_current_version, load_table
from scoreatlas.streaming.runner import start_publishing, get_table_folder

_DELIVERY_SCHEMA = "file_path string, folder string, n_bytes bigint"


def _record_deliveries(
    spark: SparkSession, inbox: str, manifest_path: str, files_per_batch: int
) -> None:
    """Append newly arrived files to the manifest, writing one manifest file per batch."""
    filesystem, path = resolve_filesystem(manifest_path)
    filesystem.create_dir(path)
    with workspace(spark):
        manifest = spark.read.schema(_DELIVERY_SCHEMA).parquet(manifest_path)
        new_files, n_files = stage_with_metric(
            list_files(spark, inbox).join(manifest, "file_path", "left_anti")
        )
        if n_files:
            new_files.select(manifest.columns).repartition(
                -(-n_files // files_per_batch)
            ).write.parquet(manifest_path, "append")


def ingest_arriving_files(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = 10_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the typed records of every new file under ``inbox``, regardless of file name, to one table.

    Each path is read only once, so producers should upload elsewhere and move the completed file into the inbox.
    If ``interval`` is set, the inbox is polled; otherwise the stream stops after processing the existing files.
    """
    manifest_path = qualify_path(f"{output}/deliveries")

    def append_records(batch_df: DataFrame, folder: str, batch_id: int) -> None:
        files, n_files = stage_with_metric(batch_df.dropna(subset="file_path"))
        if n_files:
            append_table(read_typed_records(files), folder, batch_id=batch_id)
        elif interval:
            _record_deliveries(spark, inbox, manifest_path, files_per_batch)

    _record_deliveries(spark, inbox, manifest_path, files_per_batch)
    deliveries = (
        spark.readStream.schema(_DELIVERY_SCHEMA)
        .options(maxFilesPerTrigger=1, maxFileAge="36500d")
        .parquet(manifest_path)
    )
    if interval:
        # A heartbeat row forces a micro-batch on every trigger, so an idle stream keeps polling the inbox.
        heartbeats = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        deliveries = deliveries.unionByName(
            heartbeats, allowMissingColumns=True
        ).select(deliveries.columns)
    return start_publishing(deliveries, output, "append", append_records, interval)


def load_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Load the records of all committed batches, or an empty DataFrame if no file has been ingested yet."""
    if get_current_version(get_table_folder(output)) is None:
        null_cols = [
            F.lit(None).cast("string").alias(name)
            for name in ("file_path", *ANALYSIS_COLUMNS)
        ]
        return select_typed_columns(
            spark.range(0).select(*null_cols), keep=["file_path"]
        )
    return load_table(spark, get_table_folder(output))
