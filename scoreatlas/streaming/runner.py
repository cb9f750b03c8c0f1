"""Run a streaming query that publishes to a versioned table.

A job's output folder holds its ``checkpoint`` and its ``table``. Each table version records the id of the batch
that produced it, which makes writes idempotent: a batch that Spark replays after a restart is not applied twice.
A stream's ``spark.sql.shuffle.partitions`` is permanently fixed at the value it was first started with.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scoreatlas.sources.tables import read_table
from scoreatlas.storage.scratch import new_scratch_path, workspace
from scoreatlas.storage.versions import get_current_version, publish_table

REPLAY_BATCHES = 3
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Tracking the state row count for progress metrics costs RocksDB an extra lookup for every row written.
TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)
STATE_SETTINGS = {STATE_STORE_SETTING: ROCKSDB, TRACK_STATE_ROWS_SETTING: "false"}

# A callback taking (batch, table folder, batch id) that publishes a version with that ``batch_id`` in its notes.
Publisher = Callable[[DataFrame, str, int], object]


def get_table_folder(output: str) -> str:
    """Return the folder where a streaming job publishes its table."""
    return f"{output}/table"


def publish_whole(result: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the table with a complete result."""
    publish_table(result, folder, batch_id=batch_id)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block. Existing session settings take precedence."""
    unset_keys = [key for key in STATE_SETTINGS if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_publishing(
    stream_df: DataFrame,
    output: str,
    output_mode: str,
    publish: Publisher,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream. Trigger every ``interval`` if set; otherwise process the available data and stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_version = get_current_version(get_table_folder(output))
        if current_version and current_version.notes["batch_id"] >= batch_id:
            # Spark commits a batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with workspace(batch_df.sparkSession):
            publish(batch_df, get_table_folder(output), batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table as a stream of about ``batches`` micro-batches, using its declared schema.

    A table with enough files is streamed in place; otherwise it is first repartitioned into ``batches`` scratch files.
    """
    df = read_table(spark, data_dir, name)
    folder = f"{data_dir}/{name}.parquet"
    n_files = len(df.inputFiles())
    if n_files < max(batches, 2):
        folder = new_scratch_path(spark, name)
        n_files = batches
        df.repartition(batches).write.parquet(folder)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(n_files / batches)
    )
    return reader.parquet(folder)
