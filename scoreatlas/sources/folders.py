"""Land and list delivered files, producing the *file table* that the readers take as input.

A file table has one row per file: its ``folder``, its ``file_path`` within that folder, ``n_bytes``
and ``delivered_at``. Filter it to select which files are read.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.storage.filesystem import Folder, qualify_path
from scoreatlas.storage.scratch import stage_with_metric
from scoreatlas.tasks import map_rows

INVENTORY = "_inventory/files"
_INVENTORY_SCHEMA = "file_path string, delivered_at timestamp_ntz, n_bytes bigint"

# Target input size per task and the estimated cost of opening a file, both in bytes.
TASK_BYTES = 128 << 20
FILE_OPEN_COST_BYTES = 64 << 10


def land_files(deliveries: DataFrame, folder: str) -> None:
    """Write rows of (``file_path``, ``content``) as files into a new folder.

    An inventory stored with the files records their ``delivered_at``, if given, and lets
    readers skip listing the folder.
    """
    folder = qualify_path(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder(folder)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                target.write(path, content.as_buffer())
            sizes = pc.binary_length(batch["content"]).cast(pa.int64())
            yield batch.drop_columns("content").append_column("n_bytes", sizes)

    delivered_at = (
        F.col("delivered_at") if "delivered_at" in deliveries.columns else F.lit(None)
    )
    files = deliveries.select(
        "file_path", delivered_at.cast("timestamp_ntz").alias("delivered_at"), "content"
    )
    files.mapInArrow(write_partition, _INVENTORY_SCHEMA).write.parquet(
        f"{folder}/{INVENTORY}"
    )


def _walk(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder tree breadth-first, distributing each level's subfolders across tasks."""

    def list_children(parents: Iterator[dict]) -> Iterator[dict]:
        for parent in parents:
            for info in Folder(folder).entries(parent["prefix"]):
                path = parent["prefix"] + info.base_name
                if info.is_file:
                    yield {
                        "file_path": path,
                        "delivered_at": info.mtime_ns // 1000,
                        "n_bytes": info.size,
                    }
                else:
                    yield {"prefix": f"{path}/"}

    levels, parents, n_parents = [], spark.range(1).select(F.lit("").alias("prefix")), 1
    while n_parents:
        parents = parents.repartition(
            min(n_parents, spark.sparkContext.defaultParallelism)
        )
        entries = map_rows(
            parents, list_children, f"{_INVENTORY_SCHEMA}, prefix string"
        )
        entries, n_parents = stage_with_metric(entries, F.count("prefix"))
        levels.append(entries.filter("prefix IS NULL").drop("prefix"))
        parents = entries.select("prefix").dropna()
    return reduce(DataFrame.union, levels)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file table for a folder and its subfolders.

    Uses the folder's inventory if there is one. Otherwise the folder is listed, and each file's
    modification time is used as ``delivered_at``.
    """
    folder = qualify_path(folder)
    if Folder(folder).exists(INVENTORY):
        files = spark.read.schema(_INVENTORY_SCHEMA).parquet(f"{folder}/{INVENTORY}")
    else:
        files = _walk(spark, folder)
    return files.withColumn("folder", F.lit(folder))


def estimate_task_count(df: DataFrame, n_bytes: Column | str = "n_bytes") -> int:
    """Estimate the number of tasks for a DataFrame whose rows each represent ``n_bytes`` of input.

    Spark cannot infer this because the rows only reference the data to be read.
    """
    n_rows, total_bytes = df.agg(F.count("*"), F.sum(n_bytes)).first()
    cost_bytes = (total_bytes or 0) + n_rows * FILE_OPEN_COST_BYTES
    return max(
        df.sparkSession.sparkContext.defaultParallelism, cost_bytes // TASK_BYTES
    )
