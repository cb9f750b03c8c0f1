"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from scoreatlas.storage.filesystem import resolve_filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="scoreatlas-"))
    # This is the application-specific subfolder of the configured folder, as a fully qualified URI.
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{_workspace.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a dedicated temporary folder, and delete that folder on exit.

    Results must be published elsewhere before the block exits.
    """
    folder = new_scratch_path(spark, "workspace")
    filesystem, workspace_path = resolve_filesystem(folder)
    filesystem.create_dir(workspace_path)
    token = _workspace.set(folder)
    try:
        yield
    finally:
        _workspace.reset(token)
        filesystem.delete_dir(workspace_path)


def write_table(table: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write Parquet to a folder that must not already exist, and return a DataFrame that reads it back."""
    table.write.options(**options).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def stage(table: DataFrame, **options: str) -> DataFrame:
    """Materialise a DataFrame in scratch storage and return the staged copy.

    Staging truncates the lineage, and the copy survives executor loss. It also has accurate size
    statistics, so Spark checks its broadcast threshold against actual bytes rather than an estimate.
    """
    return write_table(table, new_scratch_path(table.sparkSession, "stage"), **options)


def stage_with_metric(
    table: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Like :func:`stage`, but also return an aggregate of the staged rows (the row count by default)."""
    staged_df = stage(table)
    return staged_df, (
        staged_df.count() if metric is None else staged_df.select(metric).first()[0]
    )
