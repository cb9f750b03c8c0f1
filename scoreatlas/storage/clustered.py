"""Read and write bucketed Parquet folders, which can be joined on the bucket key without a shuffle.

Spark only gets bucketing metadata from its catalog, so a folder is registered there while it is written or opened.
It is registered as an external table, so dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.scoreatlas_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_clustered(
    df: DataFrame, folder: str, bucket_key: str, n_buckets: int, partition_by: str
) -> None:
    """Write buckets to a new folder. Repartition by ``n_buckets`` and ``bucket_key`` first for one file per task."""
    with _temp_table_name(df.sparkSession) as name:
        df.write.partitionBy(partition_by).bucketBy(n_buckets, bucket_key).saveAsTable(
            name, "parquet", path=folder
        )


def read_clustered(
    spark: SparkSession, folder: str, schema: str, bucket_key: str, n_buckets: int
) -> DataFrame:
    """Read a folder written by :func:`write_clustered` with the same ``bucket_key`` and ``n_buckets``."""
    bucket_spec = f"USING parquet CLUSTERED BY ({bucket_key}) INTO {n_buckets} BUCKETS"
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) {bucket_spec} LOCATION :folder",
            args={"folder": folder},
        )
        return spark.table(name)
