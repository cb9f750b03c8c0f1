"""Save and load finished map layers as Parquet, one folder per layer."""

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.storage.versions import load_table, publish_table


def save_layer(df: DataFrame, folder: str, layer: str) -> DataFrame:
    """Replace a layer's previous version without affecting other layers, and return the stored rows."""
    return publish_table(df, f"{folder}/{layer}")


def load_layer(spark: SparkSession, folder: str, layer: str) -> DataFrame:
    """Load a layer saved by this or an earlier session."""
    return load_table(spark, f"{folder}/{layer}")
