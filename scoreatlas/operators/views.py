"""Helpers for session-scoped temporary views."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.operators.columns import select_positions


def preview(df: DataFrame, n_rows: int = 10, n_columns: int = 5) -> DataFrame:
    """Return the leading columns of a few arbitrary rows, to spot-check loaded data."""
    return select_positions(df, n_columns).limit(n_rows)


def sql_over_view(
    df: DataFrame, name: str, statement: str, **parameters: Any
) -> DataFrame:
    """Register ``df`` as the temp view ``name`` and run a statement, binding its ``:markers`` to ``parameters``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement, args=parameters)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Eagerly cache ``df`` as the temp view ``name``, replacing any existing view of that name."""
    spark = df.sparkSession
    drop_table(spark, name)
    df.createTempView(name)
    spark.catalog.cacheTable(name)
    cached = spark.table(name)
    cached.count()
    return cached


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop and uncache a temp view. Return False if it does not exist."""
    return spark.catalog.dropTempView(name)
