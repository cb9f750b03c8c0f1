"""Salted joins and ranking that keep partitions balanced when keys are skewed.

The rows of each key are distributed across salt buckets (the ``lane`` column). Per-key values are computed on
the small table of non-empty buckets, then joined back to the rows on key and bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.storage.scratch import stage, stage_with_metric

BROADCAST_BYTES = 8 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(df: DataFrame, salt_hash: Column) -> DataFrame:
    """Add the salt bucket ``lane`` from the high bits of a 64-bit hash, so buckets preserve hash order."""
    return df.withColumn(
        "lane",
        F.shiftright(salt_hash, 64 - get_shuffle_partitions(df).bit_length()).cast(
            "int"
        ),
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_hash: Column, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, salting the rows of each key by ``salt_hash``. Reads ``df`` twice."""
    salted_df = _with_salt(df, salt_hash)
    salted_lookup_df = salted_df.select(key, "lane").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "lane"], how).drop("lane")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_hash: Column, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, using a broadcast join if the lookup fits in ``BROADCAST_BYTES`` and a salted join otherwise."""
    lookup_df, n_bytes = stage_with_metric(
        lookup_df, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    if (n_bytes or 0) <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), key, how)
    return join_salted(df, lookup_df, key, salt_hash, how)


def count_salt_buckets(df: DataFrame, key: str) -> DataFrame:
    """Count rows per key and salt bucket, salting by the hash column ``draw``.

    ``n_rows`` is the bucket's row count, and ``rows_before`` is the key's row count in all preceding buckets.
    """
    counts_df = (
        _with_salt(df, F.col("draw"))
        .groupBy(key, "lane")
        .agg(F.count("*").alias("n_rows"))
    )
    running_total = F.sum("n_rows").over(Window.partitionBy(key).orderBy("lane"))
    return stage(counts_df.withColumn("rows_before", running_total - F.col("n_rows")))


def rank_by_hash(
    df: DataFrame, key: str, bucket_counts_df: DataFrame, *tie_breakers: str
) -> DataFrame:
    """Add a zero-based ``rank`` within each key, ordered by the hash column ``draw``.

    ``bucket_counts_df`` is the result of :func:`count_salt_buckets` for ``df``. Any extra columns joined to it
    are included in the output.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key, "lane").orderBy("draw", *tie_breakers)
    )
    ranked_df = (
        _with_salt(df, F.col("draw"))
        .withColumn("rank", row_number - 1)
        .join(bucket_counts_df, [key, "lane"])
    )
    return ranked_df.withColumn("rank", F.col("rows_before") + F.col("rank")).drop(
        "lane", "n_rows", "rows_before"
    )
