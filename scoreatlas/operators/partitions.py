"""Helpers for sizing shuffles and detecting hot keys that cause data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Use enough hash buckets that a hot key's bucket contains few rows from other keys.
SLOTS_PER_TASK = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def has_hot_key(df: DataFrame, keys: Sequence[str], num_partitions: int) -> Column:
    """Return a predicate matching keys with more than one partition's share of the rows, plus a few false positives.

    Scans ``df`` eagerly. Rows are counted per hash bucket, so the aggregate stays small regardless of key
    cardinality, and fewer than ``num_partitions`` buckets can be hot. Null is treated as a regular key.
    """
    bucket = F.pmod(F.xxhash64(F.struct(*keys)), F.lit(num_partitions * SLOTS_PER_TASK))
    bucket_counts = df.groupBy(bucket.alias("slot")).count()
    threshold = bucket_counts.select(F.sum("count") / num_partitions).scalar()
    return bucket.isin(
        [row.slot for row in bucket_counts.filter(F.col("count") > threshold).collect()]
    )
