"""Validate raw records against the data dictionary and split them into clean and quarantine tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.operators.quality import with_validation_failures
from scoreatlas.storage.versions import new_version


class ScreenedRecords(NamedTuple):
    """The clean and quarantine tables. In ``quarantine``, ``failures`` maps each invalid column to a reason."""

    clean: DataFrame
    quarantine: DataFrame


def screen_records(
    records: DataFrame, dictionary: DataFrame, output: str
) -> ScreenedRecords:
    """Atomically publish the ``table=clean`` and ``table=quarantine`` partitions in one pass over the records."""
    validated_df = with_validation_failures(records, dictionary).withColumn(
        "table", F.expr("nvl2(failures, 'quarantine', 'clean')")
    )
    with new_version(output) as path:
        validated_df.write.partitionBy("table").parquet(path)
    published_df = records.sparkSession.read.schema(validated_df.schema).parquet(path)
    clean, quarantine = (
        published_df.filter(F.col("table") == name).drop("table")
        for name in ScreenedRecords._fields
    )
    return ScreenedRecords(clean.drop("failures"), quarantine)
