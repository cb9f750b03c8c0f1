"""Corrections to candidate records: full-record upserts and deletes that may be out of order or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreatlas.exam import ANALYSIS_COLUMNS, CANDIDATE_ID


def latest_correction_agg(*columns: str) -> Column:
    """Aggregate to the latest correction by ``issued_at``, with ``columns``. The highest id breaks ties."""
    return F.max(F.struct("issued_at", "correction_id", *columns))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each candidate.

    Deletes are kept as tombstones so that an older, late-arriving upsert cannot undo them.
    """
    latest = corrections.groupBy(CANDIDATE_ID).agg(
        latest_correction_agg("change_type", *ANALYSIS_COLUMNS).alias("latest")
    )
    return latest.select(CANDIDATE_ID, "latest.*")


def get_upserted_records(latest_corrections: DataFrame) -> DataFrame:
    """Return the records upserted by the latest corrections."""
    return latest_corrections.filter("change_type = 'upsert'").select(
        CANDIDATE_ID, *ANALYSIS_COLUMNS, "correction_id"
    )


def apply_corrections(records: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Apply the latest upserts and deletes to ``records``, adding the applied ``correction_id``, if any."""
    return records.join(latest_corrections, CANDIDATE_ID, "left_anti").unionByName(
        get_upserted_records(latest_corrections), allowMissingColumns=True
    )
