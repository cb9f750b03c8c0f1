"""Streaming aggregations over the correction feed.

Duplicates and late rows can arrive with unbounded delay, and no correction may be lost or double-counted,
so these jobs set no watermark. Their state holds every correction id and is therefore stored on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreatlas.exam import CANDIDATE_ID, STATE
from scoreatlas.operators.corrections import latest_correction_agg
from scoreatlas.operators.profiles import in_cohort
from scoreatlas.storage.versions import append_table, load_table
from scoreatlas.streaming.runner import (
    publish_whole,
    start_publishing,
    state_on_disk,
    get_table_folder,
)

LATE_AFTER_HOURS = 24


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return each candidate's latest state, relying on ``n_corrections`` increasing with every update."""
    return (
        states.groupBy(CANDIDATE_ID)
        .agg(F.max_by(F.struct("*"), "n_corrections").alias("state"))
        .select("state.*")
    )


def _upsert_candidates(changed: DataFrame, folder: str, batch_id: int) -> None:
    """Append only the changed candidates. Superseded rows are dropped on read and during compaction."""
    append_table(changed, folder, _get_latest_states, batch_id=batch_id)


def load_latest_corrections(spark: SparkSession, output: str) -> DataFrame:
    """Load the table maintained by :func:`track_latest_corrections`, as of its last committed batch."""
    return _get_latest_states(load_table(spark, get_table_folder(output)))


def track_latest_corrections(
    corrections: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each candidate's latest correction, resulting cohort membership and correction count."""
    is_in_cohort = F.coalesce(
        (F.col("change_type") == "upsert") & in_cohort(corrections), F.lit(False)
    )
    latest_df = (
        corrections.select(
            CANDIDATE_ID,
            "issued_at",
            "correction_id",
            "change_type",
            is_in_cohort.alias("in_cohort"),
        )
        .dropDuplicates(["correction_id"])
        .groupBy(CANDIDATE_ID)
        .agg(
            latest_correction_agg("change_type", "in_cohort").alias("latest"),
            F.count("*").alias("n_corrections"),
        )
        .select(
            CANDIDATE_ID,
            "latest.correction_id",
            "latest.change_type",
            "latest.in_cohort",
            "n_corrections",
        )
    )
    with state_on_disk(corrections.sparkSession):
        return start_publishing(
            latest_df, output, "update", _upsert_candidates, interval
        )


def track_daily_corrections(
    corrections: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count corrections, deletes and late arrivals by issue date and state. Late rows update their issue date."""
    daily_df = (
        corrections.selectExpr(
            "correction_id",
            "date(issued_at) AS issue_day",
            STATE,
            "change_type = 'delete' AS is_delete",
            f"received_at > issued_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
        )
        .dropDuplicates(["correction_id"])
        .groupBy("issue_day", STATE)
        .agg(
            F.count("*").alias("n_corrections"),
            F.count_if("is_delete").alias("n_deletes"),
            F.count_if("is_late").alias("n_late"),
        )
    )
    with state_on_disk(corrections.sparkSession):
        return start_publishing(daily_df, output, "complete", publish_whole, interval)
