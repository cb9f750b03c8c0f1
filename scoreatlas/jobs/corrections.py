"""Incrementally update a stored candidate table and its city profile as corrections arrive.

The table is merge-on-read: base records, written once and bucketed by candidate, plus a log of later corrections.
A merge appends to the log, so its cost scales with the corrections rather than the table size. Every snapshot is a
published version, so an interrupted run leaves the previous one readable.

A clustered initial load is shuffled once, by candidate id, for both deduplication and bucketing. The files preserve
this partitioning, so only the log has to be shuffled when it is joined to the base records.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import (
    ANALYSIS_COLUMNS,
    CANDIDATE_ID,
    CITY,
    HEAD_COUNT,
    SCORES,
    STATE,
)
from scoreatlas.operators.corrections import apply_corrections, get_latest_corrections
from scoreatlas.operators.partitions import has_hot_key, get_shuffle_partitions
from scoreatlas.operators.profiles import (
    aggregate_city_totals,
    filter_cohort,
    merge_totals,
    totals_to_profile,
    aggregate_score_totals,
    total_columns,
)
from scoreatlas.sources.tables import SCHEMAS
from scoreatlas.storage.clustered import read_clustered, write_clustered
from scoreatlas.storage.scratch import stage_with_metric, workspace, write_table
from scoreatlas.storage.versions import (
    get_current_version,
    new_part,
    new_version,
    require_version,
)

RECORDS_PER_BUCKET = 2_000_000
# Each task holds one file's records in memory while deduplicating them.
MIN_BUCKET_FILES = 8
# Subtracting a score of larger magnitude from a sum would cause catastrophic cancellation.
MAX_SUBTRACTED_SCORE = 1e6

_RECORDS_SCHEMA = f"{CANDIDATE_ID} bigint, {', '.join(f'{name} string' for name in ANALYSIS_COLUMNS)}, bucket int"
_LOG_SCHEMA = f"{SCHEMAS['corrections']}, bucket int"


def _bucket_id(n_buckets: int, n_files: int | None) -> Column:
    # Spark assigns rows to files by ``hash``, so using the same function keeps each file within one bucket.
    key_hash = (
        F.hash(F.col(CANDIDATE_ID).cast("bigint"))
        if n_files
        else F.xxhash64(CANDIDATE_ID)
    )
    return F.pmod(key_hash, F.lit(n_buckets)).cast("int")


def _read_log(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    if not parts:
        return spark.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{_LOG_SCHEMA}>>"))
        )
    return spark.read.schema(_LOG_SCHEMA).parquet(
        *[f"{part}/corrections" for part in parts]
    )


@dataclass(frozen=True)
class CandidateTable:
    """A snapshot of a stored candidate table. Both ``records`` and ``log`` have a ``bucket`` column.

    ``n_files`` is a multiple of ``n_buckets``, or ``None`` if the base records are not clustered.
    """

    n_buckets: int
    n_files: int | None
    records: DataFrame
    log: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CandidateTable":
        """Load the snapshot currently published in ``folder``."""
        version = require_version(folder)
        base_path, *log_parts = version.parts
        if n_files := version.notes.get("n_files"):
            records = read_clustered(
                spark, f"{base_path}/records", _RECORDS_SCHEMA, CANDIDATE_ID, n_files
            )
        else:
            records = spark.read.schema(_RECORDS_SCHEMA).parquet(f"{base_path}/records")
        return cls(
            version.notes["n_buckets"], n_files, records, _read_log(spark, log_parts)
        )

    def touched_by(self, corrections: DataFrame) -> "CandidateTable":
        """Filter the table to the candidates in ``corrections``, pruning unaffected buckets."""
        buckets = corrections.select(
            F.collect_set(_bucket_id(self.n_buckets, self.n_files))
        ).first()[0]
        bucket_filter = F.col("bucket").isin(buckets)
        records, log = (
            df.filter(bucket_filter).join(corrections, CANDIDATE_ID, "left_semi")
            for df in (self.records, self.log)
        )
        return replace(self, records=records, log=log)

    def entries(self, corrections: DataFrame) -> DataFrame:
        """Assign corrections to buckets and select the log's columns."""
        return corrections.withColumn(
            "bucket", _bucket_id(self.n_buckets, self.n_files)
        ).select(self.log.columns)

    def rows(self) -> DataFrame:
        """Return each candidate's record with the latest correction applied."""
        return apply_corrections(
            self.records.drop("bucket"), get_latest_corrections(self.log)
        )


def _deduplicate_per_file(records: DataFrame, n_files: int) -> DataFrame:
    """Deduplicate records and partition them to match the clustered table layout."""
    # A number's hash depends on its type, so cast the id to the type in the read schema.
    df = records.withColumn(CANDIDATE_ID, F.col(CANDIDATE_ID).cast("bigint"))
    # Deduplicate hot keys before repartitioning, or all their duplicates would be shuffled to one task.
    is_hot = has_hot_key(df, [CANDIDATE_ID], n_files)
    return (
        df.filter(~is_hot)
        .union(df.filter(is_hot).distinct())
        .repartition(n_files, CANDIDATE_ID)
        .distinct()
    )


@contextmanager
def _initial_load(
    records: DataFrame, folder: str, bucket_records: int, clustered: bool
) -> Iterator[str]:
    n_buckets = records.count() // bucket_records + 1
    # With fewer files than shuffle partitions, Spark would still shuffle the table for a join.
    files_per_bucket = max(
        MIN_BUCKET_FILES,
        math.ceil(get_shuffle_partitions(records.sparkSession) / n_buckets),
    )
    n_files = n_buckets * files_per_bucket if clustered else None
    df = records.select(CANDIDATE_ID, *ANALYSIS_COLUMNS)
    bucket = _bucket_id(n_buckets, n_files)
    with new_version(folder, n_buckets=n_buckets, n_files=n_files) as path:
        if clustered:
            deduped_df = _deduplicate_per_file(df, n_files).withColumn("bucket", bucket)
            write_clustered(
                deduped_df,
                f"{path}/records",
                CANDIDATE_ID,
                n_files,
                partition_by="bucket",
            )
        else:
            deduped_df = df.distinct().withColumn("bucket", bucket)
            deduped_df.repartitionById(n_buckets, "bucket").write.partitionBy(
                "bucket"
            ).parquet(f"{path}/records")
        yield path


@contextmanager
def _merge(table: CandidateTable, corrections: DataFrame, folder: str) -> Iterator[str]:
    with new_part(folder, n_buckets=table.n_buckets, n_files=table.n_files) as (
        path,
        parts_to_compact,
    ):
        entries = (
            _read_log(corrections.sparkSession, parts_to_compact)
            .unionByName(table.entries(corrections))
            .distinct()
        )
        # Sort so that readers can use Parquet statistics to skip buckets they do not need.
        entries.sort("bucket", CANDIDATE_ID, "correction_id").write.parquet(
            f"{path}/corrections"
        )
        yield path


def store_candidates(
    records: DataFrame, folder: str, bucket_records: int = RECORDS_PER_BUCKET
) -> None:
    """Create a candidate table from raw records, dropping exact duplicates."""
    with _initial_load(records, folder, bucket_records, clustered=True):
        pass


def merge_corrections(corrections: DataFrame, folder: str) -> None:
    """Merge corrections into a candidate table. The merge is idempotent."""
    table = CandidateTable.load(corrections.sparkSession, folder)
    with _merge(
        table, corrections.join(table.log, "correction_id", "left_anti"), folder
    ):
        pass


def load_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Load each candidate's current record, with the applied ``correction_id``, if any."""
    return CandidateTable.load(spark, folder).rows()


def store_city_profile(
    records: DataFrame, folder: str, bucket_records: int = RECORDS_PER_BUCKET
) -> None:
    """Create a candidate table with a city profile. It must only be updated through :func:`apply_batch`."""
    # Scores are summed in stored order, so another layout would change the last digits of published means.
    with _initial_load(records, folder, bucket_records, clustered=False) as path:
        base_df = records.sparkSession.read.schema(_RECORDS_SCHEMA).parquet(
            f"{path}/records"
        )
        write_table(aggregate_city_totals(base_df), f"{path}/profile")


def _read_profile_totals(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{require_version(folder).path}/profile")


def load_city_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Load the city profile as of the last committed batch."""
    return totals_to_profile(_read_profile_totals(spark, folder))


def apply_batch(batch: DataFrame, folder: str) -> None:
    """Merge a batch of corrections and update the profile atomically, in a single version.

    The affected candidates' old values are subtracted from the totals and their new values are added, so
    stale or replayed corrections have no net effect.
    """
    spark = batch.sparkSession
    table = CandidateTable.load(spark, folder)

    def aggregate_corrected_totals(snapshot: CandidateTable) -> DataFrame:
        return aggregate_city_totals(
            replace(
                snapshot, log=snapshot.log.unionByName(snapshot.entries(batch))
            ).rows()
        )

    with workspace(spark), _merge(table, batch, folder) as path:
        affected = table.touched_by(batch)
        previous_df, max_abs_score = stage_with_metric(
            filter_cohort(affected.rows()), F.max(F.greatest(*map(F.abs, SCORES)))
        )
        if max_abs_score is not None and max_abs_score > MAX_SUBTRACTED_SCORE:
            totals = aggregate_corrected_totals(table)
        else:
            retractions = aggregate_score_totals(
                previous_df, [CITY, STATE]
            ).withColumns({name: -F.col(name) for name in total_columns()})
            # Every affected candidate now has a correction, so the new values do not depend on the base records.
            additions = aggregate_corrected_totals(
                replace(affected, records=affected.records.limit(0))
            )
            totals = merge_totals(
                _read_profile_totals(spark, folder)
                .unionByName(retractions)
                .unionByName(additions),
                [CITY, STATE],
            )
        totals.filter(F.col(HEAD_COUNT) > 0).write.parquet(f"{path}/profile")


def refresh_city_profile(
    records: DataFrame, corrections: DataFrame, folder: str, batches: int = 2
) -> DataFrame:
    """Incrementally refresh a stored city profile and return it.

    The first run stores the profile of ``records``. All corrections whose ids are not yet in the table's log,
    including late-arriving ones, are then applied in ``batches`` equal intervals of ``received_at``.
    """
    spark = records.sparkSession
    if get_current_version(folder) is None:
        store_city_profile(records, folder)
    with workspace(spark):
        new_corrections = corrections.join(
            CandidateTable.load(spark, folder).log, "correction_id", "left_anti"
        )
        pending_df, (min_ts, max_ts) = stage_with_metric(
            new_corrections, F.expr("(min(received_at), max(received_at))")
        )
        cutoffs = (
            {min_ts + (max_ts - min_ts) * i / batches for i in range(1, batches + 1)}
            if min_ts
            else ()
        )
        for cutoff in sorted(cutoffs):
            in_batch = F.expr(f"received_at <= TIMESTAMP_NTZ '{cutoff}'")
            apply_batch(pending_df.filter(in_batch), folder)
            pending_df = pending_df.filter(~in_batch)
    return load_city_profile(spark, folder)
