"""Data quality checks on candidate records and audits of the resulting data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import CANDIDATE_ID, RECORD_COLUMNS
from scoreatlas.jobs.screening import screen_records
from scoreatlas.operators import quality
from scoreatlas.plans.common import cities, read_microdata
from scoreatlas.sources.tables import read_table
from scoreatlas.storage.scratch import new_scratch_path


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed casts per typed column and report the most frequent unparseable value."""
    return quality.audit_cast_losses(read_microdata(spark, data_dir))


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates excluded from the analysis cohort, by state and exclusion reason."""
    return quality.build_cohort_funnel(read_microdata(spark, data_dir))


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each city code for dropped rows or fan-out when joining candidates to boundaries."""
    return quality.reconcile_join_keys(
        read_microdata(spark, data_dir), cities(spark, data_dir)
    )


def validate_against_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write records to clean and quarantine tables, and return each candidate's validation failures."""
    dictionary = read_table(spark, data_dir, "data_dictionary")
    screened = screen_records(
        read_microdata(spark, data_dir),
        dictionary,
        output or new_scratch_path(spark, "screened"),
    )
    raw_values = F.create_map(
        *[item for name in RECORD_COLUMNS[1:] for item in (F.lit(name), name)]
    )
    failures = screened.quarantine.select(
        "*", F.explode("failures").alias("column_name", "reason")
    )
    raw_value = raw_values[F.col("column_name")].alias("raw_value")
    return failures.select(CANDIDATE_ID, "column_name", raw_value, "reason").distinct()
