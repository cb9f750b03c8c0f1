"""Queries that preview, cast and filter candidate records."""

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.exam import CANDIDATE_ID, CITY, SCORES, STATE, TRAINEE
from scoreatlas.operators import views
from scoreatlas.operators.columns import select_typed_columns
from scoreatlas.plans.common import read_cohort, read_microdata

RAW_VIEW = "raw_candidates"
TYPED_VIEW = "typed_candidates"

TRAINEE_SPELLINGS = f"""
    SELECT {STATE}, {TRAINEE}, count(*) AS n_rows, count(DISTINCT {CANDIDATE_ID}) AS n_candidates
    FROM {RAW_VIEW}
    GROUP BY {STATE}, {TRAINEE}
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five columns of ten arbitrary raw records."""
    return views.preview(read_microdata(spark, data_dir))


def sql_over_view(
    spark: SparkSession, data_dir: str, statement: str = TRAINEE_SPELLINGS
) -> DataFrame:
    """Run SQL against the ``raw_candidates`` view. By default, count raw trainee flag values per state."""
    return views.sql_over_view(read_microdata(spark, data_dir), RAW_VIEW, statement)


def materialize_subset(
    spark: SparkSession, data_dir: str, name: str = TYPED_VIEW
) -> DataFrame:
    """Cache the twelve typed analysis columns as the view ``name``, until that view is dropped."""
    return views.materialize(
        select_typed_columns(read_microdata(spark, data_dir)), name
    )


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate ID, city, state and scores of non-trainees who attended all four tests."""
    return read_cohort(spark, data_dir).select(CANDIDATE_ID, CITY, STATE, *SCORES)
