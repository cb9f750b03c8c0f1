"""Score distribution queries: dispersion, percentiles, correlations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.exam import CANDIDATE_ID, CITY, SCHOOL, SCORES, STATE
from scoreatlas.operators import distributions
from scoreatlas.plans.common import read_cohort, read_microdata


def city_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, standard deviation and standard error per city and subject.

    These indicate how reliable each mean is.
    """
    return distributions.summarise_scores(read_cohort(spark, data_dir), [CITY, STATE])


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram per state and subject, with 20-point bins and cumulative shares."""
    return distributions.compute_score_histogram(read_cohort(spark, data_dir), [STATE])


def subject_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the five scores, per state and nationwide."""
    return distributions.compute_subject_correlations(read_cohort(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each subject, per state and nationwide."""
    return distributions.approx_score_quantiles(read_cohort(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of candidates, cities and schools, as a quick coverage check on loaded data."""
    columns_by_alias = {
        "n_candidates": CANDIDATE_ID,
        "n_cities": CITY,
        "n_schools": SCHOOL,
    }
    return distributions.approx_distinct_counts(
        read_microdata(spark, data_dir), columns_by_alias
    )


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a weighted 10% sample of the cohort, stratified so that every city is represented."""
    population = (
        read_cohort(spark, data_dir)
        .select(CANDIDATE_ID, CITY, STATE, *SCORES)
        .distinct()
    )
    return distributions.stratified_sample(
        population, [CITY, STATE], CANDIDATE_ID, seed=seed
    )
