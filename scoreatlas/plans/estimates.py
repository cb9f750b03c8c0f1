"""Queries that fit statistical models to the candidate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import (
    CANDIDATE_ID,
    CITY,
    COMPOSITE_SCORE,
    INCOME,
    SCHOOL_TYPE,
    SCORES,
    SEX,
    STATE,
    SUBJECTS,
)
from scoreatlas.functions.numbers import row_mean
from scoreatlas.models import additive
from scoreatlas.models.clustering import fit_k_means
from scoreatlas.models.linear import impute_linearly, principal_components
from scoreatlas.models.shrinkage import compute_shrunken_means
from scoreatlas.operators.profiles import build_city_profile
from scoreatlas.plans.common import read_cohort, read_microdata
from scoreatlas.storage.scratch import stage


def _with_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cohort(spark, data_dir).withColumn("mean_score", row_mean(SCORES))


def shrunken_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink city means towards the national mean so that small samples do not dominate the ranking."""
    return compute_shrunken_means(_with_mean_score(spark, data_dir), "mean_score", CITY)


def city_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean with the mean predicted from its candidates' income, school type and sex."""
    covariates = [INCOME, SCHOOL_TYPE, SEX]
    return additive.compute_value_added(
        _with_mean_score(spark, data_dir), "mean_score", covariates, [CITY, STATE]
    )


def absence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate's probability of missing a test, to assess selection bias in the cohort."""
    return additive.predict_absence(read_microdata(spark, data_dir))


def impute_essay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing essay scores in the cohort by linear regression on the four test scores."""
    *test_cols, essay_col = SCORES
    candidates = stage(
        read_cohort(spark, data_dir).select(CANDIDATE_ID, *SCORES).distinct()
    )
    return impute_linearly(candidates, essay_col, test_cols).selectExpr(
        CANDIDATE_ID, "prediction AS predicted_redacao", "n_train"
    )


def city_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five k-means clusters by their subject means, for a categorical map."""
    profile = build_city_profile(read_microdata(spark, data_dir)).filter(
        F.col(CITY).isNotNull()
    )
    # Round so that floating-point noise, which varies between runs, does not affect tie-breaking.
    clustered = fit_k_means(
        profile, SCORES, order=[F.round(COMPOSITE_SCORE, 6), CITY, STATE]
    )
    return clustered.select(CITY, STATE, COMPOSITE_SCORE, "type_no", "centre_distance")


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the five scores to check how well a single composite represents them."""
    return principal_components(
        read_cohort(spark, data_dir), dict(zip(SUBJECTS, SCORES))
    )
