"""Additive models that predict a city's mean and each candidate's absence probability from candidate attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.exam import (
    ABSENT,
    AGE,
    ATTENDANCE,
    CANDIDATE_ID,
    EXPELLED,
    INCOME,
    PRESENT,
    SCHOOL_TYPE,
    TRAINEE,
)
from scoreatlas.models.effects import fit_additive_model
from scoreatlas.operators.columns import cast_flags, cast_measures
from scoreatlas.operators.ranking import join_null_safe
from scoreatlas.storage.scratch import stage

AGE_BAND_CUTS = (18, 20, 25, 30)


def compute_value_added(
    df: DataFrame, value_col: str, factors: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each group's ``n_rows``, ``observed_mean`` of ``value_col``, and ``expected_mean`` given ``factors``."""
    grouped = df.groupBy(*keys, *factors)
    group_stats = stage(
        grouped.agg(
            F.count(value_col).alias("n"), F.sum(value_col).alias("total")
        ).filter("n > 0")
    )
    predictions = fit_additive_model(
        group_stats.groupBy(*factors).agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        ),
        factors,
    )
    return (
        join_null_safe(group_stats, predictions, factors)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(total) / sum(n) AS observed_mean"),
            F.expr("sum(n * fitted) / sum(n) AS expected_mean"),
        )
    )


def predict_absence(records: DataFrame) -> DataFrame:
    """Return whether each candidate with known attendance ``missed`` a test, and the predicted probability.

    Fits a logistic regression on income band, school type, trainee flag and age band.
    """
    factors = [INCOME, SCHOOL_TYPE, TRAINEE, "age_band"]
    has_known_attendance = " AND ".join(
        f"{column} IN ({ABSENT}, {PRESENT}, {EXPELLED})" for column in ATTENDANCE
    )
    candidates = stage(
        cast_measures(cast_flags(records), [AGE, *ATTENDANCE])
        .filter(has_known_attendance)
        .withColumn(
            "age_band",
            F.expr(" + ".join(f"int({AGE} >= {cut})" for cut in AGE_BAND_CUTS)),
        )
        .selectExpr(
            CANDIDATE_ID, f"{ABSENT} IN ({', '.join(ATTENDANCE)}) AS missed", *factors
        )
        .distinct()
    )
    cells = candidates.groupBy(*factors).agg(
        F.count("*").alias("n"), F.count_if("missed").alias("total")
    )
    predictions = fit_additive_model(cells, factors, logistic=True)
    return join_null_safe(candidates, predictions, factors).selectExpr(
        CANDIDATE_ID, "missed", "fitted AS p_missed"
    )
