"""Linear regression and PCA from a single aggregation of means and covariances."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.tasks import ddl_to_arrow_schema


class Moments(NamedTuple):
    """Count, means and covariance matrix of the complete rows. A constant column has exactly zero covariances."""

    n: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the row count, means and covariances of numeric columns in a single pass."""
    agg_groups = [
        [f"avg(`{column}`)" for column in columns],
        [f"double(min(`{column}`) < max(`{column}`))" for column in columns],
        [
            f"covar_pop(`{a}`, `{b}`)"
            for a, b in combinations_with_replacement(columns, 2)
        ],
    ]
    array_exprs = [f"array({', '.join(exprs)})" for exprs in agg_groups]
    n, *stats = (
        df.dropna(subset=list(columns)).selectExpr("count(*)", *array_exprs).first()
    )
    means, has_variance, pair_covariances = (
        np.array(values, dtype=float) for values in stats
    )
    covariance = np.zeros((len(columns), len(columns)))
    upper_indices = np.triu_indices(len(columns))
    covariance[upper_indices] = covariance[upper_indices[::-1]] = pair_covariances
    return Moments(n, means, covariance * np.outer(has_variance, has_variance))


def impute_linearly(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Return rows with a null ``target`` and non-null ``predictors``, adding a least-squares ``prediction``.

    The model is trained on the complete rows, counted in ``n_train``. Predictions are null if there are none.
    """
    moments = compute_moments(df, [*predictors, target])
    prediction = F.lit(None).cast("double")
    if moments.n:
        scale = np.where(moments.deviations > 0, moments.deviations, 1)[:-1]
        correlation = moments.covariance[:-1, :-1] / np.outer(scale, scale)
        slopes = (
            np.linalg.lstsq(
                correlation, moments.covariance[:-1, -1] / scale, rcond=1e-12
            )[0]
            / scale
        )
        terms = [
            (F.col(name) - mean) * slope
            for name, mean, slope in zip(
                predictors, moments.means.tolist(), slopes.tolist()
            )
        ]
        prediction = sum(terms, F.lit(float(moments.means[-1])))
    rows_to_impute = df.filter(F.col(target).isNull()).dropna(subset=list(predictors))
    return rows_to_impute.withColumns(
        {"prediction": prediction, "n_train": F.lit(moments.n).cast("bigint")}
    )


def principal_components(df: DataFrame, subject_cols: Mapping[str, str]) -> DataFrame:
    """Run PCA on the correlation matrix of ``subject_cols``, a mapping from subject name to column.

    Returns one row per ``component`` and ``subject``, with the ``loading`` and the component's ``variance_share``.
    Each component's largest-magnitude loading is positive. The result is empty if any column is constant.
    """
    moments = compute_moments(df, list(subject_cols.values()))
    rows = []
    if moments.n > 1 and moments.deviations.all():
        variances, eigenvectors = np.linalg.eigh(
            moments.covariance / np.outer(moments.deviations, moments.deviations)
        )
        for component, (variance, eigenvector) in enumerate(
            zip(variances[::-1], eigenvectors.T[::-1]), start=1
        ):
            variance_share = max(variance, 0.0) / len(subject_cols)
            for subject, loading in zip(
                subject_cols,
                eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()]),
            ):
                rows.append(
                    {
                        "component": component,
                        "subject": subject,
                        "loading": loading,
                        "variance_share": variance_share,
                    }
                )
    schema = "component int, subject string, loading double, variance_share double"
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, ddl_to_arrow_schema(schema)), schema
    )
