"""Toxicity scoring with two Kneser-Ney language models, one trained on toxic and one on non-toxic text.

A text's score is a logistic function of the difference between its two per-word log-likelihoods. The models
come from :mod:`scoreatlas.llm.kneser_ney`, and the logistic calibration is fitted on held-out labelled texts.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.llm.bloom import build_bloom_filter
from scoreatlas.llm.kneser_ney import (
    KneserNey,
    fit_language_models,
    compute_log_likelihoods,
)
from scoreatlas.llm.skew import join_lookup
from scoreatlas.llm.tables import doc_id, sanitized_text

# One in this many training texts is held out from the n-gram counts for score calibration.
_CALIBRATION_PARTS = 5
# Per-word log-likelihood differences beyond this many nats are scaled logarithmically.
_LINEAR_RANGE = 0.01


class ToxicityModel(NamedTuple):
    """The two language models and the logistic calibration that maps their margin to a score."""

    language_models: KneserNey
    slope: float
    intercept: float


def _compute_margins(texts_df: DataFrame, models: KneserNey) -> DataFrame:
    """Replace ``text`` with its per-word log-likelihood under each model and the ``margin`` between them."""
    log_likelihood_ratio = F.col("toxic_log_likelihood") - F.col(
        "ordinary_log_likelihood"
    )
    return compute_log_likelihoods(texts_df, models).withColumn(
        "margin", F.asinh(log_likelihood_ratio / _LINEAR_RANGE)
    )


def _calibrate(margins_df: DataFrame) -> tuple[float, float]:
    """Fit the logistic slope and intercept using Newton's method on a margin histogram of a few hundred bins."""
    bins = (
        margins_df.groupBy(F.round("margin", 1).alias("margin"), "toxic")
        .count()
        .toArrow()
        .sort_by("margin")
    )
    design = np.column_stack((bins["margin"].to_numpy(), np.ones(len(bins))))
    labels = bins["toxic"].to_numpy()
    counts = bins["count"].to_numpy()
    # A weak prior keeps the coefficients finite when the classes are separable or data is scarce.
    prior_mean = np.array([2.0, -3.0])
    prior_strength = 0.05
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (counts * (labels - probs)) - prior_strength * (
            coefficients - prior_mean
        )
        step = np.linalg.solve(
            (design.T * counts * probs * (1 - probs)) @ design
            + prior_strength * np.eye(2),
            gradient,
        )
        coefficients += step / max(1, np.abs(step).max() / 2)
    return max(float(coefficients[0]), 0.01), float(coefficients[1])


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, discount: float = 0.75
) -> ToxicityModel:
    """Fit a model on all documents with a ``toxic`` label of 0 or 1 in ``labels_df``, joined on ``doc_id``.

    Label rows containing a null are ignored, and a document with conflicting labels is treated as toxic. Both
    classes must be present for the model to distinguish between texts.
    """
    valid_labels_df = (
        labels_df.select(doc_id(), F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    # The Bloom filter keeps unlabelled texts out of the shuffle, even when there are too many labels to broadcast.
    id_hash = F.xxhash64(doc_id()).alias("hash")
    candidates_df, _ = build_bloom_filter(valid_labels_df.select(id_hash)).split(
        docs_df.select(doc_id(), "text", id_hash)
    )
    labelled_df = join_lookup(
        candidates_df, valid_labels_df, "doc_id", F.xxhash64("text")
    ).select(sanitized_text(), "toxic")
    # Split by text hash so that duplicates of a calibration text cannot leak into the training set.
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_PARTS)) == 0
    models = fit_language_models(labelled_df.filter(~is_held_out), discount)
    return ToxicityModel(
        models, *_calibrate(_compute_margins(labelled_df.filter(is_held_out), models))
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document independently on its full text. Shuffles only if the model is too large to broadcast.

    Returns one row per document with ``doc_id``, a ``score`` from 0 to 1 estimating the probability of toxicity,
    and the per-word log-likelihood under each model. Text that is null, empty or has no letters is scored as
    having zero words. Identical texts get identical scores. Null ids and duplicate rows are preserved, extra
    columns are ignored, and empty input produces empty output.
    """
    margins_df = _compute_margins(
        docs_df.select(doc_id(), sanitized_text()), model.language_models
    )
    score = 1 / (1 + F.exp(-model.slope * F.col("margin") - model.intercept))
    return margins_df.select(
        "doc_id",
        score.alias("score"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )
