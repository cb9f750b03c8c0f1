"""Least-squares and logistic regression with one effect per category of each factor.

Rows with identical factor values are interchangeable, so the model is fitted on *cells*: the observed combinations,
each with its row count ``n`` and response sum ``total``. Cells are never collected to the driver. Each L-BFGS step
makes one pass over them and returns a few aggregates per category. Steps are preconditioned with the exact Hessian
block for the most frequent categories and the diagonal for the rest, so correlated factors do not slow convergence.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.operators.ranking import with_running_totals
from scoreatlas.storage.scratch import stage_with_metric
from scoreatlas.tasks import batch_udf

MAX_FREQUENT_CATEGORIES = 256
MAX_PASSES = 1000

_LBFGS_HISTORY_SIZE = 20
# Cap the logistic step size, and clip log odds so that probabilities never round to 0 or 1.
_MAX_STEP, _MAX_LOG_ODDS = 4.0, 30.0
# A category with only one outcome (perfect separation) has no finite optimum, so a small ridge penalty is added.
# A logistic fit also stops early when the relative loss improvement over _STALL_STEPS steps is below _STALL_GAIN.
_RIDGE, _STALL_STEPS, _STALL_GAIN = 3e-6, 20, 1e-5


class _Slopes(NamedTuple):
    """The loss, gradient, Hessian diagonal and frequent-category Hessian block, evaluated at given effects."""

    loss: float
    gradient: np.ndarray
    diagonal: np.ndarray
    block: np.ndarray

    def with_ridge(self, effects: np.ndarray) -> "_Slopes":
        ridge_terms = effects @ effects / 2, effects, 1, np.eye(len(self.block))
        return _Slopes(
            *(term + _RIDGE * penalty for term, penalty in zip(self, ridge_terms))
        )


def _with_category_codes(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add ``codes``, the zero-based indices of each cell's categories, assigned by descending row count."""
    factor_values = F.array(
        *[F.struct(F.col(factor).cast("string").alias("text")) for factor in factors]
    )
    exploded = cells.select(
        "*", F.posexplode(factor_values).alias("_factor", "_category")
    )
    category_counts = exploded.groupBy("_factor", "_category").agg(
        F.sum("n").alias("n")
    )
    category_codes = with_running_totals(
        category_counts, [], [F.desc("n"), "_factor", "_category"]
    ).drop("n", "rows_total")
    grouped = exploded.join(category_codes, ["_factor", "_category"]).groupBy(
        *cells.columns
    )
    return grouped.agg(F.sort_array(F.collect_list("rows_before")).alias("codes"))


def _codes_to_numpy(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).T


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _evaluate_objective(
    cells: DataFrame, effects: np.ndarray, logistic: bool, n_frequent: int
) -> _Slopes:
    offsets = np.cumsum([1, len(effects), len(effects), n_frequent**2])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(offsets[-1])
        loss, gradient, diagonal, block = np.split(sums, offsets[:-1])
        for batch in batches:
            codes = _codes_to_numpy(batch["codes"])
            n = batch["n"].to_numpy()
            total = batch["total"].to_numpy()
            linear_pred = effects[codes].sum(axis=0)
            fitted = _sigmoid(linear_pred) if logistic else linear_pred
            curvature = n * fitted * (1 - fitted) if logistic else n
            loss += (
                n @ np.logaddexp(0, linear_pred) - total @ linear_pred
                if logistic
                else n @ (linear_pred - total / n) ** 2 / 2
            )
            for code in codes:
                np.add.at(gradient, code, n * fitted - total)
                np.add.at(diagonal, code, curvature)
            for a, b in product(codes, codes):
                is_frequent = np.maximum(a, b) < n_frequent
                np.add.at(
                    block,
                    a[is_frequent] * n_frequent + b[is_frequent],
                    curvature[is_frequent],
                )
        yield pa.record_batch(
            {"place": np.flatnonzero(sums), "amount": sums[sums != 0]}
        )

    partial_sums = cells.select("codes", "n", "total").mapInArrow(
        aggregate_partition, "place bigint, amount double"
    )
    indices, values = partial_sums.groupBy("place").sum("amount").toArrow().columns
    loss, *derivatives, block = np.split(
        np.bincount(indices.to_numpy(), values.to_numpy(), offsets[-1]), offsets[:-1]
    )
    objective = _Slopes(loss[0], *derivatives, block.reshape(n_frequent, n_frequent))
    return objective.with_ridge(effects) if logistic else objective


def _lbfgs_direction(
    current: _Slopes, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion (Nocedal, 1980) over past (step, gradient change) pairs."""
    gradient, alphas = current.gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient -= alphas[-1] * grad_delta
    # Use the pseudo-inverse because the effects are not identifiable: a constant can shift between factors.
    scale = np.sqrt(current.diagonal[: len(current.block)])
    inverse = np.linalg.pinv(
        current.block / np.outer(scale, scale), rcond=1e-12, hermitian=True
    )
    direction = gradient / current.diagonal
    direction[: len(scale)] = inverse @ (gradient[: len(scale)] / scale) / scale
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return -direction


def _minimise_loss(
    objective_fn: Callable[[np.ndarray], _Slopes],
    n_effects: int,
    tolerance: float,
    logistic: bool,
) -> np.ndarray:
    """Run L-BFGS and return the effects once the predicted loss reduction is within ``tolerance``."""
    effects, step = np.zeros(n_effects), None
    current = objective_fn(effects)
    # The history only needs to approximate curvature for categories outside the exact Hessian block.
    history = deque(maxlen=min(_LBFGS_HISTORY_SIZE, n_effects - len(current.block)))
    losses = deque([np.inf], maxlen=_STALL_STEPS)
    for _ in range(MAX_PASSES):
        if step is None:
            step = _lbfgs_direction(current, history)
            if (
                -step @ current.gradient <= tolerance
                or logistic
                and losses[0] < current.loss * (1 + _STALL_GAIN)
            ):
                return effects
            losses.append(current.loss)
            if logistic:
                step /= max(1, np.abs(step).max() / _MAX_STEP)
        trial = objective_fn(effects + step)
        descent = -step @ current.gradient
        ascent = step @ trial.gradient
        # Near convergence, directional derivatives detect overshoots that are too small to show in the loss.
        if ascent > 0.9 * descent or trial.loss > current.loss * (1 + 1e-9) + tolerance:
            step *= np.clip(descent / (descent + abs(ascent)), 0.1, 0.5)
            continue
        if descent + ascent > 0:
            history.append((step, trial.gradient - current.gradient))
        effects = effects + step
        current = trial
        step = None
    raise RuntimeError(f"The additive model did not converge in {MAX_PASSES} passes")


def fit_additive_model(
    cells: DataFrame,
    factors: Sequence[str],
    logistic: bool = False,
    n_frequent: int = MAX_FREQUENT_CATEGORIES,
) -> DataFrame:
    """Fit the model and return the ``fitted`` value of each cell. Null is treated as its own category."""
    # Least squares converges to about ten digits in the fitted values, and logistic loss to within 1e-10 per row.
    tolerance = "1e-10 * sum(n)" if logistic else "1e-21 * sum(pow(total, 2) / n)"
    cells, (n_effects, tolerance) = stage_with_metric(
        _with_category_codes(cells, factors),
        F.expr(f"(max(array_max(codes)) + 1, {tolerance})"),
    )
    effects = np.empty(0)
    if n_effects:
        effects = _minimise_loss(
            lambda x: _evaluate_objective(
                cells, x, logistic, min(n_frequent, n_effects)
            ),
            n_effects,
            tolerance,
            logistic,
        )

    def predict(codes: pa.Array) -> pa.Array:
        linear_pred = effects[_codes_to_numpy(codes)].sum(axis=0)
        return pa.array(_sigmoid(linear_pred) if logistic else linear_pred)

    return cells.select(*factors, batch_udf(predict, "double")("codes").alias("fitted"))
