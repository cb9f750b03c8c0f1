"""Quantile and natural breaks classification for map legends. Equal values always share a class."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.operators.ranking import with_running_totals, value_counts
from scoreatlas.storage.scratch import stage_with_metric

NUM_CLASSES = 5

# The squared error of natural breaks exceeds the optimum by at most this fraction.
MAX_EXCESS_ERROR = 0.01
INITIAL_BINS = 4096
_SPLIT_FACTOR = 16
# Finite replacement for costs that overflow.
_LARGE_FLOAT = 1e300


def assign_quantile_classes(
    df: DataFrame, value_col: str, n_classes: int = NUM_CLASSES
) -> DataFrame:
    """Add ``class_no``, ``class_min`` and ``class_max`` for equal-frequency classes. Ties may make them uneven."""
    class_no = f"int({n_classes} * rows_before DIV rows_total) + 1 AS class_no"
    value_classes = value_counts(df.dropna(subset=value_col), [], value_col).selectExpr(
        value_col, class_no
    )
    limits = value_classes.groupBy("class_no").agg(
        F.min(value_col).alias("class_min"), F.max(value_col).alias("class_max")
    )
    # The broadcast side has one row per class.
    class_lookup = value_classes.join(F.broadcast(limits), "class_no")
    return df.join(class_lookup, value_col).select(
        *df.columns, "class_no", "class_min", "class_max"
    )


def _split_into_bins(
    ranked: DataFrame, rank_ranges: Sequence[tuple[int, int]], n_bins: int
) -> pd.DataFrame:
    """Split each (first rank, number of values) range into ``n_bins`` bins and collect per-bin statistics."""
    bin_no = F.lit(None)
    for i, (first_rank, n_values) in enumerate(rank_ranges):
        range_bin_no = F.expr(
            f"{i * n_bins} + (rank - {first_rank}) * {n_bins} DIV {n_values}"
        )
        bin_no = F.when(
            F.col("rank").between(first_rank, first_rank + n_values - 1), range_bin_no
        ).otherwise(bin_no)
    binned = ranked.withColumn("bin", bin_no).dropna(subset="bin")
    # Subtract the bin minimum to keep the sum of squares numerically stable for large values.
    binned = binned.withColumn(
        "step", F.col("value") - F.min("value").over(Window.partitionBy("bin"))
    )
    bin_stats = binned.groupBy("bin").agg(
        F.expr("min(rank) AS first_rank"),
        F.expr("count(*) AS n_values"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(count) AS rows"),
        F.expr("min(value) + sum(count * step) / sum(count) AS centre"),
        F.expr(
            "sum(count * step * step) - pow(sum(count * step), 2) / sum(count) AS spread"
        ),
    )
    return bin_stats.toArrow().to_pandas()


def _find_optimal_breaks(
    bins: pd.DataFrame, n_classes: int, free: np.ndarray
) -> tuple[float, list[int], list[int]]:
    """Find the breaks between bins that minimise the squared error (Fisher, 1958).

    Returns the error, the first bin of each class, and the skipped bins. One bin flagged in the ``free`` mask
    may be skipped at no cost between adjacent classes.
    """
    means, counts, bin_sse = (
        bins[name].to_numpy() for name in ("centre", "rows", "spread")
    )
    # DP tables indexed by (number of classes, exclusive end bin): the cost, the start of the last class, and
    # whether a bin is skipped after it.
    cost = np.full((n_classes + 1, len(bins) + 1), np.inf)
    cost[:, 0] = 0.0
    no_skip_cost = cost.copy()
    start = np.zeros(cost.shape, int)
    skips = np.zeros(cost.shape, bool)
    for stop in range(1, len(bins) + 1):
        # Accumulate backwards from the end of the class so that outliers outside it do not reduce precision.
        offset = means[stop - 1 :: -1] - means[stop - 1]
        weight = counts[stop - 1 :: -1]
        sum_squares = np.cumsum(bin_sse[stop - 1 :: -1] + weight * offset**2)
        total_costs = (
            cost[:-1, :stop]
            + np.fmin(
                sum_squares - np.cumsum(weight * offset) ** 2 / np.cumsum(weight),
                _LARGE_FLOAT,
            )[::-1]
        )
        start[1:, stop], no_skip_cost[1:, stop] = total_costs.argmin(
            axis=1
        ), total_costs.min(axis=1)
        skips[1:-1, stop] = free[stop - 1] & (
            no_skip_cost[1:-1, stop - 1] < no_skip_cost[1:-1, stop]
        )
        cost[:, stop] = np.where(
            skips[:, stop], no_skip_cost[:, stop - 1], no_skip_cost[:, stop]
        )

    best_n_classes = n_classes - int(cost[::-1, -1].argmin())
    min_cost = cost[best_n_classes, -1]
    class_starts = []
    skipped_bins = []
    stop = len(bins)
    for class_no in range(best_n_classes, 0, -1):
        if skips[class_no, stop]:
            skipped_bins.append(stop := stop - 1)
        if stop:
            class_starts.insert(0, stop := start[class_no, stop])
    return min_cost, class_starts, skipped_bins


def _compute_class_limits(
    df: DataFrame, value_col: str, n_classes: int, initial_bins: int
) -> list[tuple[float, float]]:
    counts = df.groupBy(F.col(value_col).alias("value")).count()
    ranked, n_values = stage_with_metric(
        with_running_totals(counts, [], ["value"]).withColumnRenamed(
            "rows_before", "rank"
        )
    )
    if not n_values:
        return []
    bins = _split_into_bins(ranked, [(0, n_values)], max(initial_bins, n_classes))
    while True:
        bins = bins.sort_values("first_rank", ignore_index=True)
        cost, class_starts, _ = _find_optimal_breaks(
            bins, n_classes, free=np.zeros(len(bins), bool)
        )
        # Skipping bins that contain a break cannot increase the cost, so this is a lower bound for any set of breaks.
        lower_bound, _, bins_to_split = _find_optimal_breaks(
            bins, n_classes, free=bins["n_values"].to_numpy() > 1
        )
        if not bins_to_split or cost <= (1 + MAX_EXCESS_ERROR) * lower_bound:
            return [
                (bins["low"][start], bins["high"][stop - 1])
                for start, stop in pairwise([*class_starts, len(bins)])
            ]
        rank_ranges = (
            bins.loc[bins_to_split, ["first_rank", "n_values"]].to_numpy().tolist()
        )
        bins = pd.concat(
            [
                bins.drop(bins_to_split),
                _split_into_bins(ranked, rank_ranges, _SPLIT_FACTOR),
            ]
        )


def classify_natural_breaks(
    df: DataFrame,
    value_col: str,
    n_classes: int = NUM_CLASSES,
    initial_bins: int = INITIAL_BINS,
) -> DataFrame:
    """Add ``class_no``, ``class_min`` and ``class_max`` for classes that minimise within-class variance.

    Spark aggregates the distinct values into ``initial_bins`` bins, and the error of the best breaks between bins
    is compared with a lower bound on the optimum. Bins that may contain a better break are split until the error
    is provably within ``MAX_EXCESS_ERROR`` of the optimum.
    """
    df = df.dropna(subset=value_col)
    class_expr = F.lit(None).cast(
        "struct<class_no:int,class_min:double,class_max:double>"
    )
    for class_no, (low, high) in enumerate(
        _compute_class_limits(df, value_col, n_classes, initial_bins), start=1
    ):
        fields = {
            "class_no": class_no,
            "class_min": float(low),
            "class_max": float(high),
        }
        class_struct = F.struct(
            *[F.lit(value).alias(name) for name, value in fields.items()]
        )
        class_expr = F.when(
            F.col(value_col) >= fields["class_min"], class_struct
        ).otherwise(class_expr)
    return df.withColumn("_class", class_expr).select(*df.columns, "_class.*")
