"""Weighted source mixing, using subset sums to match target sizes at word granularity.

Each source is repeated in full as many times as its target allows. The remaining budget is filled from a
histogram of exact document sizes: mostly by proportional allocation, which preserves the source's size
distribution, then by a bounded knapsack. The allocated documents of each size are selected in seeded hash order.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreatlas.llm.hashing import mix64
from scoreatlas.llm.skew import count_salt_buckets, rank_by_hash
from scoreatlas.llm.tables import doc_id, row_struct
from scoreatlas.llm.words import WORD_PATTERN
from scoreatlas.operators.ranking import with_running_totals
from scoreatlas.storage.scratch import stage

# Portion of the budget reserved for the knapsack solver.
KNAPSACK_BUDGET = 1 << 16


class MixConfig(NamedTuple):
    """Settings for a mix of ``share`` times the corpus size, with at most ``max_repeats`` copies per document.

    ``size`` is a SQL expression for document size, such as a token count column. It defaults to the word count.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    size: str = f"regexp_count(text, r'{WORD_PATTERN}')"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, ordering sources by code point with nulls last."""
    ranked_sources = with_running_totals(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked_sources.select(
        "source",
        weight_array[(F.col("rows_before") % len(weights)).cast("int")].alias("weight"),
    )


def solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return document counts per size, capped at ``counts``, whose total size is closest to ``budget``.

    Ties go to the smaller total.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    bundles = []
    for index in np.argsort(mix64(sizes + seed)):
        size = int(sizes[index])
        remaining = min(int(counts[index]), 2 * budget // size) if size else 0
        n = 1
        # Binary splitting: bundles of 1, 2, 4, ... can represent any document count.
        while remaining and not reachable[budget]:
            n = min(n, remaining)
            new_totals = (
                np.flatnonzero(reachable[: -n * size] & ~reachable[n * size :])
                + n * size
            )
            reachable[new_totals], last_bundle[new_totals] = True, len(bundles)
            bundles.append((index, n))
            remaining, n = remaining - n, 2 * n

    totals = np.flatnonzero(reachable)
    selected_counts = np.zeros(len(sizes), np.int64)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        index, n = bundles[last_bundle[total]]
        selected_counts[index] += n
        total -= n * sizes[index]
    return selected_counts


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select for a budget below their total size."""
    rate = max(budget - KNAPSACK_BUDGET, 0) / max(int(sizes @ counts), 1)
    selected_counts = np.zeros(len(sizes), np.int64)
    carry = 0.0
    # Carry each size's rounding remainder over to the next smaller size.
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        carry += rate * sizes[index] * counts[index]
        selected_counts[index] = min(counts[index], max(carry // sizes[index], 0))
        carry -= selected_counts[index] * sizes[index]
    return selected_counts + solve_knapsack(
        sizes,
        counts - selected_counts,
        max(budget - int(sizes @ selected_counts), 0),
        seed,
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target. The target is its weight times a shared scale factor, up to its cap."""
    sizes = histogram.groupBy("origin").agg(F.expr("sum(size * n_docs) AS source_size"))
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.max("weight").alias("weight"))
    )
    sources = sizes.join(source_weights, "origin", "left").withColumn(
        "cap", F.col("source_size") * config.max_repeats
    )
    order = [F.expr("cap / weight").asc_nulls_last(), "origin"]
    sum_columns = {
        "cap": F.col("cap"),
        "weight": F.col("weight").cast("double"),
        "size": F.col("source_size"),
    }
    sources = with_running_totals(sources, [], order, sum_columns)
    # Water-filling: each row's candidate scale assumes only the preceding sources are capped. The maximum is correct.
    remaining_sql = f"{config.share}D * size_total - cap_before"
    scale = sources.filter("weight > 0").selectExpr(
        f"max(({remaining_sql}) / greatest(weight_total - weight_before, weight))"
    )
    target = F.least(
        F.coalesce(scale.scalar() * F.col("weight"), F.lit(0.0)),
        F.col("cap").cast("double"),
    )
    return sources.select("origin", "source_size", target.alias("target"))


def _compute_quotas(
    bucket_counts: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute full passes (``rounds``) and documents needing an extra copy (``n_extra``) per source and size."""

    def allocate_source_budget(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        rounds, budget = divmod(
            round(source["target"][0].as_py()), source["source_size"][0].as_py() or 1
        )
        extra_counts = fit_budget(
            source["size"].to_numpy(), source["n_docs"].to_numpy(), budget, config.seed
        )
        return source.append_column(
            "rounds", [np.full(len(source), rounds)]
        ).append_column("n_extra", [extra_counts])

    histogram = bucket_counts.groupBy("cell.origin", "cell.size").agg(
        F.sum("n_rows").alias("n_docs")
    )
    # Each source's group has one row per distinct size, so it is bounded by the size of its longest document.
    with_targets = histogram.join(
        stage(_compute_targets(histogram, weights, config)), "origin"
    )
    schema = with_targets.withColumns(
        dict.fromkeys(("rounds", "n_extra"), F.lit(None).cast("long"))
    ).schema
    quotas = with_targets.groupBy("origin.source").applyInArrow(
        allocate_source_budget, schema
    )
    return quotas.select(
        F.struct("origin", "size").alias("cell"),
        "source_size",
        "target",
        "rounds",
        "n_extra",
    )


def _with_size_and_hash(
    docs: DataFrame, passthrough_col: Column, config: MixConfig
) -> DataFrame:
    size = F.greatest(F.expr(config.size).cast("long"), F.lit(0))
    # Wrapping the source in a struct makes the join null-safe. Cast to the type Parquet will return,
    # since a cast within the join would trigger a second shuffle.
    join_key = F.struct(F.struct("source"), size).cast(
        "struct<origin:struct<source:string>,size:bigint>"
    )
    return docs.select(
        passthrough_col,
        join_key.alias("cell"),
        F.xxhash64(F.lit(config.seed), doc_id(), "text").alias("draw"),
    )


def _with_copy_counts(
    sized_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    bucket_counts = count_salt_buckets(sized_docs, "cell")
    ranked = rank_by_hash(
        sized_docs,
        "cell",
        stage(
            bucket_counts.join(_compute_quotas(bucket_counts, weights, config), "cell")
        ),
    )
    return ranked.withColumn("copies", F.expr("rounds + IF(rank < n_extra, 1, 0)"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` for each document.

    ``weights`` has ``source`` and ``weight`` columns. The mix is allocated by weight, with each ``target`` capped
    at ``max_repeats`` times the source's size and the excess redistributed to other sources. Documents are never
    split: ``taken`` is ``copies`` times ``size``. The result depends on the seed but not on partitioning.

    Null text has size 0, and null is treated as its own source. Sources without a positive weight get zero
    copies; if a source has multiple weights, the largest is used. Duplicate rows are separate documents and may
    get different copy counts. Extra columns are ignored, and empty input gives empty output.
    """
    mixed = _with_copy_counts(
        stage(_with_size_and_hash(docs, doc_id(), config)), weights, config
    )
    return mixed.selectExpr(
        "doc_id",
        "cell.size",
        "source_size",
        "target",
        "copies * cell.size AS taken",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mixed corpus by repeating each row, with all columns, by its :func:`plan_mix` copy count."""
    mixed = _with_copy_counts(
        _with_size_and_hash(docs, row_struct(), config), weights, config
    )
    return mixed.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
