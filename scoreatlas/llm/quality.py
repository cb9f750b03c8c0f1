"""Quality filtering with adaptive thresholds per language and source.

Each metric is summarized per language and source in a DDSketch (Masson, Rim and Lee, 2019), stored as a table
of logarithmic bucket counts. Sketches merge by adding counts, so the result is independent of partitioning and
small groups can fall back to language-level statistics. Thresholds are Tukey fences around the estimated
quartiles. Unlike percentile cutoffs, they reject nothing from a group that contains only clean documents.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import find, from_binary, parent_indices
from scoreatlas.llm.batches import text_udf
from scoreatlas.llm.hashing import mix64
from scoreatlas.llm.skew import join_lookup
from scoreatlas.llm.tables import doc_id, row_struct, sanitized_text
from scoreatlas.llm.words import (
    Spans,
    find_spans,
    find_words,
    hash_spans,
    in_range,
    build_shingles,
)
from scoreatlas.storage.scratch import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 5
BASE_FAILED_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_non_letters")

# This growth factor gives quantiles within 1% relative error. Values below the minimum are clamped to it.
_BUCKET_GROWTH_FACTOR = 1.02
_MIN_SKETCH_VALUE = 1e-6


class QualityRule(NamedTuple):
    """Rule that rejects documents whose ``ratio`` (SQL over ``COUNTS``) is far above the group's upper quartile.

    ``least_spread`` is a floor on the interquartile range (IQR), since most ratios barely vary in clean text.
    A ``two_sided`` rule also rejects values far below the lower quartile.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.8, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.13),
    QualityRule("capitals", "n_capitals / word_chars", 0.06),
    QualityRule("non_letters", "n_non_letters / word_chars", 0.08),
)


class QualityPolicy(NamedTuple):
    """Settings for quality thresholds, which lie ``reach`` IQRs beyond the quartiles.

    A group needs at least ``min_documents`` documents to get its own thresholds.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    min_documents: int = 30
    # Ratios are noisy below this word count, so thresholds widen with 1 / sqrt(n_words), like a standard error.
    steady_words: int = 50


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = find_spans(data != ord("\n"), offsets)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_indices = parent_indices(lines.offsets)[has_word]
    _, first_indices = np.unique(
        hash_spans(data, lines)[has_word] + mix64(text_indices), return_index=True
    )
    n_lines, n_distinct = (
        np.bincount(indices, minlength=len(offsets) - 1)
        for indices in (text_indices, text_indices[first_indices])
    )
    return n_lines, n_lines - n_distinct


def _count_repeated_words(data: np.ndarray, words: Spans) -> np.ndarray:
    """Count the words in each text covered by a shingle that occurs more than once in that text."""
    shingles = build_shingles(hash_spans(data, words), words.offsets, REPEAT_WIDTH)
    text_indices = parent_indices(shingles.offsets)
    keys = shingles.hashes + text_indices.astype(np.uint64)
    sorted_keys = np.sort(keys)
    repeated, _ = find(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys)
    newly_covered = np.minimum(
        np.diff(shingles.places[repeated], prepend=-REPEAT_WIDTH), REPEAT_WIDTH
    )
    return np.bincount(
        text_indices[repeated], newly_covered, len(words.offsets) - 1
    ).astype(np.int64)


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    data, offsets = from_binary(texts)
    words = find_words(data, offsets)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.offsets]
    )
    non_letters = np.flatnonzero(
        in_range(data, "!", "~") & ~in_range(data | 32, "a", "z")
    )
    n_lines, n_dup_lines = _count_duplicate_lines(data, offsets, words)
    counts = (
        np.diff(words.offsets),
        word_bytes - count_per_text(np.flatnonzero(data >> 6 == 0b10)),
        count_per_text(non_letters[np.isin(data[non_letters], list(SYMBOLS))]),
        n_dup_lines,
        _count_repeated_words(data, words),
        n_lines,
        count_per_text(np.flatnonzero(in_range(data, "A", "Z"))),
        count_per_text(non_letters),
    )
    return pa.StructArray.from_arrays(counts, COUNTS)


def compute_quality_metrics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols``, ``group`` (language and source), ``COUNTS`` and ``base_failed`` per document."""
    counts = text_udf(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )(sanitized_text())
    with_counts = docs.select(
        *passthrough_cols,
        F.struct("lang", "source").alias("group"),
        counts.alias("counts"),
    )
    return (
        with_counts.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", F.expr(BASE_FAILED_SQL))
    )


def build_quantile_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build sketches from documents that pass the base rules, as rows of ``group``, ``rule``, ``bucket`` and ``n``.

    The union of two sketch tables is the sketch of the combined corpora.
    """
    buckets = [
        F.expr(
            f"ceil(ln(greatest({rule.ratio}, {_MIN_SKETCH_VALUE})) / {math.log(_BUCKET_GROWTH_FACTOR)}D)"
        )
        for rule in rules
    ]
    values = metrics.filter("NOT base_failed").select(
        "group", F.posexplode(F.array(*buckets)).alias("rule", "bucket")
    )
    return values.groupBy("group", "rule", "bucket").agg(F.count("*").alias("n"))


def _compute_quartiles(sketches: DataFrame, scope: Column, n_rules: int) -> DataFrame:
    """Merge sketches by ``scope`` and return ``n_documents`` and per-rule ``quartiles`` for each scope."""
    merged = sketches.groupBy(scope.alias("scope"), "rule", "bucket").agg(
        F.sum("n").alias("n")
    )
    sketch_window = Window.partitionBy("scope", "rule")
    cdf = merged.withColumn(
        "share",
        F.sum("n").over(sketch_window.orderBy("bucket"))
        / F.sum("n").over(sketch_window),
    )

    def quantile_sql(rule_index: int, probability: float) -> str:
        return f"pow({_BUCKET_GROWTH_FACTOR}D, min(IF(rule = {rule_index} AND share >= {probability}, bucket, NULL))) * {2 / (1 + _BUCKET_GROWTH_FACTOR)}D"

    quartiles = [
        F.expr(
            f"struct({quantile_sql(index, 0.25)} AS lower, {quantile_sql(index, 0.75)} AS upper)"
        )
        for index in range(n_rules)
    ]
    return cdf.groupBy("scope").agg(
        (F.sum("n") / n_rules).alias("n_documents"),
        F.array(*quartiles).alias("quartiles"),
    )


def resolve_group_quartiles(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``quartiles`` per ``group``. Small groups fall back to language-level, then corpus-level quartiles."""
    sketches = stage(sketches)
    n_rules = len(policy.rules)
    eligible_quartiles = F.when(
        F.col("n_documents") >= policy.min_documents, F.col("quartiles")
    )
    by_group = _compute_quartiles(sketches, F.col("group"), n_rules).select(
        F.col("scope").alias("group"), eligible_quartiles.alias("own")
    )
    by_language = _compute_quartiles(sketches, F.struct("group.lang"), n_rules).select(
        "scope", eligible_quartiles.alias("language")
    )
    corpus_quartiles = (
        _compute_quartiles(sketches, F.lit(True), n_rules).select("quartiles").scalar()
    )
    joined = by_group.withColumn("scope", F.struct("group.lang")).join(
        by_language, "scope"
    )
    return joined.select(
        "group", F.coalesce("own", "language", corpus_quartiles).alias("quartiles")
    )


def _apply_rules(
    metrics: DataFrame, quartiles: DataFrame, policy: QualityPolicy, salt_hash: Column
) -> DataFrame:
    iqr_multiplier = F.expr(
        f"{policy.reach}D * sqrt(greatest(1, {policy.steady_words} / n_words))"
    )
    violations = []
    for index, rule in enumerate(policy.rules):
        value = F.expr(rule.ratio)
        lower = F.col("quartiles")[index].lower
        upper = F.col("quartiles")[index].upper
        deviation = (
            F.greatest(value - upper, lower - value)
            if rule.two_sided
            else value - upper
        )
        violations.append(
            F.when(
                deviation
                > iqr_multiplier * F.greatest(upper - lower, F.lit(rule.least_spread)),
                rule.name,
            )
        )
    failed_rules = F.when(F.col("base_failed"), F.array(F.lit("base"))).otherwise(
        F.array_compact(F.array(*violations))
    )
    evaluated = join_lookup(metrics, quartiles, "group", salt_hash, "left").withColumn(
        "failed_rules", failed_rules
    )
    return evaluated.withColumn("kept", F.size("failed_rules") == 0)


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and ``failed_rules`` for each document.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (occurrences of ``SYMBOLS``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    and ``n_repeat_words`` (words in a repeated 5-gram). Documents with fewer than ten words or more than 20%
    repeated words fail the base rules and are excluded from threshold estimation.

    Null or empty text fails the base rules. A null language or source is grouped like any other value, values
    exactly at a threshold pass, and duplicate rows count separately. Extra columns are ignored, and empty input
    gives empty output.
    """
    metrics = stage(compute_quality_metrics(docs, doc_id()))
    evaluated = _apply_rules(
        metrics,
        resolve_group_quartiles(build_quantile_sketches(metrics, policy.rules), policy),
        policy,
        F.xxhash64("doc_id"),
    )
    return evaluated.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_rules"
    )


def filter_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns.

    Metrics are computed twice to avoid shuffling the text.
    """
    quartiles = resolve_group_quartiles(
        build_quantile_sketches(compute_quality_metrics(docs), policy.rules), policy
    )
    return (
        _apply_rules(
            compute_quality_metrics(docs, row_struct()),
            quartiles,
            policy,
            F.xxhash64("row.doc_id"),
        )
        .filter("kept")
        .select("row.*")
    )
