"""Distributed training and scoring of two Kneser-Ney bigram models, one for toxic and one for ordinary text.

Both models back off to continuation counts pooled across the two classes. An n-gram gets class-specific counts only
if it is discriminative: significantly more frequent in one class, by a factor of several, and across distinct
contexts, which duplicate texts cannot cause. All other n-grams, especially rare ones, use the pooled counts and so
favour neither class. There is no other size limit: the models are a table that grows with the training data.

A *word* here is a short subword token split from a run of letters, so stems are recognized in unseen word forms.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import (
    find,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from scoreatlas.llm.batches import slice_by_text_size, text_udf
from scoreatlas.llm.bloom import build_bloom_filter
from scoreatlas.llm.skew import join_salted
from scoreatlas.llm.words import Spans, find_spans, normalize_letters, hash_spans
from scoreatlas.storage.scratch import stage, stage_with_metric

CLASSES = ("ordinary", "toxic")
WORD_LETTERS = 4
# Words are encoded as hashes of this many bits, with 0 reserved for text boundaries. A bigram packs two of them.
WORD_BITS = 31
# Models with up to this many terms (24 MiB) are broadcast. Larger ones are joined, with the same result.
BROADCAST_TERMS = 1 << 20

_N_CODES = 1 << WORD_BITS
# Shared key for all out-of-vocabulary (OOV) words.
_OOV_KEY = 2 * _N_CODES
BASE_TERM_KEY = ~_OOV_KEY

_CONTINUATION_COLUMNS = tuple(f"{name}_after" for name in CLASSES)
_COUNT_BYTES = 4 << 20
_MIN_BIGRAM_COUNT = 3
# An n-gram is discriminative if it is over three times as frequent in one class, at the 1% significance level.
_TELLING_RATIO, _LEAST_EVIDENCE = 3, 6.63
# Terms are quantized to a fixed step so that floating-point sums do not depend on summation order.
_STEPS_PER_NAT = 1 << 24


class KneserNey(NamedTuple):
    """Both models as a materialized table of ``n_terms`` rows, each with a ``key`` and one log term per class.

    The log-probability of a word given the previous one is the sum of the ``BASE_TERM_KEY`` term (the OOV
    log-probability) and the terms for any of the bigram's :func:`term_keys` present in the table.
    """

    terms: DataFrame
    n_terms: int


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased word bigrams of ``texts``, including boundary tokens, and the per-text offsets."""
    code_points, offsets = normalize_letters(texts)
    runs = find_spans(code_points != 0, offsets)
    n_subwords = -((runs.starts - runs.ends) // WORD_LETTERS)
    subword_index = concat_ranges(0, n_subwords)
    starts = np.repeat(runs.starts, n_subwords) + subword_index * WORD_LETTERS
    ends = np.minimum(starts + WORD_LETTERS, np.repeat(runs.ends, n_subwords))
    words = Spans(starts, ends, sizes_to_offsets(n_subwords)[runs.offsets])
    codes = (hash_spans(code_points, words) >> 64 - WORD_BITS).astype(np.int64) ^ (
        subword_index > 0
    )
    codes = np.insert(np.maximum(codes, 1), words.offsets, 0)
    return codes[:-1] << WORD_BITS | codes[1:], words.offsets + np.arange(len(offsets))


def term_keys(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lookup keys for each bigram's second word, its first word's back-off weight, and the bigram itself."""
    return ~(bigrams % _N_CODES), ~(bigrams >> WORD_BITS) - _N_CODES, bigrams


def _per_class_columns(template: str) -> list[Column]:
    """Build one column per class from a SQL template, substituting the class name for ``{0}``."""
    return [F.expr(template.format(name)).alias(name) for name in CLASSES]


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial per-class counts for each bigram."""
    for batch in slice_by_text_size(batches, _COUNT_BYTES):
        bigrams, offsets = extract_bigrams(batch["text"])
        order = np.argsort(bigrams)
        runs = run_offsets(bigrams[order])
        label = np.repeat(batch["toxic"].to_numpy(), np.diff(offsets))[order]
        counts = [
            segment_sums((label == value).astype(np.int64), runs) for value in (0, 1)
        ]
        yield pa.record_batch(
            [bigrams[order[runs[:-1]]], *counts], ["bigram", *CLASSES]
        )


def _count_ngrams(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-class counts of unigrams and frequent bigrams by ``key``. Unigrams also get continuation counts."""
    partial_counts = labelled.mapInArrow(
        _count_bigrams, " bigint, ".join(["bigram", *CLASSES]) + " bigint"
    )
    bigrams = partial_counts.groupBy("bigram").agg(*_per_class_columns("sum({0})"))
    keys = f"slice(array(bigram % {_N_CODES}, bigram), 1, IF(ordinary + toxic < {_MIN_BIGRAM_COUNT}, 1, 2))"
    grouped = bigrams.selectExpr("*", f"posexplode({keys}) AS (n, key)").groupBy(
        "n", "key"
    )
    continuations = [
        F.expr(f"count_if({name} > 0) AS {name}_after") for name in CLASSES
    ]
    ngrams = stage(grouped.agg(*_per_class_columns("sum({0})"), *continuations))
    return ngrams.filter("n = 0").drop("n"), ngrams.filter("n = 1").select(
        "key", *CLASSES
    )


def _emit_preceding_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bigram occurrence with its preceding word and its text's class label."""
    for batch in slice_by_text_size(batches):
        bigrams, offsets = extract_bigrams(batch["text"])
        preceding_words = np.roll(bigrams, 1) >> WORD_BITS
        preceding_words[offsets[:-1]] = 0
        label = np.repeat(batch["toxic"].to_numpy(), np.diff(offsets))
        yield pa.record_batch(
            {"key": bigrams, "before": preceding_words, "label": label.astype(np.int8)}
        )


def _with_continuations(bigrams: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add per-class continuation counts (the number of distinct preceding words) to materialized bigrams."""
    occurrences = labelled.mapInArrow(
        _emit_preceding_words, "key bigint, before bigint, label tinyint"
    )
    # The Bloom filter removes most other bigrams before the shuffle, and the join drops the false positives.
    key_hash = F.xxhash64("key").alias("hash")
    candidates, _ = build_bloom_filter(bigrams.select(key_hash)).split(
        occurrences.select("*", key_hash)
    )
    counts = [
        F.count_if(F.col("label") == value).alias(name)
        for value, name in enumerate(_CONTINUATION_COLUMNS)
    ]
    return bigrams.join(
        candidates.drop("hash").distinct().groupBy("key").agg(*counts), "key"
    )


def _likelihood_ratio(count_cols: tuple[str, ...], totals: dict[str, int]) -> Column:
    """Compute the G-statistic for the null hypothesis that the class rates are within a factor of ``_TELLING_RATIO``."""
    ordinary, toxic = map(F.col, count_cols)
    total = ordinary + toxic
    odds = totals[count_cols[1]] / totals[count_cols[0]]
    low, high = (
        F.lit(limit / (1 + limit))
        for limit in (odds / _TELLING_RATIO, odds * _TELLING_RATIO)
    )
    expected = total * F.least(F.greatest(toxic / total, low), high)
    terms = (
        n * F.log(F.greatest(n, F.lit(1)) / mean)
        for n, mean in ((toxic, expected), (ordinary, total - expected))
    )
    return 2 * sum(terms)


def _unigram_probabilities(
    listed: DataFrame, totals: dict[str, int], discount: float
) -> DataFrame:
    """Return per-class probabilities for each ``word`` in the vocabulary ``listed``, and for all OOV words combined."""
    oov_counts = [
        F.expr(f"{totals[name]} - coalesce(sum({name}), 0) AS {name}")
        for name in _CONTINUATION_COLUMNS
    ]
    oov = listed.agg(*oov_counts).withColumns(
        {"word": F.lit(_OOV_KEY), "own": F.lit(False)}
    )
    words = stage(oov.union(listed.select(oov.columns)))
    mass = f"struct(sum(IF(own, 0, {{0}}_after)) AS pooled, sum(IF(own, least({{0}}_after, {discount}D), 0)) AS freed)"
    masses = words.agg(*_per_class_columns(mass)).first()
    shared = F.expr(" + ".join(_CONTINUATION_COLUMNS))
    n_shared = sum(totals[name] for name in _CONTINUATION_COLUMNS)

    def compute_probability(name: str, count_col: str) -> Column:
        # Words without class-specific counts split their class's pooled mass in proportion to the shared counts.
        pooled = shared * (masses[name].pooled / sum(mass.pooled for mass in masses))
        count = F.when(
            F.col("own"), F.greatest(F.col(count_col) - discount, F.lit(0))
        ).otherwise(pooled)
        return (
            (count + (masses[name].freed + discount) * shared / n_shared)
            / (totals[count_col] + discount)
        ).alias(name)

    return words.select(
        "word", *map(compute_probability, CLASSES, _CONTINUATION_COLUMNS)
    )


def _build_log_terms(
    words: DataFrame, bigrams: DataFrame, unigrams: DataFrame, discount: float
) -> DataFrame:
    """Interpolate the bigram and unigram probabilities, and return each probability factor as a log term."""
    bigrams = bigrams.select(
        "key",
        "context",
        "word",
        F.struct(*_per_class_columns(f"greatest({{0}} - {discount}D, 0)")).alias(
            "direct"
        ),
    )
    context_counts = words.select(
        F.col("key").alias("context"),
        F.struct(*_per_class_columns("greatest({0}, 1)")).alias("seen"),
    )
    discounted_totals = bigrams.groupBy("context").agg(
        F.struct(*_per_class_columns("sum(direct.{0})")).alias("spent")
    )
    contexts = stage(discounted_totals.join(context_counts, "context"))
    oov_probs = (
        unigrams.filter(F.col("word") == _OOV_KEY).select(F.struct(*CLASSES)).scalar()
    )

    unigram_terms = unigrams.withColumn("base", oov_probs).select(
        F.expr("~word AS key"),
        *_per_class_columns(f"ln({{0}} / IF(word = {_OOV_KEY}, 1, base.{{0}}))"),
    )
    backoff_terms = contexts.select(
        F.expr(f"~context - {_N_CODES}"),
        *_per_class_columns("ln(1 - spent.{0} / seen.{0})"),
    )
    bigram_terms = bigrams.join(contexts, "context").join(unigrams, "word")
    bigram_terms = bigram_terms.select(
        "key", *_per_class_columns("ln(1 + direct.{0} / (seen.{0} - spent.{0}) / {0})")
    )
    quantized = _per_class_columns(f"rint({{0}} * {_STEPS_PER_NAT}) / {_STEPS_PER_NAT}")
    return (
        unigram_terms.union(backoff_terms).union(bigram_terms).select("key", *quantized)
    )


def fit_language_models(labelled: DataFrame, discount: float = 0.75) -> KneserNey:
    """Fit both models on rows of ``text`` and ``toxic``, smoothing the bigram counts with an absolute ``discount``."""
    words, bigrams = _count_ngrams(labelled)
    # Add one pseudocount per class to reserve probability mass for words unseen in training.
    totals = words.agg(
        *[
            F.expr(f"coalesce(sum({name}), 0) + 1 AS {name}")
            for name in CLASSES + _CONTINUATION_COLUMNS
        ]
    )
    totals = totals.first().asDict()
    is_discriminative = (
        F.least(
            _likelihood_ratio(CLASSES, totals),
            _likelihood_ratio(_CONTINUATION_COLUMNS, totals),
        )
        > _LEAST_EVIDENCE
    )

    # A bigram must be discriminative on both counts, so compute continuation counts only if it passes on raw counts.
    bigrams = _with_continuations(
        stage(bigrams.filter(_likelihood_ratio(CLASSES, totals) > _LEAST_EVIDENCE)),
        labelled,
    )
    bigrams = bigrams.filter(is_discriminative).selectExpr(
        "*", f"key div {_N_CODES} AS context", f"key % {_N_CODES} AS word"
    )
    bigrams = stage(bigrams)
    predicted_words = bigrams.selectExpr("word", "true AS predicted").distinct()
    flagged_words = words.select(
        F.col("key").alias("word"),
        *_CONTINUATION_COLUMNS,
        is_discriminative.alias("own"),
    )
    vocab = flagged_words.join(predicted_words, "word", "left").filter(
        "own OR predicted"
    )
    return KneserNey(
        *stage_with_metric(
            _build_log_terms(
                words,
                bigrams,
                _unigram_probabilities(vocab, totals, discount),
                discount,
            )
        )
    )


def _sum_terms_by_broadcast(texts: DataFrame, terms: DataFrame) -> DataFrame:
    table = terms.toArrow().sort_by("key")
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    def score_batch(batch: pa.Array) -> pa.StructArray:
        (keys, *log_terms), (bigrams, offsets) = broadcast_terms.value, extract_bigrams(
            batch
        )
        # The base term has the smallest key, so it is at index 0.
        totals = np.array([values[0] * np.diff(offsets) for values in log_terms])
        for lookup_keys in term_keys(bigrams):
            hits, indices = find(keys, lookup_keys)
            totals += [
                segment_sums(values[indices], np.searchsorted(hits, offsets))
                for values in log_terms
            ]
        return pa.StructArray.from_arrays(list(totals / np.diff(offsets)), CLASSES)

    scores = text_udf(score_batch, ", ".join(f"{name} double" for name in CLASSES))(
        F.col("text")
    )
    return texts.select("row", scores.alias("both")).select("row", "both.*")


def _count_term_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the lookups of each term key per text."""
    for batch in slice_by_text_size(batches):
        bigrams, offsets = extract_bigrams(batch["text"])
        text_indices = parent_indices(offsets)
        for keys in (np.full_like(bigrams, BASE_TERM_KEY), *term_keys(bigrams)):
            keys = keys[np.lexsort((keys, text_indices))]
            runs = run_offsets(text_indices, keys)
            lookups = batch.drop_columns("text").take(text_indices[runs[:-1]])
            yield lookups.append_column("key", pa.array(keys[runs[:-1]])).append_column(
                "n", pa.array(np.diff(runs))
            )


def _sum_terms_by_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    lookups = texts.mapInArrow(
        _count_term_lookups,
        texts.selectExpr("row", "text_hash", "0L AS key", "0L AS n").schema,
    )
    # Most keys have no matching term. The Bloom filter removes those before the shuffle.
    candidates, _ = build_bloom_filter(
        terms.withColumn("hash", F.xxhash64("key"))
    ).split(lookups.withColumn("hash", F.xxhash64("key")))
    matched = join_salted(
        stage(candidates.drop("hash")), terms, "key", F.xxhash64("row", "text_hash")
    )
    # Duplicate rows are aggregated together, which does not change their per-word mean.
    totals = matched.groupBy("row", "text_hash").agg(
        *_per_class_columns(f"sum(n * {{0}}) / sum(IF(key = {BASE_TERM_KEY}, n, 0))"),
        F.count_if(F.col("key") == BASE_TERM_KEY).alias("n_rows"),
    )
    return totals.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))


def compute_log_likelihoods(texts: DataFrame, models: KneserNey) -> DataFrame:
    """Replace ``text`` with its mean per-word ``ordinary_log_likelihood`` and ``toxic_log_likelihood``."""
    sum_terms = (
        _sum_terms_by_broadcast
        if models.n_terms <= BROADCAST_TERMS
        else _sum_terms_by_join
    )
    scored = sum_terms(
        texts.select(F.struct(*texts.drop("text").columns).alias("row"), "text"),
        models.terms,
    )
    return scored.select(
        "row.*", *[F.col(name).alias(f"{name}_log_likelihood") for name in CLASSES]
    )
