"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits
a few centroids per language to cover different scripts, styles and lengths. A text is assigned the language of
the centroid with the highest cosine similarity, and is rejected if it exceeds that language's distance threshold.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import (
    from_binary,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
)
from scoreatlas.llm.batches import groups, slice_by_text_size, text_udf
from scoreatlas.llm.tables import doc_id, sanitized_text
from scoreatlas.llm.words import normalize_letters
from scoreatlas.operators.ranking import top_k_per_group
from scoreatlas.storage.scratch import stage

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
# Limits the size of the broadcast model (128 KiB per centroid).
MAX_CENTROIDS = 1024

_KMEANS_ITERATIONS = 20
_HASH_FACTOR = np.uint32(0x9E3779B1)


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout, one per text."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each column of ``centroids``."""
        return np.array(
            [
                self.values[start:end] @ centroids.take(self.features[start:end], 0)
                for start, end in pairwise(self.offsets)
            ]
        )


class LanguageModel(NamedTuple):
    """Fitted model with one unit-norm column in ``centroids`` per entry of ``languages``.

    ``radii`` holds each centroid's cosine distance threshold, above which a text is rejected.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the hashed letter n-grams in each text. Word boundaries count as characters."""
    code_points, offsets = normalize_letters(texts)
    code_points = np.insert(code_points, offsets, 0)
    # An n-gram belongs to the text of its second character; a zero separator belongs to the preceding text.
    text_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets) + 1
    )
    is_letter = code_points != 0
    hashes = ~code_points[:-1] * _HASH_FACTOR
    keys = [(text_prefixes | hashes >> 32 - FEATURE_BITS)[is_letter[:-1]]]
    is_valid = is_letter[:-1] | is_letter[1:]
    for n in range(2, MAX_NGRAM_LENGTH + 1):
        last_chars = code_points[n - 1 :]
        hashes = (hashes[: len(last_chars)] + last_chars) * _HASH_FACTOR
        keys.append(
            (text_prefixes[: len(last_chars)] | hashes >> 32 - FEATURE_BITS)[is_valid]
        )
        is_valid = (is_valid & is_letter[n - 1 :])[:-1]
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    return SparseVectors(
        keys % N_FEATURES,
        np.diff(runs),
        np.searchsorted(keys >> FEATURE_BITS, np.arange(len(texts) + 1)),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors using sublinear (logarithmic) term frequency."""
    features, counts, offsets = count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return SparseVectors(
        features,
        weights
        / np.repeat(np.sqrt(segment_sums(weights**2, offsets)), np.diff(offsets)),
        offsets,
    )


def _idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_FEATURES, np.int64)
        for batch in slice_by_text_size(batches):
            totals += np.bincount(
                count_ngrams(batch["text"]).features, minlength=N_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    counts = (
        texts.mapInArrow(count_doc_frequencies, "feature bigint, n bigint")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    doc_frequencies = np.bincount(
        counts["feature"].to_numpy(), counts["n"].to_numpy(), N_FEATURES
    )
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _spherical_kmeans(vectors: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` unit-norm centroids as rows, and each vector's cosine distance to the nearest one."""
    labels = np.arange(len(vectors.offsets) - 1) % k
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = (
            labels[parent_indices(vectors.offsets)] * N_FEATURES + vectors.features
        )
        totals = np.bincount(flat_indices, vectors.values, k * N_FEATURES).reshape(
            k, -1
        )[np.unique(labels)]
        centroids = (
            totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1e-9)
        ).astype(np.float32)
        cosines = vectors.cosines(np.ascontiguousarray(centroids.T))
        labels, previous_labels = cosines.argmax(axis=1), labels
        if (labels == previous_labels).all():
            break
    return centroids, 1 - cosines.max(axis=1)


def _sample_per_language(texts: DataFrame, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows per ``language``, choosing those with the lowest ``draw`` hash."""
    # Bucket the hashes into bands that double in width. Only the bands needed to fill the sample are
    # shuffled, which limits the shuffle to about twice the sample size.
    banded = texts.withColumn(
        "band", F.length(F.bin(F.col("draw").bitwiseXOR(-(1 << 63))))
    )
    running_count = F.sum("count").over(Window.partitionBy("language").orderBy("band"))
    bands = (
        banded.groupBy("language", "band")
        .count()
        .withColumn("rows_before", running_count - F.col("count"))
    )
    required_bands = stage(bands.filter(F.col("rows_before") < sample_size))
    candidates = banded.join(
        F.broadcast(required_bands), ["language", "band"], "left_semi"
    )
    return top_k_per_group(candidates, ["language"], ["draw"], sample_size)


def fit_languages(
    docs: DataFrame,
    n_centroids: int = 4,
    sample_size: int = 1000,
    coverage: float = 0.995,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language classifier on the ``text`` of documents with a non-null ``lang``.

    Document frequencies use all labeled documents. Each language's centroids are fitted in a single task on a
    seeded sample of up to ``sample_size`` documents that contain a letter. Its radius is the ``coverage``
    quantile of the sample's cosine distances. If no documents qualify, the model has no languages.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    labeled = docs.dropna(subset="lang").select("lang", sanitized_text(), sample_hash)
    counts = dict(
        labeled.groupBy("lang").count().orderBy("lang").head(MAX_CENTROIDS + 1)
    )
    if len(counts) * n_centroids > MAX_CENTROIDS:
        raise ValueError(
            f"There are too many languages for {n_centroids} centroids each; the limit is {MAX_CENTROIDS}"
        )
    languages = list(counts)
    idf = _idf(labeled.select("text"), sum(counts.values()))

    def fit_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, sample in groups(batches, "language"):
            features, values, offsets = zip(
                *(tf_idf(batch["text"], idf) for batch in slice_by_text_size(sample))
            )
            offsets = sizes_to_offsets(np.concatenate(list(map(np.diff, offsets))))
            vectors = SparseVectors(
                np.concatenate(features), np.concatenate(values), offsets
            )
            centroids, distances = _spherical_kmeans(vectors, n_centroids)
            metadata = {
                "language": language,
                "radius": float(np.quantile(distances, coverage, method="higher")),
            }
            yield pa.RecordBatch.from_pylist(
                [metadata | {"centroid": centroid.tobytes()} for centroid in centroids]
            )

    indexed = labeled.withColumn(
        "language",
        (F.array_position(F.lit(languages).cast("array<string>"), labeled.lang) - 1),
    )
    with_letters = indexed.filter(F.col("text").rlike(r"\p{L}"))
    sample = _sample_per_language(with_letters, sample_size).sortWithinPartitions(
        "language", "draw"
    )
    fitted = sample.select("language", "text").mapInArrow(
        fit_centroids, "language bigint, radius double, centroid binary"
    )
    fitted = fitted.toArrow().sort_by("language")
    centroids = from_binary(fitted["centroid"].combine_chunks(), np.float32)[0].reshape(
        -1, N_FEATURES
    )
    centroid_languages = [languages[index] for index in fitted["language"].to_pylist()]
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.T),
        centroid_languages,
        fitted["radius"].to_numpy(),
    )


def _classify(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    # Append a zero column for the undetermined language. argmax selects it only if the model has no centroids.
    cosines = np.pad(
        tf_idf(texts, model.idf).cosines(model.centroids), ((0, 0), (0, 1))
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    nearest = np.where(has_letter, cosines.argmax(axis=1), len(model.languages))
    score = np.minimum(cosines[np.arange(len(texts)), nearest], 1)
    rejected = 1 - score > np.append(model.radii, 0)[nearest] + 1e-6
    language = pa.array([*model.languages, UNDETERMINED]).take(nearest)
    return pa.StructArray.from_arrays(
        [language, score.astype(float), rejected], ["lang_pred", "score", "rejected"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language using only its full text, without a shuffle.

    Returns ``doc_id``, the nearest language ``lang_pred`` (ties broken by code point order), its cosine
    similarity ``score``, and ``rejected``, which flags texts beyond the distance threshold. Null texts and texts
    without letters are labeled ``und``, scored 0 and rejected, as are all texts if the model has no languages.
    Null ids and duplicate rows are preserved, extra columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    result_schema = "lang_pred string, score double, rejected boolean"
    classify = text_udf(
        lambda texts: _classify(texts, LanguageModel(*broadcast_model.value)),
        result_schema,
    )
    return docs.select(doc_id(), classify(sanitized_text()).alias("found")).select(
        "doc_id", "found.*"
    )
