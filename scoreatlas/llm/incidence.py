"""Build the document-by-shingle incidence matrix, pruned to entries that can contribute to a similar pair.

Most shingles occur in only one document. To find the shared ones, the matrix is partitioned into row *stripes* and
column *bands*. Each stripe sends its distinct shingles to their bands, packed into one message row per band. The
band computes document frequencies, assigns column ids to the shared shingles, and returns the ids to the stripe.
A shingle is shuffled once per stripe, regardless of how many of the stripe's documents contain it.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import (
    find,
    from_binary,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
    to_binary,
)
from scoreatlas.llm.batches import MAX_SLICE_ROWS, groups, slice_by_text_size
from scoreatlas.llm.hashing import mix64
from scoreatlas.llm.skew import get_shuffle_partitions
from scoreatlas.llm.tables import doc_id, sanitized_text
from scoreatlas.llm.words import build_lowercase_shingles
from scoreatlas.tasks import ddl_to_arrow_schema

# For each shingle, `holders` stores the index of the only stripe row containing it, or the negated row count if there
# are several. Those rows' indices and the stripe's document metadata bypass the bands in one negative-band message.
_MESSAGE_SCHEMA = (
    "band bigint, stripe bigint, shingles binary, holders binary, "
    "docs array<struct<doc_id bigint, text_hash bigint, n_shingles bigint>>"
)
_ROW_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, "
    "n_shared bigint, pattern binary, anchor bigint, columns array<bigint>"
)
_MERGE_ENTRIES = 1 << 21


def _scatter(
    docs: pa.RecordBatch, stripe_id: int, width: int, n_bands: int
) -> Iterator[dict]:
    shingles = build_lowercase_shingles(docs["text"], width)
    order = np.argsort(shingles.hashes)
    runs = run_offsets(shingles.hashes[order])
    hashes = shingles.hashes[order[runs[:-1]]]
    entries = np.sort(
        parent_indices(runs) * MAX_SLICE_ROWS + parent_indices(shingles.offsets)[order]
    )
    column, row = np.divmod(entries[run_offsets(entries)[:-1]], MAX_SLICE_ROWS)
    offsets = run_offsets(column)
    n_rows = np.diff(offsets)

    sizes = np.bincount(row, minlength=len(docs))
    doc_metadata = (
        docs.select(["doc_id", "text_hash"])
        .append_column("n_shingles", pa.array(sizes))
        .to_struct_array()
    )
    yield {
        "band": -1 - (mix64(np.array([stripe_id])) % n_bands).astype(np.int64),
        "stripe": [stripe_id],
        "shingles": [b""],
        "holders": [row[n_rows[column] > 1].astype("<i2").tobytes()],
        "docs": pa.ListArray.from_arrays([0, len(docs)], doc_metadata),
    }
    # The band id stands in for a hash's high bits, so only the low 48 bits are sent.
    band = ((hashes >> 32) * n_bands >> 32).astype(np.int64)
    band_offsets = run_offsets(band)
    yield {
        "band": band[band_offsets[:-1]],
        "stripe": np.full(len(band_offsets) - 1, stripe_id),
        "shingles": to_binary(
            hashes.view("<u2").reshape(-1, 4)[:, :3], 3 * band_offsets
        ),
        "holders": to_binary(
            np.where(n_rows > 1, -n_rows, row[offsets[:-1]]).astype("<i2"), band_offsets
        ),
        "docs": pa.nulls(len(band_offsets) - 1),
    }


def _decode_messages(
    messages: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode messages into flat arrays of hashes and ``holders`` values, plus per-message offsets."""
    row_refs, offsets = from_binary(messages["holders"], "<i2")
    hashes = np.zeros(len(row_refs), "<u8")
    hashes.view("<u2").reshape(-1, 4)[:, :3] = from_binary(messages["shingles"], "<u2")[
        0
    ].reshape(-1, 3)
    return hashes, row_refs, offsets


def _count_band(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return a band's sorted distinct hashes and their document frequencies."""

    def merge_counts(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = map(np.concatenate, zip(*partials))
        order = np.argsort(hashes)
        runs = run_offsets(hashes[order])
        return hashes[order[runs[:-1]]], segment_sums(
            counts[order].astype(np.int64), runs
        )

    buffer, n_unmerged = [], 0
    for hashes, row_refs, _ in map(_decode_messages, batches):
        if n_unmerged > _MERGE_ENTRIES:
            buffer, n_unmerged = [merge_counts(buffer)], 0
        buffer.append((hashes, np.maximum(-row_refs, 1)))
        n_unmerged += len(hashes)
    return merge_counts(buffer)


def _emit_shared_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process each band in two passes: count its shingles, then emit column ids for the shared ones."""
    for band, band_batches in groups(batches, "band"):
        passes = (messages for _, messages in groups(band_batches, "reading"))
        if band < 0:
            yield from (messages.drop_columns("reading") for messages in band_batches)
            continue
        shared_hashes, n_docs = _count_band(next(passes))
        shared_hashes = shared_hashes[n_docs > 1]
        n_docs = n_docs[n_docs > 1]
        # Column ids sort rare shingles before frequent ones.
        columns = (
            (2 * np.log2(n_docs)).astype(np.int64) << 56
            | band << 26
            | np.arange(len(shared_hashes))
        )
        for messages in next(passes):
            hashes, row_refs, offsets = _decode_messages(messages)
            hits, indices = find(shared_hashes, hashes)
            offsets = np.searchsorted(hits, offsets)
            payload = {
                "shingles": to_binary(columns[indices], offsets),
                "holders": to_binary(row_refs[hits], offsets),
            }
            yield pa.record_batch(
                {
                    name: payload.get(name, messages[name])
                    for name in messages.column_names[:-1]
                }
            )


def _gather(stripe: pa.Table, threshold: Fraction) -> pa.Table:
    (messages,) = stripe.sort_by("band").combine_chunks().to_batches()
    docs = pa.Table.from_struct_array(messages["docs"][0].values)
    sizes = docs["n_shingles"].to_numpy()
    row_refs = from_binary(messages["holders"][1:], "<i2")[0]
    n_rows = np.maximum(-row_refs, 1)
    rows = np.repeat(row_refs, n_rows)
    columns = np.repeat(from_binary(messages["shingles"], "<i8")[0], n_rows)
    rows[rows < 0] = from_binary(messages["holders"][:1], "<i2")[0]

    n_shared = np.bincount(rows, minlength=len(docs))
    n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0
    mask = n_shared[rows] > 0
    columns = columns[mask][np.lexsort((columns[mask], rows[mask]))]
    offsets = sizes_to_offsets(n_shared)

    hashes = mix64(columns)
    min_hashes = np.zeros(len(docs), np.int64)
    min_hashes[n_shared > 0] = np.minimum.reduceat(
        hashes.view(np.int64), offsets[:-1][n_shared > 0]
    )
    fingerprints = np.column_stack(
        [
            segment_sums(values, offsets) + mix64(sizes)
            for values in (hashes, mix64(hashes))
        ]
    )
    return pa.table(
        {
            **dict(zip(docs.column_names, docs.columns)),
            "node": messages["stripe"][0].as_py() * MAX_SLICE_ROWS
            + np.arange(len(docs)),
            "n_shared": n_shared,
            "pattern": to_binary(fingerprints, 2 * np.arange(len(docs) + 1)),
            "anchor": min_hashes,
            "columns": pa.ListArray.from_arrays(offsets, columns),
        }
    )


def build_incidence_matrix(
    docs: DataFrame, width: int, threshold: Fraction, stripe_bytes: int, band_bytes: int
) -> DataFrame:
    """Return one matrix row per document, with a unique ``node`` id, ``doc_id``, ``text_hash`` and ``n_shingles``.

    ``columns`` lists the ids of the ``n_shared`` shingles that also occur in other documents, rarest first. It is
    empty if the document shares too few to reach ``threshold`` with any other. Rows with the same size and columns
    have the same ``pattern`` (a fingerprint), and similar rows tend to have the same ``anchor`` (a MinHash).
    """
    n_tasks = get_shuffle_partitions(docs)
    schema = ddl_to_arrow_schema(_MESSAGE_SCHEMA)
    n_bands = n_tasks * (
        (docs.select(F.sum(F.octet_length("text"))).first()[0] or 0)
        // (n_tasks * band_bytes)
        + 1
    )

    def scatter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index, stripe in enumerate(slice_by_text_size(batches, stripe_bytes)):
            for messages in _scatter(
                stripe, stripe["task"][0].as_py() << 24 | index, width, n_bands
            ):
                yield pa.record_batch(messages).cast(schema)

    partition_id = F.spark_partition_id().alias("task")
    texts = docs.select(
        doc_id(), F.xxhash64("text").alias("text_hash"), sanitized_text(), partition_id
    )
    # A retried task must produce the same stripes, as some bands may already have messages from its first attempt.
    requests = texts.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
        scatter_partition, _MESSAGE_SCHEMA
    )
    by_band = requests.repartitionById(
        n_tasks, F.pmod("band", F.lit(n_tasks)).cast("int")
    )
    with_passes = by_band.withColumn(
        "reading", F.explode(F.expr("IF(band < 0, array(0), array(0, 1))"))
    )
    responses = with_passes.sortWithinPartitions("band", "reading").mapInArrow(
        _emit_shared_columns, _MESSAGE_SCHEMA
    )
    return responses.groupBy("stripe").applyInArrow(
        lambda stripe: _gather(stripe, threshold), _ROW_SCHEMA
    )
