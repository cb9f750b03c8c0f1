"""Packing documents into training sequences using non-negative least squares.

Spark aggregates the corpus into a length histogram, :mod:`scoreatlas.llm.pack_plan` converts it into slots, and
each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import concat_ranges, to_binary
from scoreatlas.llm.batches import slice_by_text_size
from scoreatlas.llm.pack_plan import Slot, assign_pack_positions, plan_packs
from scoreatlas.llm.skew import count_salt_buckets, rank_by_hash
from scoreatlas.llm.tables import doc_id, sanitized_text
from scoreatlas.llm.tokens import ID_DTYPE, EncodeFn, make_task_encoder
from scoreatlas.storage.scratch import stage, stage_with_metric

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, full_before bigint"
# Small row groups keep the writer's buffers small and let many tasks read one file in parallel.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
}


def _split_documents(docs: DataFrame, encode: EncodeFn, window: int) -> DataFrame:
    """Tokenize each document and split it into full windows and a remainder.

    ``full_before`` is the number of preceding full windows in the same partition (``task``).
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_full = 0
        for batch in slice_by_text_size(batches):
            ids, offsets = encode(batch["text"])
            n_tokens = np.diff(offsets)
            n_pieces = -(-n_tokens // window)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            start = concat_ranges(0, n_pieces) * window
            length = np.minimum(n_tokens[doc_indices] - start, window)
            is_full = length == window
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": n_tokens[doc_indices],
                    "ids": to_binary(
                        ids, np.append(offsets[doc_indices] + start, len(ids))
                    ),
                    "full_before": n_full + np.cumsum(is_full) - is_full,
                }
            )
            n_full += is_full.sum()

    return (
        docs.select(doc_id(), sanitized_text())
        .mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
        .withColumn("task", F.spark_partition_id())
    )


def _place_full_windows(pieces: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Assign positions to full windows using per-partition counts. Return the pieces and their total count."""
    counts = pieces.groupBy("task").agg(F.count("*").alias("n_full"))
    n_preceding = F.sum("n_full").over(Window.orderBy("task")) - F.col("n_full")
    partition_offsets, n_full = stage_with_metric(
        counts.withColumn("earlier", n_preceding), F.sum("n_full")
    )
    return (
        pieces.join(partition_offsets, "task").withColumn(
            "position", F.expr(f"(earlier + full_before) * {window}")
        ),
        n_full or 0,
    )


def _place_remainders(
    pieces: DataFrame,
    window: int,
    depth: int,
    max_pad_tokens: float,
    seed: int,
    origin: int,
) -> DataFrame:
    pieces = pieces.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "doc_tokens"))
    bucket_counts = count_salt_buckets(pieces, "length")
    histogram = dict(bucket_counts.groupBy("length").agg(F.sum("n_rows")).collect())
    slots = assign_pack_positions(
        plan_packs(histogram, window, depth), window, max_pad_tokens
    )
    # Safe to broadcast: with a few packs per length, the slot count is bounded by the window, not the corpus size.
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.table(list(columns), Slot._fields))
    )

    with_slots = rank_by_hash(pieces, "length", bucket_counts, "ids").join(
        slots, "length"
    )
    slot_rank_sql = "(rank - first_rank)"
    position_sql = f"{origin} + position + {slot_rank_sql} div per_pack * {window} + {slot_rank_sql} % per_pack * length"
    return with_slots.filter(f"{slot_rank_sql} BETWEEN 0 AND n_pieces - 1").withColumn(
        "position", F.expr(position_sql)
    )


def _slice_ids(start: Column, length: Column) -> Column:
    return F.substring(
        "ids",
        (start * ID_DTYPE.itemsize + 1).cast("int"),
        (length * ID_DTYPE.itemsize).cast("int"),
    )


def _assign_sequences(pieces: DataFrame, window: int) -> DataFrame:
    """Convert positions to sequence ids and offsets, splitting pieces that cross a sequence boundary."""
    capacity_sql = f"{window} - position % {window}"
    parts = pieces.withColumn(
        "skip",
        F.explode(
            F.expr(f"IF(length > {capacity_sql}, array(0, {capacity_sql}), array(0))")
        ),
    )
    position = F.col("position") + F.col("skip")
    length = F.least(F.col("length") - F.col("skip"), window - position % window)
    return parts.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        length.alias("length"),
        _slice_ids(F.col("skip"), length).alias("ids"),
        "doc_tokens",
        F.expr(f"(position + skip) div {window} AS sequence_id"),
        (position % window).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    depth: int = 3,
    max_padding: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``window`` tokens, returning one row per piece.

    Documents are tokenized with the vocabulary at ``tokenizer_path`` and terminated with ``end_id``. Each full
    window is its own sequence. Remainders are combined up to ``depth`` at a time by least squares, and leftovers
    are packed greedily. A remainder is split only if its sequence's padding fraction would exceed
    ``max_padding``, so at most one sequence exceeds it; a value of 1 disables this splitting. ``seed`` breaks
    ties between pieces of equal length.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` (consecutive from 0) and ``offset`` (within the sequence, without gaps). Null or empty text
    yields one piece containing ``end_id``. Rows with a null or duplicate ``doc_id`` are also packed. Extra
    columns are ignored, and empty input gives empty output.
    """
    pieces = stage(
        _split_documents(
            docs, make_task_encoder(docs.sparkSession, tokenizer_path, end_id), window
        ),
        **_WRITE_OPTIONS,
    )
    full_windows, n_full = _place_full_windows(
        pieces.filter(F.col("length") == window), window
    )
    remainders = pieces.filter(F.col("length") < window)
    remainders = _place_remainders(
        remainders, window, depth, max_padding * window, seed, origin=n_full * window
    )
    return _assign_sequences(full_windows, window).union(
        _assign_sequences(remainders, window)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and its ordered ``pieces``.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    metadata_cols = ("offset", "length", "doc_id", "start")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*metadata_cols, "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.lit(np.full(window, pad_id, ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(
            ids, F.substring(padding, 1, (n_padding * ID_DTYPE.itemsize).cast("int"))
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
