"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by document.

A store is a published version containing these files, all little-endian:

``shards/N.ids``
    Raw token ids in ascending ``doc_id`` order, 16 bits each if the vocabulary fits and 32 bits otherwise.
``index/N.mph``
    The index partition for keys whose fingerprint is N modulo the partition count: a 64-bit key count, the hash
    function's displacements, then one ``INDEX_ENTRY_DTYPE`` entry per slot.
``keys/``
    All keys, as Parquet. The index stores only fingerprints, so it cannot enumerate the keys.
``manifest.json``
    The token id width, the number of index partitions, and the global token offset of each shard.

A key consists of ``doc_id`` and ``copy``, the zero-based row number among rows with that ``doc_id``.
"""

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import (
    sizes_to_offsets,
    concat_ranges,
    iter_bounded_slices,
    to_binary,
)
from scoreatlas.llm import perfect_hash
from scoreatlas.llm.batches import groups, slice_by_text_size
from scoreatlas.llm.hashing import mix64
from scoreatlas.llm.perfect_hash import (
    DISPLACEMENT_DTYPE,
    bucket_count,
    get_buckets,
    get_slots,
)
from scoreatlas.llm.skew import get_shuffle_partitions
from scoreatlas.llm.tables import doc_id, sanitized_text
from scoreatlas.llm.tokens import (
    ID_DTYPE,
    EncodeFn,
    get_max_token_id,
    make_task_encoder,
)
from scoreatlas.operators.ranking import with_running_totals
from scoreatlas.storage.filesystem import Folder
from scoreatlas.storage.scratch import stage
from scoreatlas.storage.versions import new_version, require_version
from scoreatlas.tasks import batch_udf

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
# Approximate number of keys that one task indexes, or holds in memory during a lookup.
KEYS_PER_PARTITION = 1 << 19

_HEADER_BYTES = 8
_READ_IDS = 1 << 20
_KEY_SCHEMA = "doc_id bigint, copy bigint"
_LOCATION_SCHEMA = "shard bigint, offset bigint, n_tokens bigint"
_DOC_LOCATION_SCHEMA = f"doc_id bigint, {_LOCATION_SCHEMA}"


def _shard_name(shard: int) -> str:
    return f"shards/{shard:06d}.ids"


def _partition_name(partition_id: int) -> str:
    return f"index/{partition_id:06d}.mph"


def _compute_fingerprints(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
    """Fingerprint each key. For ``copy`` 0, distinct ids never collide, so the index cannot confuse them."""
    copies = np.where(doc_ids.is_null(), ~copies.to_numpy(), copies.to_numpy())
    return pa.array(mix64(doc_ids.fill_null(0).to_numpy()).view(np.int64) ^ copies)


def _with_index_partition(keys_df: DataFrame, n_partitions: int) -> DataFrame:
    fingerprinted_df = keys_df.withColumn(
        "fingerprint", batch_udf(_compute_fingerprints, "bigint")("doc_id", "copy")
    )
    return fingerprinted_df.withColumn(
        "part", F.pmod("fingerprint", F.lit(n_partitions)).cast("int")
    )


def _entries_offset(n_keys: int) -> int:
    return _HEADER_BYTES + bucket_count(n_keys) * DISPLACEMENT_DTYPE.itemsize


class TokenStore(NamedTuple):
    """Handle to a published store. It holds no open files, so it can be passed to tasks and data loaders."""

    path: str
    id_bytes: int
    n_parts: int
    shard_starts: list[int]

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if not found. Takes four reads at any store size, without Spark."""
        key = _compute_fingerprints(
            pa.array([doc_id], pa.int64()), pa.array([copy])
        ).to_numpy()
        folder = Folder(self.path)
        partition_name = _partition_name(key[0] % self.n_parts)
        if not folder.exists(partition_name):
            return None
        with folder.open(partition_name) as index_file:

            def read_item(
                dtype: np.dtype, start: int, position: np.ndarray
            ) -> np.ndarray:
                return np.frombuffer(
                    index_file.read_at(
                        dtype.itemsize, start + dtype.itemsize * int(position[0])
                    ),
                    dtype,
                )

            n_keys = int.from_bytes(index_file.read_at(_HEADER_BYTES, 0), "little")
            slot = get_slots(
                key,
                read_item(DISPLACEMENT_DTYPE, _HEADER_BYTES, get_buckets(key, n_keys)),
                n_keys,
            )
            fingerprint, offset, shard, n_tokens = read_item(
                INDEX_ENTRY_DTYPE, _entries_offset(n_keys), slot
            )[0].item()
        if fingerprint != key[0]:
            return None
        with folder.open(_shard_name(shard)) as shard_file:
            return self._read_ids(shard_file, offset, n_tokens)

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.path}/keys")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Look up documents by ``doc_id`` and an optional ``copy`` column, which defaults to 0.

        Returns one row per distinct matched key, with ``doc_id``, ``copy``, ``start`` (the global token offset),
        ``n_tokens`` and ``ids``. Only keys and offsets are shuffled, never token ids.
        """
        copy = F.coalesce(
            F.col("copy") if "copy" in keys_df.columns else F.lit(0), F.lit(0)
        ).cast("long")
        requested_df = _with_index_partition(
            keys_df.select(doc_id(), copy.alias("copy")).distinct(), self.n_parts
        )
        partitioned_df = requested_df.repartitionById(
            get_shuffle_partitions(keys_df), "part"
        ).sortWithinPartitions("part")
        locations_df = partitioned_df.mapInArrow(
            self._locate, f"{_KEY_SCHEMA}, {_LOCATION_SCHEMA}"
        )
        by_shard_df = locations_df.repartitionById(
            max(len(self.shard_starts), 1), F.col("shard").cast("int")
        )
        output_schema = f"{_KEY_SCHEMA}, start bigint, n_tokens bigint, ids binary"
        return by_shard_df.sortWithinPartitions("shard", "offset").mapInArrow(
            self._fetch, output_schema
        )

    def _read_ids(
        self, shard_file: pa.NativeFile, offset: int, count: int
    ) -> np.ndarray:
        content = shard_file.read_at(count * self.id_bytes, offset * self.id_bytes)
        return np.frombuffer(content, f"<u{self.id_bytes}", count).astype(ID_DTYPE)

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(self.path)
        for partition_id, partition_batches in groups(batches, "part"):
            if not folder.exists(_partition_name(partition_id)):
                continue
            index = folder.read(_partition_name(partition_id))
            n_keys = int.from_bytes(index[:_HEADER_BYTES], "little")
            displacements = np.frombuffer(
                index, DISPLACEMENT_DTYPE, bucket_count(n_keys), _HEADER_BYTES
            )
            entries = np.frombuffer(
                index, INDEX_ENTRY_DTYPE, n_keys, _entries_offset(n_keys)
            )
            for batch in partition_batches:
                keys = batch["fingerprint"].to_numpy()
                candidates = entries[
                    get_slots(keys, displacements[get_buckets(keys, n_keys)], n_keys)
                ]
                location_columns = {
                    name: candidates[name].astype(np.int64)
                    for name in ("shard", "offset", "n_tokens")
                }
                location_batch = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "copy": batch["copy"],
                        **location_columns,
                    }
                )
                yield location_batch.filter(candidates["fingerprint"] == keys)

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groups(batches, "shard"):
            with Folder(self.path).open(_shard_name(shard)) as shard_file:
                for batch in shard_batches:
                    offsets, sizes = (
                        batch["offset"].to_numpy(),
                        batch["n_tokens"].to_numpy(),
                    )
                    batch = batch.append_column(
                        "start", pa.array(offsets + self.shard_starts[shard])
                    )
                    # Fetch nearby documents in a single read.
                    for rows in iter_bounded_slices(
                        np.append(offsets, offsets[-1] + sizes[-1]), _READ_IDS
                    ):
                        chunk_offsets = offsets[rows] - offsets[rows.start]
                        chunk = self._read_ids(
                            shard_file,
                            offsets[rows.start],
                            chunk_offsets[-1] + sizes[rows][-1],
                        )
                        ids = to_binary(
                            chunk[concat_ranges(chunk_offsets, sizes[rows])],
                            sizes_to_offsets(sizes[rows]),
                        )
                        yield batch[rows].select(
                            ["doc_id", "copy", "start", "n_tokens"]
                        ).append_column("ids", ids)


def _write_shards(
    docs_df: DataFrame, path: str, encode: EncodeFn, id_bytes: int
) -> DataFrame:
    """Write one shard per ``doc_id`` range and return each document's location."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groups(batches, "shard"):
            with Folder(path).replace(
                _shard_name(shard), draft=f"shards/.{uuid.uuid4().hex}.draft"
            ) as shard_file:
                tokens_written = 0
                for batch in slice_by_text_size(shard_batches):
                    ids, offsets = encode(batch["text"])
                    shard_file.write(ids.astype(f"<u{id_bytes}").tobytes())
                    location_columns = {
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            "shard": batch["shard"],
                            **location_columns,
                        }
                    )
                    tokens_written += len(ids)

    # The last two fields avoid skew by spreading a heavily duplicated id or row across several shards.
    sort_key = F.struct("doc_id", F.xxhash64("text"), F.spark_partition_id())
    keyed_df = docs_df.select(doc_id(), sanitized_text()).withColumn("order", sort_key)
    sorted_df = (
        keyed_df.repartitionByRange("order").sortWithinPartitions("order").drop("order")
    )
    locations_df = stage(
        sorted_df.withColumn("shard", F.spark_partition_id().cast("long")).mapInArrow(
            write_partition, _DOC_LOCATION_SCHEMA
        )
    )
    numbered_df = with_running_totals(locations_df, ["doc_id"], ["shard", "offset"])
    return stage(
        numbered_df.withColumnRenamed("rows_before", "copy").drop("rows_total")
    )


def _write_index(locations_df: DataFrame, path: str, n_partitions: int) -> None:
    def write_partition(partition: pa.Table) -> pa.Table:
        keys = partition["fingerprint"].to_numpy()
        displacements = perfect_hash.build_displacements(keys)
        entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
        slots = get_slots(keys, displacements[get_buckets(keys, len(keys))], len(keys))
        for name in INDEX_ENTRY_DTYPE.names:
            entries[name][slots] = partition[name].to_numpy()
        content = (
            len(keys).to_bytes(_HEADER_BYTES, "little")
            + displacements.tobytes()
            + entries.tobytes()
        )
        Folder(path).write(_partition_name(partition["part"][0].as_py()), content)
        return pa.table({"n_keys": [len(keys)]})

    _with_index_partition(locations_df, n_partitions).groupBy("part").applyInArrow(
        write_partition, "n_keys bigint"
    ).agg(F.sum("n_keys")).first()


def write_token_store(
    docs_df: DataFrame, folder: str, tokenizer: str, end_id: int
) -> TokenStore:
    """Encode every text with the vocabulary file ``tokenizer``, append ``end_id``, and publish the store.

    Files are renamed into place when complete, so task retries are safe, and the store atomically replaces any
    previous one in ``folder``. A null or empty text encodes to just ``end_id``. Every row is stored: null ids sort
    first, and rows with the same id are ordered by text hash and numbered by ``copy``. Extra columns are
    ignored, and empty input produces an empty store.
    """
    id_bytes = 2 if max(get_max_token_id(tokenizer), end_id) < 1 << 16 else 4
    with new_version(folder) as path:
        locations_df = _write_shards(
            docs_df,
            path,
            make_task_encoder(docs_df.sparkSession, tokenizer, end_id),
            id_bytes,
        )
        locations_df.select("doc_id", "copy").write.parquet(f"{path}/keys")
        shard_stats = (
            locations_df.groupBy("shard")
            .agg(F.count("*").alias("n_keys"), F.sum("n_tokens").alias("n_ids"))
            .toArrow()
        )
        n_partitions = max(
            get_shuffle_partitions(docs_df),
            int(shard_stats["n_keys"].to_numpy().sum()) // KEYS_PER_PARTITION + 1,
        )
        _write_index(locations_df, path, n_partitions)
        shard_sizes = np.bincount(
            shard_stats["shard"].to_numpy(), shard_stats["n_ids"].to_numpy()
        ).astype(np.int64)
        manifest = {
            "id_bytes": id_bytes,
            "n_parts": n_partitions,
            "shard_starts": sizes_to_offsets(shard_sizes)[:-1].tolist(),
        }
        Folder(path).write("manifest.json", json.dumps(manifest).encode())
    return open_token_store(folder)


def open_token_store(folder: str) -> TokenStore:
    """Open the latest published store in ``folder``."""
    path = require_version(folder).path
    return TokenStore(path, **json.loads(Folder(path).read("manifest.json")))
