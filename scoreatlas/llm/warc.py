"""Write and scan WARC files (ISO 28500), either uncompressed or with one gzip member per record.

A scan divides a file into *segments* that cover every byte: valid records and the corrupt byte ranges between
them. After corrupt data, it resumes at the next valid record. Each record must fit in a task's memory.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.sources.folders import estimate_task_count
from scoreatlas.storage.filesystem import Folder
from scoreatlas.storage.scratch import stage
from scoreatlas.storage.versions import new_version
from scoreatlas.tasks import ddl_to_arrow_schema

FILE_BYTES = 1 << 29
# Larger files are split across tasks, each of which starts at the first valid record in its split.
SPLIT_BYTES = 1 << 30

_SEGMENT_SCHEMA = (
    "file_path string, offset bigint, length bigint, sha256 string, sound boolean, "
    "record_id string, record_type string, target_uri string, block binary"
)
_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_HEADER_BYTES = 1 << 24


class _Record(NamedTuple):
    end: int
    headers: dict[str, str]
    block: bytes


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check a block against a base16 or base32 digest. Digests with an unknown algorithm always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _parse_record(stream: BinaryIO, size: int) -> _Record | None:
    if stream.readline(10) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        return None
    headers, remaining_bytes = {}, _HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        if not line.endswith(b"\r\n") or _PLAIN_START in line[-10:]:
            return None
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()], remaining_bytes = value.strip(
            " \t\r\n"
        ), remaining_bytes - len(line)
    length = headers.get("content-length", "")
    start = stream.tell()
    if not (
        length.isascii()
        and length.isdigit()
        and len(length) < 20
        and start + int(length) <= size
    ):
        return None
    # Check the record terminator first, so a corrupt length does not load the rest of the file into memory.
    stream.seek(start + int(length))
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        return None
    stream.seek(start)
    record = _Record(
        start + int(length) + len(_RECORD_END), headers, stream.read(int(length))
    )
    return (
        record
        if _digest_matches(headers.get("warc-block-digest", ""), record.block)
        else None
    )


class _Scanner(NamedTuple):
    file: BinaryIO
    size: int
    zipped: bool

    def chunks(
        self, start: int, stop: int, overlap: int = 0
    ) -> Iterator[tuple[int, bytes]]:
        for offset in range(start, stop, _CHUNK_BYTES):
            self.file.seek(offset)
            yield offset, self.file.read(min(_CHUNK_BYTES + overlap, stop - offset))

    def record_at(self, start: int) -> _Record | None:
        if not self.zipped:
            self.file.seek(start)
            return _parse_record(self.file, self.size)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        for offset, chunk in self.chunks(start, self.size):
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if decompressor.eof:
                record = _parse_record(io.BytesIO(content), len(content))
                end = offset + len(chunk) - len(decompressor.unused_data)
                return (
                    record._replace(end=end)
                    if record and record.end == len(content)
                    else None
                )
        return None

    def next_record(self, start: int) -> int:
        """Return the offset of the first valid record at or after ``start``, or the file size if there is none."""
        marker = _GZIP_START if self.zipped else _PLAIN_START
        for offset, chunk in self.chunks(start, self.size, overlap=len(marker) - 1):
            position = -1
            while (position := chunk.find(marker, position + 1)) >= 0:
                if self.record_at(offset + position):
                    return offset + position
        return self.size

    def segments(self, start: int, stop: int, with_blocks: bool) -> Iterator[dict]:
        offset = start and self.next_record(start)
        stop = self.next_record(stop)
        while offset < stop:
            record = self.record_at(offset)
            digest = hashlib.sha256()
            end = min(record.end if record else self.next_record(offset + 1), stop)
            for _, chunk in self.chunks(offset, end):
                digest.update(chunk)
            headers = record.headers if record else {}
            yield {
                "offset": offset,
                "length": end - offset,
                "sha256": digest.hexdigest(),
                "sound": record is not None,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "target_uri": headers.get("warc-target-uri"),
                "block": record.block if record and with_blocks else None,
            }
            offset = end


def scan_warc(
    files_df: DataFrame, with_blocks: bool = False, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Scan the files in a file table and return one row per segment. ``*.gz`` files are treated as compressed.

    Each segment has a ``file_path``, an ``offset`` and ``length`` in the stored file, and the ``sha256`` of those
    bytes. ``sound`` is true for valid records that pass their checksums. These also have ``record_id``,
    ``record_type`` and ``target_uri`` from their headers, plus ``block`` if ``with_blocks`` is set. Empty files
    produce no segments.
    """
    schema = ddl_to_arrow_schema(_SEGMENT_SCHEMA)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            with io.BufferedReader(
                Folder(split["folder"]).open(split["file_path"]), _BUFFER_BYTES
            ) as file:
                scanner = _Scanner(
                    file, split["n_bytes"], split["file_path"].endswith(".gz")
                )
                for segment in scanner.segments(
                    split["start"], split["start"] + split_bytes, with_blocks
                ):
                    buffered_rows.append(segment | {"file_path": split["file_path"]})
                    buffered_bytes += max(
                        segment["length"], len(segment["block"] or b"")
                    )
                    if buffered_bytes > 4 * _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                        buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)

    split_starts = f"explode(sequence(0L, n_bytes - 1, {split_bytes})) AS start"
    splits_df = (
        files_df.filter("n_bytes > 0")
        .selectExpr("folder", "file_path", "n_bytes", split_starts)
        .dropna()
        .distinct()
    )
    return splits_df.repartitionByRange(
        estimate_task_count(files_df), "file_path", "start"
    ).mapInArrow(scan_splits, _SEGMENT_SCHEMA)


def _build_records(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    block = F.coalesce("html", F.lit("")).cast("binary")
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields_df = pages_df.select(
        "page_id",
        uri.alias("uri"),
        block.alias("block"),
        F.sha2(block, 256).alias("digest"),
    )
    record_id_hash = F.md5(F.to_json(F.struct("page_id", "uri", "digest")))
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\n"
        f"WARC-Date: {captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: %s\r\n"
        "WARC-Block-Digest: sha256:%s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.regexp_replace(
            record_id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        "uri",
        "digest",
        F.octet_length("block"),
    )
    record = F.concat(header.cast("binary"), "block", F.lit(_RECORD_END))
    # Sort so that a retried task writes identical bytes.
    sorted_df = fields_df.sortWithinPartitions("page_id", "uri", "digest")
    return sorted_df.select(
        record.alias("record"), F.spark_partition_id().alias("task")
    )


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Publish rows of ``page_id``, ``url`` and ``html`` as WARC resource records, and return the file table.

    Each task writes its own files without a shuffle, rolling over to a new file at about ``file_bytes``. Null
    HTML is written as an empty block, and a null URL as ``about:blank``. Duplicate rows produce identical
    records, extra columns are ignored, and empty input produces no files.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["task"].to_pylist(), batch["record"])
        )
        for file_index, first_row in zip(count(), rows):
            file_name = (
                f"pages-{first_row[0]:06d}-{file_index:04d}.warc" + ".gz" * compress
            )
            with Folder(path).replace(
                file_name, draft=f".{uuid.uuid4().hex}.draft"
            ) as file:
                for _, record in chain([first_row], rows):
                    file.write(
                        gzip.compress(record.as_py(), 6, mtime=0)
                        if compress
                        else record.as_buffer()
                    )
                    if (n_bytes := file.tell()) >= file_bytes:
                        break
            yield pa.record_batch(
                {"folder": [path], "file_path": [file_name], "n_bytes": [n_bytes]}
            )

    with new_version(folder) as path:
        return stage(
            _build_records(pages_df, captured_at).mapInArrow(
                write_partition, "folder string, file_path string, n_bytes bigint"
            )
        )
