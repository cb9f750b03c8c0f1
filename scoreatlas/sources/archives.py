"""Extract many zip archives into one folder.

Work is distributed by member rather than by archive, and each member is streamed, so neither a large
archive nor a large member has to fit in memory. Path conflicts are resolved in Spark before anything is written.
"""

import codecs
import hashlib
import io
import lzma
import posixpath
import shutil
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import IO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.sources.delimited import LATIN1, UTF8
from scoreatlas.sources.folders import estimate_task_count
from scoreatlas.storage.filesystem import Folder, escapes_folder, qualify_path
from scoreatlas.storage.scratch import stage
from scoreatlas.storage.versions import new_version
from scoreatlas.tasks import map_rows

# Errors raised by corrupt or unsupported content. Storage errors are excluded so that they fail the task
# and Spark retries it.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)

_MEMBER_SCHEMA = (
    "folder string, file_path string, delivered_at timestamp_ntz, entry int, member string, path string, "
    "n_bytes bigint, listed boolean, escapes boolean, sha256 string, charset string"
)
_CHUNK_BYTES = 1 << 20


class _ArchiveFile(io.BufferedReader):
    """Reader that raises the ``OSError`` that ``zipfile`` expects when seeking before the start of a short archive."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_END and self.raw.size() + offset < 0:
            raise io.UnsupportedOperation("Cannot seek before the start")
        return super().seek(offset, whence)


@contextmanager
def _open_archive(folder: str, file_path: str) -> Iterator[zipfile.ZipFile]:
    with _ArchiveFile(Folder(folder).open(file_path)) as file:
        try:
            archive = zipfile.ZipFile(file)
        except zipfile.BadZipFile as error:
            # zipfile also wraps storage errors in BadZipFile, so re-raise the original error.
            if isinstance(error.__context__, OSError) and not isinstance(
                error.__context__, io.UnsupportedOperation
            ):
                raise error.__context__ from None
            raise
        with archive:
            yield archive


def _list_members(archives: Iterator[dict]) -> Iterator[dict]:
    """Yield one row per entry, or a single row with no entry if the archive's central directory is corrupt."""
    for archive in archives:
        try:
            with _open_archive(archive["folder"], archive["file_path"]) as zip_file:
                entries = zip_file.infolist()
                if any(
                    not 0 <= info.header_offset < archive["n_bytes"] for info in entries
                ):
                    raise zipfile.BadZipFile("A member lies outside the file")
        except _CORRUPT_ARCHIVE_ERRORS:
            yield archive
            continue
        last_index_by_name = {
            info.filename: index for index, info in enumerate(entries)
        }
        for index, info in enumerate(entries):
            yield archive | {
                "entry": index,
                "member": info.filename,
                "path": posixpath.normpath(info.filename),
                "n_bytes": info.file_size,
                "listed": last_index_by_name[info.filename] == index
                and not info.is_dir(),
                "escapes": escapes_folder(info.filename),
            }


def _pair_with_archive(
    members: Iterator[dict],
) -> Iterator[tuple[dict, zipfile.ZipFile]]:
    """Yield (member, archive) pairs, opening an archive once for each group of consecutive members."""
    for (folder, file_path), group in groupby(
        members, lambda member: (member["folder"], member["file_path"])
    ):
        with _open_archive(folder, file_path) as archive:
            for member in group:
                yield member, archive


def _compute_digest_and_charset(stream: IO[bytes]) -> dict:
    """Compute a member's SHA-256 digest and detect its charset, assuming it is text, in a single pass."""
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder(UTF8)()
    charset = UTF8
    while True:
        digest.update(chunk := stream.read(_CHUNK_BYTES))
        if charset == UTF8:
            try:
                decoder.decode(chunk, final=not chunk)
            except UnicodeDecodeError:
                charset = LATIN1
        if not chunk:
            return {"sha256": digest.hexdigest(), "charset": charset}


def _digest_members(members: Iterator[dict]) -> Iterator[dict]:
    """Hash each member in full, which also verifies its integrity. Corrupt members get a null ``sha256``."""
    for has_entry, group in groupby(
        members, lambda member: member["entry"] is not None
    ):
        if not has_entry:
            yield from group
            continue
        for member, archive in _pair_with_archive(group):
            try:
                with archive.open(archive.infolist()[member["entry"]]) as stream:
                    member |= _compute_digest_and_charset(stream)
            except _CORRUPT_ARCHIVE_ERRORS:
                member["sha256"] = None
            yield member


def _repartition_members(members: DataFrame, n_partitions: int) -> DataFrame:
    return members.repartition(n_partitions).sortWithinPartitions(
        "folder", "file_path", "entry"
    )


def _resolve_path_conflicts(members: DataFrame) -> DataFrame:
    """Keep the most recently delivered member for each path, dropping paths that are also parent folders."""
    # A path may appear in every archive, so use max, which is partially aggregated in each task, to avoid skew.
    latest = F.max(F.struct("delivered_at", "file_path", "folder", "entry")).alias(
        "latest"
    )
    files = (
        members.filter("NOT escapes AND path <> '.'")
        .groupBy("path")
        .agg(latest)
        .select("path", "latest.*")
    )
    depths = files.selectExpr(
        "path", "explode(sequence(0, regexp_count(path, '/'))) AS depth"
    ).filter("depth > 0")
    parent_folders = depths.selectExpr(
        "substring_index(path, '/', depth) AS path"
    ).distinct()
    return files.join(parent_folders, "path", "left_anti")


def unpack_archives(archives: DataFrame, target: str) -> DataFrame:
    """Unpack the archives of a file table into the new folder ``target``.

    Returns the same manifest as :func:`extract_archives`, plus each member's relative ``path`` and ``charset``.
    """
    target = qualify_path(target)

    def write_members(members: Iterator[dict]) -> Iterator[dict]:
        folder = Folder(target)
        for member, archive in _pair_with_archive(members):
            # The temp file name is deterministic, so a retry reuses any file left by a failed task.
            temp_name = f".{hashlib.sha256(member['path'].encode()).hexdigest()}.draft"
            with archive.open(archive.infolist()[member["entry"]]) as stream:
                with folder.replace(member["path"], temp_name) as file:
                    shutil.copyfileobj(stream, file, _CHUNK_BYTES)
            yield member | {"written": True}

    n_partitions = estimate_task_count(archives)
    entries = map_rows(
        archives.repartition(n_partitions), _list_members, _MEMBER_SCHEMA
    )
    hashed_entries = stage(
        map_rows(
            _repartition_members(entries, n_partitions), _digest_members, _MEMBER_SCHEMA
        )
    )
    unreadable_archives = (
        hashed_entries.filter("sha256 IS NULL").select("file_path").distinct()
    )
    members = hashed_entries.filter("listed").join(
        unreadable_archives, "file_path", "left_anti"
    )
    result_schema = "file_path string, entry int, written boolean"
    write_results = stage(
        map_rows(
            _repartition_members(_resolve_path_conflicts(members), n_partitions),
            write_members,
            result_schema,
        )
    )

    status_sql = "CASE WHEN escapes THEN 'rejected' WHEN written THEN 'written' ELSE 'overwritten' END AS status"
    manifest = members.join(write_results, ["file_path", "entry"], "left").selectExpr(
        "file_path AS archive_path",
        "member",
        status_sql,
        "n_bytes",
        "sha256",
        "path",
        "charset",
    )
    failures = unreadable_archives.selectExpr(
        "file_path AS archive_path", "'unreadable' AS status"
    )
    return manifest.unionByName(failures, allowMissingColumns=True)


def extract_archives(archives: DataFrame, output: str) -> DataFrame:
    """Publish the members of a file table's archives as a new version of ``output``, and return the manifest.

    The version contains exactly the members whose ``status`` is ``written``. A member is ``rejected`` if its path
    escapes the folder (path traversal). It is ``overwritten`` if a later member has the same normalized path, or if
    its path is a parent folder of other members. An archive with any corruption is skipped entirely and listed once
    as ``unreadable``.
    """
    with new_version(output) as target:
        return unpack_archives(archives, target).drop("path", "charset")


def list_unpacked_csv_files(manifest: DataFrame, target: str) -> DataFrame:
    """Return a file table, with charsets, of the ``.csv`` members (case-insensitive) unpacked into ``target``."""
    return manifest.filter(
        r"status = 'written' AND member RLIKE r'(?i)\.csv\z'"
    ).select(
        F.lit(qualify_path(target)).alias("folder"),
        F.col("path").alias("file_path"),
        "n_bytes",
        "charset",
    )
