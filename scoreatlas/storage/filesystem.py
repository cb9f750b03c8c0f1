"""File system access from Python, using the same URIs as Spark."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

_URI = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)


def qualify_path(folder: str) -> str:
    """Qualify a folder path so that Spark and PyArrow resolve it to the same location on every node.

    Spark resolves a path without a scheme against its default file system, whereas PyArrow uses the local disk.
    """
    if _URI.fullmatch(folder):
        return folder
    try:
        spark = SparkSession.active()
    except PySparkRuntimeError:
        return os.path.abspath(folder)
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return os.path.abspath(folder)
    if not folder.startswith("/"):
        raise ValueError(
            f"Give {folder!r} as an absolute path or a URI: the default file system is {default_fs}"
        )
    return default_fs.removesuffix("/") + folder


def _split_uri(uri: str) -> tuple[str, str, str]:
    """Scheme, authority and absolute path. As in Spark, ``%``, ``?`` and ``#`` are ordinary characters."""
    match = _URI.fullmatch(uri)
    scheme, authority, path = (
        match.groups("") if match else ("file", "", os.path.abspath(uri))
    )
    return scheme, authority, posixpath.normpath(path or "/").rstrip("/")


def get_uri_path(uri: str) -> str:
    """The absolute path in a URI, without a final slash."""
    return _split_uri(uri)[2]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a file system and a path within it."""
    scheme, authority, path = _split_uri(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


class Folder:
    """A folder on any file system, with files addressed by relative path."""

    def __init__(self, uri: str):
        self.filesystem, self.root = resolve_filesystem(uri)

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return (
            self.filesystem.get_file_info(f"{self.root}/{name}").type
            != fs.FileType.NotFound
        )

    def entries(self, name: str = "") -> list[fs.FileInfo]:
        """List the files and folders in a subfolder, non-recursively."""
        file_infos = self.filesystem.get_file_info(
            fs.FileSelector(f"{self.root}/{name}")
        )
        return [
            info
            for info in file_infos
            if info.type in (fs.FileType.File, fs.FileType.Directory)
        ]

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.filesystem.open_input_file(f"{self.root}/{name}")

    def read(self, name: str) -> bytes:
        """Read an entire file into memory. Intended for small files."""
        with self.open(name) as file:
            return file.read()

    def write(self, name: str, content: bytes) -> None:
        """Write a file atomically. Safe to call from concurrent task attempts."""
        with self.replace(
            name,
            draft=posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}.draft"),
        ) as file:
            file.write(content)

    @contextmanager
    def replace(self, name: str, draft: str) -> Iterator[pa.NativeFile]:
        """Write to the temporary file ``draft``, then rename it to ``name`` so readers never see a partial write."""
        if escapes_folder(name):
            raise ValueError(f"{name!r} would be written outside {self.root}")
        target, draft = (
            posixpath.normpath(f"{self.root}/{path}") for path in (name, draft)
        )
        self.filesystem.create_dir(posixpath.dirname(target))
        with self.filesystem.open_output_stream(draft, compression=None) as file:
            yield file
        self.filesystem.move(draft, target)


def escapes_folder(path: str) -> bool:
    """Check for path traversal: return whether a path is absolute or contains a ``..`` segment."""
    return path.startswith("/") or ".." in path.split("/")
