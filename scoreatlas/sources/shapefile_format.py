"""Parsers for the subset of the shapefile and dBASE formats needed to read polygon layers."""

import io
import re
import struct
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreatlas.kernels.arrays import sizes_to_offsets
from scoreatlas.kernels.nesting import nest_rings
from scoreatlas.kernels.rings import Rings

FILE_CODE = 9994
FILE_HEADER_BYTES = 100
RECORD_HEADER_BYTES = 8
NULL_SHAPE = 0
POLYGON_SHAPES = (5, 15, 25)
DEFAULT_CHARSET = "ISO-8859-1"


class UnreadableLayerError(Exception):
    """Raised when a layer's features cannot be read. The message gives the reason."""


class DbfField(NamedTuple):
    """A ``.dbf`` field descriptor: its raw name, type code and byte range within a record."""

    name: bytes
    kind: str
    place: slice


def _decode_text(raw: bytes, charset: str) -> str:
    return raw.decode(charset, "replace").strip(" \0")


class AttributeTable(NamedTuple):
    """The header of a ``.dbf`` file."""

    n_records: int
    data_start: int
    record_bytes: int
    fields: list[DbfField]

    @classmethod
    def read(cls, file: pa.NativeFile) -> "AttributeTable":
        if file.size() < 32:
            raise UnreadableLayerError("the .dbf file is cut off")
        n_records, data_start, record_bytes = struct.unpack(
            "<4xIHH", file.read_at(12, 0)
        )
        if file.size() < data_start + n_records * record_bytes:
            raise UnreadableLayerError("the .dbf file is cut off")
        header = file.read_at(data_start, 0)
        fields = []
        field_offset = 1
        for start in range(32, data_start - 31, 32):
            name, field_type, width = struct.unpack_from("<11sc4xB", header, start)
            if name.startswith(b"\r"):
                break
            fields.append(
                DbfField(
                    name.split(b"\0")[0],
                    field_type.decode(DEFAULT_CHARSET),
                    slice(field_offset, field_offset + width),
                )
            )
            field_offset += width
        return cls(n_records, data_start, record_bytes, fields)

    def records(self, file: pa.NativeFile, start_index: int, count: int) -> list[bytes]:
        data = file.read_at(
            count * self.record_bytes, self.data_start + start_index * self.record_bytes
        )
        return [
            data[i * self.record_bytes : (i + 1) * self.record_bytes]
            for i in range(count)
        ]

    def texts(
        self, records: Sequence[bytes], field_names: Sequence[str], charset: str
    ) -> list[str | None]:
        """Return each record's value for the first of ``field_names`` present in the table, or ``None`` if blank."""
        matches = (
            field
            for name in field_names
            for field in self.fields
            if _decode_text(field.name, DEFAULT_CHARSET).upper() == name
        )
        _, field_type, byte_range = next(matches, DbfField(b"", "C", slice(0)))
        values = [_decode_text(record[byte_range], charset) for record in records]
        if field_type in "NF":
            values = [re.sub(r"\.0*$|^\*+$", "", value) for value in values]
        return [value or None for value in values]

    def listed(
        self, records: Sequence[bytes], charset: str
    ) -> list[list[tuple[str, str, str | None]]]:
        """Return a (name, type, value) tuple for every field of each record, preserving numeric formatting."""
        fields = [
            (name.decode(charset, "replace"), field_type, byte_range)
            for name, field_type, byte_range in self.fields
        ]
        return [
            [
                (name, field_type, _decode_text(record[byte_range], charset) or None)
                for name, field_type, byte_range in fields
            ]
            for record in records
        ]


def parse_code_page(code_page: bytes) -> str:
    """Return the codec name for ``.cpg`` file contents such as ``UTF-8``, ``ANSI 1252`` or ``88591``."""
    codec = re.sub(r"^8859-?", "ISO-8859-", code_page.decode("ascii", "ignore").strip())
    codec = re.sub(r"^(?:ANSI |OEM )?(\d+)$", r"cp\1", codec)
    try:
        b"text".decode(codec, "replace")
    except (LookupError, ValueError):
        return DEFAULT_CHARSET
    return codec


def record_offsets(shp_file: pa.NativeFile, shx_data: bytes) -> np.ndarray:
    """Return the start offset of each record in a ``.shp`` file, followed by the end offset of the last one.

    Uses the ``.shx`` index if it matches the file exactly, otherwise scans the record headers.
    """
    header = shp_file.read_at(FILE_HEADER_BYTES, 0).ljust(FILE_HEADER_BYTES, b"\xff")
    file_code, n_words = struct.unpack_from(">i20xI", header)
    end = 2 * n_words
    if shp_file.size() < max(end, FILE_HEADER_BYTES):
        raise UnreadableLayerError("the .shp file is cut off")
    if (
        file_code != FILE_CODE
        or struct.unpack_from("<i", header, 32)[0] not in POLYGON_SHAPES
    ):
        raise UnreadableLayerError("not a polygon layer")

    entries = (
        np.frombuffer(
            shx_data[FILE_HEADER_BYTES:] if len(shx_data) % 8 == 4 else b"", ">u4"
        ).astype(np.int64)
        * 2
    )
    index_offsets = FILE_HEADER_BYTES + sizes_to_offsets(
        entries[1::2] + RECORD_HEADER_BYTES
    )
    if index_offsets[-1] == end and np.array_equal(index_offsets[:-1], entries[::2]):
        return index_offsets

    scanned_offsets = [FILE_HEADER_BYTES]
    file = io.BufferedReader(shp_file, 1 << 20)
    while scanned_offsets[-1] + RECORD_HEADER_BYTES <= end:
        file.seek(scanned_offsets[-1] + 4)
        scanned_offsets.append(
            scanned_offsets[-1]
            + RECORD_HEADER_BYTES
            + 2 * int.from_bytes(file.read(4), "big")
        )
    if scanned_offsets[-1] != end:
        raise UnreadableLayerError("the .shp file is cut off")
    return np.array(scanned_offsets)


def _parse_rings(content: memoryview) -> list[np.ndarray] | None:
    """Parse the rings of one record, with points as complex numbers. Return ``None`` for a null shape."""
    try:
        (shape_type,) = struct.unpack_from("<i", content)
        if shape_type == NULL_SHAPE:
            return None
        n_parts, n_points = struct.unpack_from("<II", content, 36)
        starts = struct.unpack_from(f"<{n_parts}I", content, 44)
        points = np.frombuffer(content, "<c16", n_points, 44 + 4 * n_parts)
    except (struct.error, ValueError) as error:
        raise UnreadableLayerError("a shape is damaged") from error
    if shape_type not in POLYGON_SHAPES or not np.isfinite(points).all():
        raise UnreadableLayerError("a shape is damaged")
    return [points[start:stop] for start, stop in zip(starts, (*starts[1:], n_points))]


def read_geometries(
    data: bytes, offsets: Sequence[int], record_indices: Sequence[int]
) -> pa.Array:
    """Parse the records at ``record_indices`` in a block of ``.shp`` data into a geometry column."""
    shapes = [
        _parse_rings(
            memoryview(data)[offsets[i] + RECORD_HEADER_BYTES : offsets[i + 1]]
        )
        for i in record_indices
    ]
    return Rings.from_lists(
        [rings and nest_rings(rings) for rings in shapes]
    ).to_arrow()
