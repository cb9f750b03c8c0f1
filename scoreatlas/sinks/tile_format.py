"""Batch encoding of Mapbox Vector Tile (MVT) 2.1 protobuf messages.

A feature references its property values by index into its layer's value table. To encode features before those
indices are known, each is serialized as a *record* that includes its own values and ends in fixed-width index
placeholders.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreatlas.kernels.arrays import (
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    to_binary,
)
from scoreatlas.kernels.rings import Rings
from scoreatlas.operators.tiles import TILE_EXTENT

# MVT command IDs, version and polygon type, followed by protobuf field numbers and wire types.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_VERSION, _POLYGON = 2, 3
_TILE = {"layer": 3}
_LAYER = {"name": 1, "feature": 2, "key": 3, "value": 4, "extent": 5, "version": 15}
_FEATURE = {"tags": 2, "type": 3, "geometry": 4}
_VALUE = {"string": 1, "double": 3, "int": 4, "bool": 7}
_VARINT, _FIXED_64, _DELIMITED = 0, 1, 2

# A tag is a one-byte key index and a five-byte value index, which fits any 32-bit varint.
MAX_PROPERTIES = 128
_VALUE_INDEX_BYTES = 5


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit integers as varints, returning the bytes and the offset of each varint."""
    values = np.asarray(values, np.int64).view(np.uint64)
    shifts = np.arange(0, int(values.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    septets = values[:, None] >> shifts
    mask = (septets > 0) | (shifts == 0)
    return np.where(septets > 0x7F, septets | 0x80, septets)[mask].astype(
        np.uint8
    ), sizes_to_offsets(mask.sum(axis=1))


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_varint_field(
    field_number: int, values: np.ndarray | Sequence[int]
) -> pa.Array:
    return _concat_binary(
        bytes([field_number << 3 | _VARINT]), to_binary(*_encode_varints(values))
    )


def _encode_bytes_field(field_number: int, payload: pa.Array) -> pa.Array:
    lengths = to_binary(*_encode_varints(pc.binary_length(payload).to_numpy()))
    return _concat_binary(
        bytes([field_number << 3 | _DELIMITED]), lengths, payload.cast(pa.binary())
    )


def _encode_geometry(geometry: pa.Array) -> pa.Array:
    """Encode each clipped geometry as varint commands followed by their zigzag-encoded cursor deltas."""
    rings = Rings.from_arrow(geometry)
    cursor = np.where(
        np.diff(rings.feature, prepend=-1) > 0, 0, np.roll(rings.points, 1)
    )
    dx, dy = (
        delta.astype(np.int64)
        for delta in ((rings.points - cursor).real, (rings.points - cursor).imag)
    )
    ring_size = np.diff(rings.ring_offsets)[rings.ring]
    slots = np.column_stack(
        [
            np.where(rings.point_no == 1, 1 << 3 | _MOVE_TO, -1),
            dx << 1 ^ dx >> 63,
            dy << 1 ^ dy >> 63,
            np.where(rings.point_no == 1, (ring_size - 1) << 3 | _LINE_TO, -1),
            np.where(rings.point_no == ring_size, 1 << 3 | _CLOSE_PATH, -1),
        ]
    )
    data, offsets = _encode_varints(slots[slots >= 0])
    return to_binary(
        data, offsets[sizes_to_offsets((slots >= 0).sum(axis=1))[rings.point_offsets]]
    )


def _encode_values(column: pa.Array) -> pa.Array:
    if pa.types.is_floating(column.type):
        doubles = column.fill_null(0).to_numpy().astype("<f8")
        return _concat_binary(
            bytes([_VALUE["double"] << 3 | _FIXED_64]),
            to_binary(doubles, np.arange(len(column) + 1)),
        )
    if pa.types.is_integer(column.type) or pa.types.is_boolean(column.type):
        value_type = "bool" if pa.types.is_boolean(column.type) else "int"
        return _encode_varint_field(
            _VALUE[value_type], column.cast(pa.int64()).fill_null(0).to_numpy()
        )
    return _encode_bytes_field(_VALUE["string"], column.cast(pa.string()).fill_null(""))


def encode_records(geometry: pa.Array, *properties: pa.Array) -> pa.Array:
    """Encode each feature's non-null property values, then the feature with a placeholder index for each value."""
    values, tags = [], []
    for key_index, column in enumerate(properties):
        values.append(
            pc.if_else(
                column.is_valid(),
                _encode_bytes_field(_LAYER["value"], _encode_values(column)),
                b"",
            )
        )
        tags.append(
            pc.if_else(
                column.is_valid(), bytes([key_index]) + bytes(_VALUE_INDEX_BYTES), b""
            )
        )
    feature = _concat_binary(
        _encode_varint_field(_FEATURE["type"], np.full(len(geometry), _POLYGON)),
        _encode_bytes_field(_FEATURE["geometry"], _encode_geometry(geometry)),
        _encode_bytes_field(
            _FEATURE["tags"], _concat_binary(pa.repeat(b"", len(geometry)), *tags)
        ),
    )
    return _concat_binary(*values, _encode_bytes_field(_LAYER["feature"], feature))


def fill_value_indices(
    records: pa.Array, n_values: np.ndarray, start_index: int
) -> bytes:
    """Return the bytes of consecutive records in a layer, with value indices numbered from ``start_index``."""
    data, offsets = from_binary(records)
    data = data.copy()
    shifts = 7 * np.arange(_VALUE_INDEX_BYTES)
    slots = (
        np.repeat(offsets[1:], n_values)
        + (1 + _VALUE_INDEX_BYTES) * concat_ranges(-n_values, n_values)
        + 1
    )
    indices = start_index + np.arange(len(slots))
    data[slots[:, None] + np.arange(_VALUE_INDEX_BYTES)] = (
        indices[:, None] >> shifts & 0x7F | (shifts < shifts[-1]) << 7
    )
    return data.tobytes()


def encode_layer_preamble(name: str, keys: Sequence[str]) -> bytes:
    """Encode the layer fields that are the same in every tile: version, name, extent and keys."""
    fields = [
        _encode_varint_field(_LAYER["version"], [_VERSION]),
        _encode_bytes_field(_LAYER["name"], pa.array([name])),
        _encode_varint_field(_LAYER["extent"], [TILE_EXTENT]),
        _encode_bytes_field(_LAYER["key"], pa.array(keys, pa.string())),
    ]
    return b"".join(pa.concat_arrays(fields).to_pylist())


def encode_layer_header(preamble: bytes, record_bytes: int) -> bytes:
    """Encode the field tag, length prefix and preamble that precede a layer's records in a tile."""
    return (
        bytes([_TILE["layer"] << 3 | _DELIMITED])
        + _encode_varints([len(preamble) + record_bytes])[0].tobytes()
        + preamble
    )
