"""Decode vector tiles with the protobuf library, independently of the encoder under test."""

from google.protobuf import descriptor_pb2, message_factory, text_format

_TILE_FORMAT = """
name: "tile.proto"
message_type { name: "Value"
  field { name: "text" number: 1 type: TYPE_STRING }
  field { name: "real" number: 3 type: TYPE_DOUBLE }
  field { name: "whole" number: 4 type: TYPE_INT64 } }
message_type { name: "Feature"
  field { name: "tags" number: 2 type: TYPE_UINT32 label: LABEL_REPEATED }
  field { name: "type" number: 3 type: TYPE_UINT32 }
  field { name: "geometry" number: 4 type: TYPE_UINT32 label: LABEL_REPEATED } }
message_type { name: "Layer"
  field { name: "name" number: 1 type: TYPE_STRING }
  field { name: "features" number: 2 type: TYPE_MESSAGE type_name: "Feature" label: LABEL_REPEATED }
  field { name: "keys" number: 3 type: TYPE_STRING label: LABEL_REPEATED }
  field { name: "values" number: 4 type: TYPE_MESSAGE type_name: "Value" label: LABEL_REPEATED }
  field { name: "extent" number: 5 type: TYPE_UINT32 }
  field { name: "version" number: 15 type: TYPE_UINT32 } }
message_type { name: "Tile"
  field { name: "layers" number: 3 type: TYPE_MESSAGE type_name: "Layer" label: LABEL_REPEATED } }
"""

_Tile = message_factory.GetMessages(
    [text_format.Parse(_TILE_FORMAT, descriptor_pb2.FileDescriptorProto())]
)["Tile"]


def _decode_rings(encoded_geometry):
    rings = []
    x = 0
    y = 0
    stream = iter(encoded_geometry)
    for i, command in enumerate(stream):
        assert command & 7 == (1, 2, 7)[i % 3]
        if i % 3 == 0:
            rings.append([])
        for _ in range(command >> 3 if i % 3 < 2 else 0):
            dx, dy = ((n >> 1) ^ -(n & 1) for n in (next(stream), next(stream)))
            x, y = x + dx, y + dy
            rings[-1].append((x, y))
    return rings


def decode_tile_features(data):
    """Decode a tile into one dictionary per feature, holding its ``layer``, properties and ``rings``."""
    features = []
    for layer in _Tile.FromString(data).layers:
        assert (layer.version, layer.extent) == (2, 4096)
        values = [value.ListFields()[0][1] for value in layer.values]
        for feature in layer.features:
            assert feature.type == 3
            properties = {
                layer.keys[key]: values[value]
                for key, value in zip(feature.tags[::2], feature.tags[1::2])
            }
            features.append(
                {
                    "layer": layer.name,
                    "rings": _decode_rings(feature.geometry),
                    **properties,
                }
            )
    return features
