"""Write vector tiles to a ``zoom/x/y.mvt`` folder for web maps to load on demand."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import run_offsets
from scoreatlas.operators.tiles import TILE_KEYS
from scoreatlas.sinks.tile_format import (
    MAX_PROPERTIES,
    encode_records,
    encode_layer_preamble,
    encode_layer_header,
    fill_value_indices,
)
from scoreatlas.sources.folders import estimate_task_count
from scoreatlas.storage.filesystem import Folder
from scoreatlas.storage.scratch import stage_with_metric, write_table
from scoreatlas.storage.versions import new_version
from scoreatlas.tasks import ddl_to_arrow_schema, batch_udf

_MANIFEST_SCHEMA = "zoom int, tile_x int, tile_y int, tile_path string, n_features bigint, n_bytes bigint"


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Yield (tile key, batch slice) pairs, where each slice holds either a layer header or records of one layer."""
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in TILE_KEYS]
        for start, stop in pairwise(
            run_offsets(*key_columns, batch["layer_bytes"].to_numpy())
        ):
            yield tuple(int(column[start]) for column in key_columns), batch[start:stop]


def _write_tiles(
    batches: Iterator[pa.RecordBatch], path: str, preambles: Mapping[str, bytes]
) -> Iterator[dict]:
    target = Folder(path)
    for tile_key, chunks in groupby(_split_batches_by_tile(batches), itemgetter(0)):
        tile_path = "{}/{}/{}.mvt".format(*tile_key)
        n_features = 0
        value_offset = 0
        with target.replace(
            tile_path, draft=f"{tile_path}.{uuid.uuid4().hex}.draft"
        ) as file:
            for _, chunk in chunks:
                if layer_bytes := chunk["layer_bytes"][0].as_py():
                    file.write(
                        encode_layer_header(
                            preambles[chunk["layer"][0].as_py()], layer_bytes
                        )
                    )
                    value_offset = 0
                else:
                    n_values = chunk["n_values"].to_numpy()
                    file.write(
                        fill_value_indices(chunk["record"], n_values, value_offset)
                    )
                    n_features, value_offset = (
                        n_features + len(chunk),
                        value_offset + n_values.sum(),
                    )
            n_bytes = file.tell()
        yield dict(
            zip(TILE_KEYS, tile_key),
            tile_path=tile_path,
            n_features=n_features,
            n_bytes=n_bytes,
        )


def _build_tilejson(
    layer_zooms: Sequence[tuple[str, int]], fields: dict[str, str]
) -> bytes:
    """Build the TileJSON document that describes the tileset to map clients."""
    zooms = [zoom for _, zoom in layer_zooms]
    tilejson = {
        "tilejson": "3.0.0",
        "tiles": ["{z}/{x}/{y}.mvt"],
        "minzoom": min(zooms, default=0),
        "maxzoom": max(zooms, default=0),
        "vector_layers": [
            {"id": layer, "fields": fields}
            for layer in sorted({layer for layer, _ in layer_zooms})
        ],
    }
    return json.dumps(tilejson, indent=2).encode()


def write_vector_tiles(
    shapes: DataFrame, folder: str, properties: Sequence[str]
) -> DataFrame:
    """Publish clipped shapes with a ``layer`` column as one file per tile, and return the stored manifest.

    Features are encoded in parallel by the tasks that clipped them. The task writing a tile only streams the
    encoded bytes, sorted by the first property, so tiles of any size are written in full without being held in memory.
    """
    if len(properties) > MAX_PROPERTIES:
        raise ValueError(f"A feature can have at most {MAX_PROPERTIES} properties")
    encoded = shapes.select(
        *TILE_KEYS,
        "layer",
        F.struct(F.lit(0), *properties[:1]).alias("order"),
        sum((F.isnotnull(name).cast("int") for name in properties), F.lit(0)).alias(
            "n_values"
        ),
        batch_udf(encode_records, "binary")("geometry", *properties).alias("record"),
    )
    encoded, layer_zooms = stage_with_metric(
        encoded, F.collect_set(F.struct("layer", "zoom"))
    )
    preambles = {
        layer: encode_layer_preamble(layer, properties) for layer, _ in layer_zooms
    }

    # Layers are length-prefixed, so pass the length in a header row that sorts before the layer's records.
    headers = encoded.groupBy(*TILE_KEYS, "layer").agg(
        F.sum(F.octet_length("record")).alias("layer_bytes")
    )
    rows = encoded.withColumn("layer_bytes", F.lit(0)).unionByName(
        headers, allowMissingColumns=True
    )
    partitioned = rows.repartition(
        estimate_task_count(encoded, F.octet_length("record")), *TILE_KEYS
    )
    sorted_rows = partitioned.sortWithinPartitions(
        *TILE_KEYS, "layer", "order", "record"
    )
    arrow_schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)

    with new_version(folder) as path:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(
                list(_write_tiles(batches, path, preambles)), arrow_schema
            )

        manifest = write_table(
            sorted_rows.drop("order").mapInArrow(write_partition, _MANIFEST_SCHEMA),
            f"{path}/manifest",
        )
        fields = {
            name: "String" if dtype == "string" else "Number"
            for name, dtype in shapes.select(*properties).dtypes
        }
        Folder(path).write("tiles.json", _build_tilejson(layer_zooms, fields))
        return manifest
