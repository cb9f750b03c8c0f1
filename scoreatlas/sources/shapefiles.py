"""Read multiple polygon shapefiles into a single feature DataFrame.

A *layer* is a set of files whose paths differ only by extension. A planning step reads only the layer
headers and divides each layer into splits of consecutive records. The splits are then shuffled and
decoded, so even a single large layer is processed in parallel across the cluster.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.functions.geometry import GEOMETRY_TYPE
from scoreatlas.sources.folders import estimate_task_count
from scoreatlas.sources.shapefile_format import (
    AttributeTable,
    UnreadableLayerError,
    parse_code_page,
    read_geometries,
    record_offsets,
)
from scoreatlas.storage.filesystem import Folder
from scoreatlas.storage.scratch import stage
from scoreatlas.tasks import ddl_to_arrow_schema, map_rows

EXTENSIONS = ("shp", "shx", "dbf", "prj", "cpg")
SPLIT_BYTES = 4 << 20

# Maps each output column to its possible source attributes, in order of preference.
BOUNDARY_ATTRIBUTES = {"code": ("GEOCODIGO", "SIGLA"), "nome": ("NOME",)}

_ALL_ATTRIBUTES = "attributes array<struct<name:string,kind:string,value:string>>, "
_SPLIT_SCHEMA = (
    "folder string, source string, shp string, dbf string, charset string, "
    "first_record int, offsets array<bigint>, reason string"
)


class Boundaries(NamedTuple):
    """Features from all readable layers, plus the ``source`` and ``reason`` of each unreadable layer."""

    features: DataFrame
    unreadable: DataFrame


def list_layers(files: DataFrame) -> DataFrame:
    """Group a file listing into one row per layer, with its ``source`` and a path column per extension."""
    layer_files = files.filter(
        F.col("file_path").rlike(rf"(?i)\.({'|'.join(EXTENSIONS)})\z")
    )
    paths = [
        F.expr(rf"max(IF(file_path RLIKE r'(?i)\.{ext}\z', file_path, NULL)) AS {ext}")
        for ext in EXTENSIONS
    ]
    return layer_files.groupBy(
        "folder", F.expr("left(file_path, length(file_path) - 4) AS source")
    ).agg(*paths)


def _plan_splits(layer: dict, run_bytes: int) -> list[dict]:
    for ext in ("shp", "dbf"):
        if layer[ext] is None:
            raise UnreadableLayerError(f"the .{ext} file is missing")
    folder = Folder(layer["folder"])
    index, code_page = (
        folder.read(layer[ext]) if layer[ext] else b"" for ext in ("shx", "cpg")
    )
    with folder.open(layer["shp"]) as shp_file, folder.open(layer["dbf"]) as dbf_file:
        offsets = record_offsets(shp_file, index)
        if AttributeTable.read(dbf_file).n_records != len(offsets) - 1:
            raise UnreadableLayerError(
                "the .shp and .dbf files have different numbers of records"
            )
    bounds = [
        *np.flatnonzero(np.diff(offsets[:-1] // run_bytes, prepend=-1)),
        len(offsets) - 1,
    ]
    return [
        layer
        | {
            "charset": parse_code_page(code_page),
            "first_record": start,
            "offsets": offsets[start : stop + 1],
        }
        for start, stop in zip(bounds, bounds[1:])
    ]


def _decode_split(
    split: dict, attributes: Mapping[str, Sequence[str]] | None
) -> dict[str, pa.Array | list]:
    if split["reason"]:
        raise UnreadableLayerError(split["reason"])
    folder = Folder(split["folder"])
    offsets = split["offsets"]
    with folder.open(split["shp"]) as shp_file, folder.open(split["dbf"]) as dbf_file:
        data = shp_file.read_at(offsets[-1] - offsets[0], offsets[0])
        table = AttributeTable.read(dbf_file)
        records = table.records(dbf_file, split["first_record"], len(offsets) - 1)
    active_indices = [
        i for i, record in enumerate(records) if not record.startswith(b"*")
    ]
    active_records = [records[i] for i in active_indices]
    if attributes is None:
        attr_cols = {"attributes": table.listed(active_records, split["charset"])}
    else:
        attr_cols = {
            name: table.texts(active_records, fields, split["charset"])
            for name, fields in attributes.items()
        }
    return {
        "record_no": pa.array(
            [split["first_record"] + i + 1 for i in active_indices], pa.int32()
        ),
        **attr_cols,
        "geometry": read_geometries(
            data, [offset - offsets[0] for offset in offsets], active_indices
        ),
    }


def read_boundaries(
    files: DataFrame,
    attributes: Mapping[str, Sequence[str]] | None = BOUNDARY_ATTRIBUTES,
    run_bytes: int = SPLIT_BYTES,
) -> Boundaries:
    """Read the layers in a file listing into ``source``, ``record_no``, attribute and ``geometry`` columns.

    Deleted records are skipped but still count towards ``record_no``. A layer that is incomplete, has any
    corruption or is not a polygon layer yields no features. If ``attributes`` is ``None``, a single
    ``attributes`` column holds every field of the layer as a struct of ``name``, ``kind`` and ``value``.
    """
    attributes_ddl = (
        _ALL_ATTRIBUTES
        if attributes is None
        else "".join(f"`{name}` string, " for name in attributes)
    )
    schema = f"source string, record_no int, {attributes_ddl}geometry {GEOMETRY_TYPE}, reason string"
    arrow_schema = ddl_to_arrow_schema(schema)

    def plan_partition(layers: Iterator[dict]) -> Iterator[dict]:
        for layer in layers:
            try:
                yield from _plan_splits(layer, run_bytes)
            except UnreadableLayerError as error:
                yield layer | {"reason": str(error)}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            try:
                columns = _decode_split(split, attributes)
            except UnreadableLayerError as error:
                yield pa.RecordBatch.from_pylist(
                    [{"source": split["source"], "reason": str(error)}], arrow_schema
                )
            else:
                n_rows = len(columns["record_no"])
                yield pa.record_batch(
                    [[split["source"]] * n_rows, *columns.values(), [None] * n_rows],
                    schema=arrow_schema,
                )

    n_tasks = estimate_task_count(files)
    splits_df = map_rows(
        list_layers(files).repartition(n_tasks), plan_partition, _SPLIT_SCHEMA
    )
    decoded_df = stage(
        splits_df.repartition(n_tasks).mapInArrow(decode_partition, schema)
    )
    unreadable_df = (
        decoded_df.filter("reason IS NOT NULL")
        .groupBy("source")
        .agg(F.min("reason").alias("reason"))
    )
    return Boundaries(
        decoded_df.drop("reason").join(unreadable_df, "source", "left_anti"),
        unreadable_df,
    )
