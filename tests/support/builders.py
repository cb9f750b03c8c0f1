"""Builders for small test tables and files. All candidates, locations and corrupt files are synthetic."""

import io
import random
import struct
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreatlas.exam import (
    ANALYSIS_COLUMNS,
    ATTENDANCE,
    CANDIDATE_ID,
    CITY,
    RECORD_COLUMNS,
    SCORES,
    STATE,
    TRAINEE,
)
from scoreatlas.functions.geometry import GEOMETRY_TYPE

_TEXT = pa.string()
_ID = pa.int64()
_MOMENT = pa.timestamp("us")
GEOMETRY = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)

TABLE_COLUMNS = {
    "microdata": dict.fromkeys(RECORD_COLUMNS, _TEXT) | {CANDIDATE_ID: _ID},
    "corrections": {
        "correction_id": _ID,
        CANDIDATE_ID: _ID,
        "change_type": _TEXT,
        "issued_at": _MOMENT,
    }
    | {"received_at": _MOMENT}
    | dict.fromkeys(ANALYSIS_COLUMNS, _TEXT),
    "csv_files": {"file_path": _TEXT, "delivered_at": _MOMENT, "content": pa.binary()},
    "zip_archives": {
        "archive_path": _TEXT,
        "delivered_at": _MOMENT,
        "content": pa.binary(),
    },
    "shape_files": {"file_path": _TEXT, "content": pa.binary()},
    "city_boundaries": {
        "fid": _ID,
        "geocodigo": _TEXT,
        "nome": _TEXT,
        "geometry": GEOMETRY,
    },
    "state_boundaries": {
        "fid": _ID,
        "sigla": _TEXT,
        "nome": _TEXT,
        "regiao": _TEXT,
        "geometry": GEOMETRY,
    },
    "data_dictionary": {"entry_id": _ID}
    | dict.fromkeys(("column_name", "description", "kind", "code", "code_label"), _TEXT)
    | dict.fromkeys(("min_value", "max_value"), pa.float64()),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from rows given as dictionaries, or as tuples in column order."""
    columns = TABLE_COLUMNS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, **tables):
    """Write every input table as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(folder, f"{table_name}.parquet"),
        )
    return str(folder)


def write_files(folder, files):
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content)
    return str(folder)


def read_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def make_candidate(
    candidate_id,
    city,
    state,
    scores=500,
    trainee="0",
    attendance="1111",
    **extra_fields,
):
    """Build a raw candidate record. ``scores`` is one value for all five subjects, or one value per subject."""
    scores = scores if isinstance(scores, list | tuple) else [scores] * 5
    raw_scores = {
        name: None if score is None else str(score)
        for name, score in zip(SCORES, scores)
    }
    return {
        CANDIDATE_ID: candidate_id,
        CITY: city,
        STATE: state,
        TRAINEE: trainee,
        **dict(zip(ATTENDANCE, attendance)),
        **raw_scores,
        **extra_fields,
    }


def make_correction(correction_id, record_or_id, issued, received=None):
    """Build an upsert if ``record_or_id`` is a record, or a delete if it is a candidate ID."""
    if isinstance(record_or_id, dict):
        change = {"change_type": "upsert", **record_or_id}
    else:
        change = {"change_type": "delete", CANDIDATE_ID: record_or_id}
    received = issued if received is None else received
    return {
        "correction_id": correction_id,
        "issued_at": day(issued),
        "received_at": day(received),
        **change,
    }


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def box(west, south, east, north):
    """Return a closed clockwise ring for the given bounding box."""
    return ring(
        (west, south), (west, north), (east, north), (east, south), (west, south)
    )


def square(x, y):
    """Return a unit square geometry with its lower-left corner at (x, y)."""
    return [[box(x, y, x + 1, y + 1)]]


def random_walks(count, steps, spread, seed):
    """Generate geometries of one open ring each: a random walk on the integer grid, biased to the north-east."""
    rng, geometries = random.Random(seed), []
    for _ in range(count):
        path = [(rng.randrange(spread), rng.randrange(spread))]
        for dx, dy in rng.choices(
            [(1, 0), (0, 1), (0, 0), (-1, 0)], weights=[10, 10, 2, 1], k=steps
        ):
            path.append((path[-1][0] + dx, path[-1][1] + dy))
        geometries.append([[ring(*path)]])
    return geometries


def features(spark, geometries):
    """Build a DataFrame with a 1-based ``fid`` and a ``geometry`` column."""
    table = pa.table(
        {
            "fid": range(1, len(geometries) + 1),
            "geometry": pa.array(geometries, GEOMETRY),
        }
    )
    return spark.createDataFrame(table, f"fid bigint, geometry {GEOMETRY_TYPE}")


def make_csv(records, columns=RECORD_COLUMNS, charset="utf-8", newline="\n"):
    lines = [[name.upper() for name in columns]]
    lines += [[str(record.get(name) or "") for name in columns] for record in records]
    return "".join(";".join(line) + newline for line in lines).encode(charset)


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_shapefile(
    source, shapes, fields, deleted=(), shape_type=5, charset="latin-1", numeric=()
):
    """Build a layer's .shp, .shx and .dbf files. A shape is a list of rings or ``None``; ``fields`` maps names to values."""
    body, index = b"", b""
    for record_no, rings in enumerate(shapes, start=1):
        content = struct.pack("<i", 0)
        if rings is not None:
            part_offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            coords = [
                value
                for points in rings
                for point in points
                for value in point.values()
            ]
            content = struct.pack(
                f"<i32x{2 + len(rings)}i{len(coords)}d",
                shape_type,
                len(rings),
                len(coords) // 2,
                *part_offsets,
                *coords,
            )
        index += struct.pack(">2i", 50 + len(body) // 2, len(content) // 2)
        body += struct.pack(">2i", record_no, len(content) // 2) + content

    def prepend_header(data):
        return (
            struct.pack(">i20xi", 9994, 50 + len(data) // 2)
            + struct.pack("<2i64x", 1000, shape_type)
            + data
        )

    field_width = 24
    records = list(zip(*fields.values()))
    dbf = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(fields),
        1 + field_width * len(fields),
    )
    for name in fields:
        dbf += struct.pack(
            "<11sc4xB15x", name.encode(), b"N" if name in numeric else b"C", field_width
        )
    dbf += b"\r"
    for record_no, record in enumerate(records, start=1):
        dbf += b"*" if record_no in deleted else b" "
        dbf += b"".join(value.encode(charset).center(field_width) for value in record)
    return {
        f"{source}.shp": prepend_header(body),
        f"{source}.shx": prepend_header(index),
        f"{source}.dbf": dbf + b"\x1a",
    }
