"""In-memory reference readers, built on the standard library, for validating the distributed readers."""

import codecs
import csv
import hashlib
import io
import struct
import zipfile
import zlib

from scoreatlas.exam import RECORD_COLUMNS
from tests.support.plain_geometry import (
    distance_to_segment,
    is_inside,
    get_segments,
    signed_area,
)


def is_utf8(data):
    return data.decode("utf-8", "ignore").encode() == data


def lines_of(content):
    text = content.removeprefix(codecs.BOM_UTF8).decode(
        "utf-8" if is_utf8(content) else "latin-1"
    )
    return [line for line in text.replace("\r\n", "\n").split("\n") if line]


def parse_fields(line):
    return next(csv.reader([line], delimiter=";")) if '"' in line else line.split(";")


def parse_delimited_records(files):
    """Parse semicolon-delimited files into records. ``files`` maps paths to contents."""
    records = []
    for path, content in files.items():
        header, *lines = lines_of(content) or [""]
        columns = [name.lower() for name in parse_fields(header)]
        for line in lines:
            values = dict(enumerate(parse_fields(line)))
            record = {
                name: (
                    values.get(columns.index(name)) or None if name in columns else None
                )
                for name in RECORD_COLUMNS
            }
            records.append({"file_path": path, **record})
    return records


def unpack(archives):
    """Extract rows of the archive table in delivery order. Return the manifest and the extracted files."""
    manifest = []
    extracted_files = {}
    latest_entries = {}
    for row in sorted(
        archives, key=lambda row: (row["delivered_at"], row["archive_path"])
    ):
        entry = {
            "archive_path": row["archive_path"],
            "member": None,
            "status": "unreadable",
            "n_bytes": None,
            "sha256": None,
        }
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            members = {
                info.filename: archive.read(info)
                for info in archive.infolist()
                if not info.is_dir()
            }
        except (zipfile.BadZipFile, zlib.error, ValueError):
            manifest.append(entry)
            continue
        for name, content in members.items():
            digest = hashlib.sha256(content).hexdigest()
            manifest.append(
                entry
                | {
                    "member": name,
                    "status": "rejected",
                    "n_bytes": len(content),
                    "sha256": digest,
                }
            )
            if not name.startswith("/") and "/../" not in f"/{name}/":
                latest_entries.get(name, {})["status"] = "overwritten"
                latest_entries[name], extracted_files[name] = manifest[-1], content
                latest_entries[name]["status"] = "written"
    return manifest, extracted_files


def read_archive_records(archives):
    return parse_delimited_records(
        {
            name: data
            for name, data in unpack(archives)[1].items()
            if name.lower().endswith(".csv")
        }
    )


def _parse_shapes(data):
    stream = io.BytesIO(data[100:])
    while header := stream.read(8):
        content = stream.read(2 * struct.unpack(">2i", header)[1])
        if content[0] == 0:
            yield None
            continue
        n_parts, n_points = struct.unpack("<2i", content[36:44])
        part_offsets = [*struct.unpack_from(f"<{n_parts}i", content, 44), n_points]
        points = list(struct.iter_unpack("<2d", content[44 + 4 * n_parts :]))
        yield [
            points[start:stop] for start, stop in zip(part_offsets, part_offsets[1:])
        ]


def _build_geometry(rings):
    def covers(outer, point):
        return is_inside(point, [outer]) or any(
            distance_to_segment(point, *s) == 0 for s in get_segments(outer)
        )

    areas = [signed_area(ring) for ring in rings]
    shell_indices = []
    for i, ring in enumerate(rings):
        enclosing_shells = [
            j
            for j, outer in enumerate(rings)
            if areas[j] < 0 <= areas[i] and all(covers(outer, p) for p in ring)
        ]
        shell_indices.append(max(enclosing_shells, key=areas.__getitem__, default=i))
    polygons = [
        [i] + [j for j in range(len(rings)) if shell_indices[j] == i != j]
        for i in range(len(rings))
        if shell_indices[i] == i
    ]
    return [
        [[{"x": x, "y": y} for x, y in rings[i]] for i in polygon]
        for polygon in polygons
    ]


def _parse_attributes(data, charset):
    n_records, header_size, record_size = struct.unpack("<IHH", data[4:12])
    columns = [
        (data[i : i + 11].rstrip(b"\0").decode(), data[i + 16])
        for i in range(32, header_size - 1, 32)
    ]
    for record_index in range(n_records):
        record = io.BytesIO(
            data[header_size + record_index * record_size :][:record_size]
        )
        is_deleted = record.read(1) == b"*"
        values = {
            name: record.read(size).decode(charset).strip(" ") or None
            for name, size in columns
        }
        yield None if is_deleted else values


def parse_boundary_features(files):
    """Parse boundary features from polygon shapefiles. ``files`` maps paths to contents."""
    features = []
    for source in [
        path[:-4]
        for path in files
        if path.endswith(".shp") and f"{path[:-4]}.dbf" in files
    ]:
        data = files[f"{source}.shp"]
        if len(data) < 2 * int.from_bytes(data[24:28], "big") or data[32] != 5:
            continue
        shapes = list(_parse_shapes(data))
        records = list(
            _parse_attributes(
                files[f"{source}.dbf"],
                files.get(f"{source}.cpg", b"latin-1").decode().strip(),
            )
        )
        for record_no, (rings, record) in enumerate(zip(shapes, records), start=1):
            if record is not None and len(shapes) == len(records):
                attributes = {
                    "code": record.get("GEOCODIGO", record.get("SIGLA")),
                    "nome": record.get("NOME"),
                }
                features.append(
                    {
                        "source": source,
                        "record_no": record_no,
                        **attributes,
                        "geometry": rings and _build_geometry(rings),
                    }
                )
    return features
