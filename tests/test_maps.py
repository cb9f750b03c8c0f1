"""Tests for the final map layers, their exports and the two end-to-end jobs."""

import json
from pathlib import Path

import pytest

from scoreatlas.exam import ANALYSIS_COLUMNS, CITY, STATE
from scoreatlas.jobs import static_maps
from scoreatlas.plans import maps, profiles
from scoreatlas.plans.common_sql import FEATURES, round_half_even
from scoreatlas.plans.profiles_sql import CITY_PROFILE
from scoreatlas.plans.styling_sql import GRATICULE, LEGEND_BREAKS, STYLED_FEATURES
from scoreatlas.sinks.layers import load_layer, save_layer
from scoreatlas.storage.filesystem import get_uri_path
from scoreatlas.storage.scratch import get_shared_folder
from scoreatlas.storage.versions import load_table, require_version
from tests.support.awkward import awkward_tables
from tests.support.builders import write_files, write_tables
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    query_duckdb_rows,
    read_stored_files,
    read_stored_rows,
)
from tests.support.plain_files import (
    parse_boundary_features,
    parse_delimited_records,
    unpack,
    read_archive_records,
)
from tests.support.plain_geometry import (
    assert_valid_simplification,
    kept_indices,
    points_of,
    get_rings,
    signed_area,
)

STYLED_SQL = f"SELECT * FROM {STYLED_FEATURES} JOIN {FEATURES} USING (layer, fid)"
STATE_MAP_SQL = f"SELECT *, sg_uf AS sigla FROM ({STYLED_SQL}) WHERE layer = 'state'"
CITY_MAP_SQL = f"""
    SELECT *, 1 AS z FROM ({STYLED_SQL}) WHERE layer = 'city'
    UNION ALL BY NAME SELECT 'outline' AS layer, 2 AS z, fid, sigla AS sg_uf, nome, geometry FROM state_boundaries"""


def read_json_lines(folder):
    return [
        json.loads(line)
        for part in Path(folder).glob("part-*")
        for line in part.read_bytes().splitlines()
    ]


def assert_vertices_match(vertices_df, expected, tolerance):
    """Assert that the vertex rows represent exactly the expected features, each simplified within the tolerance."""
    attributes = [
        name
        for name in vertices_df.columns
        if name not in ("polygon_no", "ring_no", "point_no", "x", "y")
    ]
    by_feature = group_rows(collect_rows(vertices_df), *attributes)
    for feature in expected:
        rows, rings = by_feature.pop(
            tuple(feature[name] for name in attributes), []
        ), get_rings(feature["geometry"])
        assert all(
            rings[r["polygon_no"], r["ring_no"]][r["point_no"] - 1] == (r["x"], r["y"])
            for r in rows
        )
        assert_valid_simplification(rings, kept_indices(rows), tolerance)
    assert not by_feature


def assert_simplified_from(geometry, original, tolerance):
    def find_retained_indices(retained, points):
        remaining = enumerate(points)
        return [
            next(i for i, point in remaining if point == target)
            for target in retained[:-1]
        ] + [len(points) - 1][: len(retained)]

    assert (geometry and [len(polygon) for polygon in geometry]) == (
        original and [len(polygon) for polygon in original]
    )
    rings = get_rings(original)
    assert_valid_simplification(
        rings,
        {
            key: find_retained_indices(retained, rings[key])
            for key, retained in get_rings(geometry).items()
        },
        tolerance,
    )


def to_multipolygon(geometry):
    polygons = []
    for polygon in geometry or []:
        rings = [
            points + points[:1] if points[:1] != points[-1:] else points
            for points in map(points_of, polygon)
        ]
        if rings and len(rings[0]) >= 4:
            oriented_rings = [
                points[::-1] if signed_area(points) * (-1 if i else 1) < 0 else points
                for i, points in enumerate(rings)
            ]
            polygons.append(
                [
                    [list(point) for point in points]
                    for points in oriented_rings
                    if len(points) >= 4
                ]
            )
    return {"type": "MultiPolygon", "coordinates": polygons} if polygons else None


@pytest.mark.parametrize(
    ("query", "layer", "statement"),
    [
        (maps.static_city_layer, "static_city", CITY_MAP_SQL),
        (maps.static_state_layer, "static_state", STATE_MAP_SQL),
    ],
    ids=["city", "state"],
)
def test_static_layer(spark, data_dir, tmp_path, query, layer, statement):
    vertices_df = query(spark, data_dir, str(tmp_path))
    assert_vertices_match(vertices_df, query_duckdb_rows(statement, data_dir), 0.025)
    assert load_layer(spark, str(tmp_path), layer).count() == vertices_df.count()


@pytest.mark.parametrize(
    ("query", "layer", "statement"),
    [
        (maps.interactive_city_layer, "interactive_city", CITY_MAP_SQL),
        (maps.interactive_state_layer, "interactive_state", STATE_MAP_SQL),
    ],
    ids=["city", "state"],
)
def test_interactive_layer(spark, data_dir, tmp_path, query, layer, statement):
    result_df = query(spark, data_dir, str(tmp_path))
    rows = collect_rows(result_df)
    attributes = result_df.columns[:-1]
    expected = query_duckdb_rows(statement, data_dir)
    assert_same_rows(
        select_columns(rows, *attributes), select_columns(expected, *attributes)
    )
    expected_by_key = group_rows(expected, *attributes)
    for key, (row,) in group_rows(rows, *attributes).items():
        assert_simplified_from(
            row["geometry"], expected_by_key[key][0]["geometry"], 0.008
        )
    exported = read_json_lines(require_version(f"{tmp_path}/{layer}").path)
    assert_same_rows(
        [
            feature["properties"] | {"geometry": feature["geometry"]}
            for feature in exported
        ],
        [row | {"geometry": to_multipolygon(row["geometry"])} for row in rows],
    )


def test_geojson_export_round_trips(spark, data_dir):
    exported = group_rows(
        collect_rows(maps.export_geojson(spark, data_dir)), "layer", "fid", "sg_uf"
    )
    for feature in query_duckdb_rows(STYLED_SQL, data_dir):
        (row,) = exported.pop((feature["layer"], feature["fid"], feature["sg_uf"]))
        properties = {name: feature[name] for name in maps.WEB_PROPERTIES}
        geometry = to_multipolygon(feature["geometry"])
        assert json.loads(row["feature"]) == {
            "type": "Feature",
            "properties": properties,
            "geometry": geometry,
        }
        polygons = geometry["coordinates"] if geometry else []
        assert (row["n_polygons"], row["n_points"]) == (
            len(polygons),
            sum(len(ring) for rings in polygons for ring in rings),
        )
    assert not exported


def test_save_layer_overwrites_only_the_target_layer(spark, tmp_path):
    for layer, row_count in (("city", 3), ("state", 2), ("state", 1)):
        save_layer(spark.range(row_count), str(tmp_path), layer)
    new_session = spark.newSession()
    assert [
        load_layer(new_session, str(tmp_path), layer).count()
        for layer in ("city", "state")
    ] == [3, 1]


def write_tables_from_files(folder, records, data_dir):
    """Write the reference parsers' output as input tables. Return the boundary features as a list indexed by ``fid``."""
    features = parse_boundary_features(read_stored_files(data_dir, "shape_files"))
    keyed_rows = [
        row | {"fid": fid, "geocodigo": row["code"], "sigla": row["code"]}
        for fid, row in enumerate(features)
    ]
    write_tables(
        folder,
        microdata=select_columns(records, *ANALYSIS_COLUMNS),
        city_boundaries=[
            row for row in keyed_rows if row["source"].startswith("municipios/")
        ],
        state_boundaries=[row for row in keyed_rows if row["source"].startswith("uf/")],
    )
    return features


def test_static_job(spark, data_dir, tmp_path):
    features = write_tables_from_files(
        tmp_path,
        parse_delimited_records(read_stored_files(data_dir, "csv_files")),
        data_dir,
    )

    def query_expected_rows(statement):
        return [
            features[row["fid"]] | row for row in query_duckdb_rows(statement, tmp_path)
        ]

    result_df = maps.static_maps_job(spark, data_dir, str(tmp_path / "maps"))
    assert_same_rows(
        collect_rows(result_df.drop("n_points")),
        select_columns(query_expected_rows(STYLED_SQL), *result_df.columns[:-1]),
    )

    saved = static_maps.load_static_maps(spark, str(tmp_path / "maps"))
    assert_vertices_match(saved.city_map, query_expected_rows(CITY_MAP_SQL), 0.025)
    assert_vertices_match(saved.state_map, query_expected_rows(STATE_MAP_SQL), 0.025)
    vertices = group_rows(
        collect_rows(saved.city_map.filter("z = 1")) + collect_rows(saved.state_map),
        "source",
        "record_no",
        "sg_uf",
    )
    assert all(
        row.n_points == len(vertices.get((row.source, row.record_no, row.sg_uf), []))
        for row in result_df.collect()
    )
    assert_same_rows(
        collect_rows(saved.legends), query_duckdb_rows(LEGEND_BREAKS, tmp_path)
    )
    state_grid_sql = f"FROM ({GRATICULE}) WHERE layer = 'state'"
    assert_same_rows(
        collect_rows(saved.grid_lines.filter("layer = 'state'")),
        query_duckdb_rows(state_grid_sql, tmp_path),
    )


def test_failed_static_job_publishes_nothing_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    tables = awkward_tables()
    csv_folder = write_files(
        tmp_path / "csv", {path: content for path, _, content in tables["csv_files"]}
    )
    folders = (
        csv_folder,
        write_files(tmp_path / "shapes", dict(tables["shape_files"])),
        str(tmp_path / "maps"),
    )
    scratch_dir = Path(get_uri_path(get_shared_folder(spark)))
    initial_entries = set(scratch_dir.iterdir())
    first_run_rows = collect_rows(
        static_maps.build_static_maps(spark, *folders).city_map
    )

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(static_maps, "graticule", raise_interrupted)
        static_maps.build_static_maps(spark, *folders)
    assert require_version(folders[2]).number == 1

    assert_same_rows(
        collect_rows(static_maps.build_static_maps(spark, *folders).city_map),
        first_run_rows,
    )
    assert load_table(spark, folders[2], "unreadable_layers").count() == 4
    assert set(scratch_dir.iterdir()) == initial_entries


def test_interactive_job(spark, data_dir, tmp_path):
    archives = read_stored_rows(data_dir, "zip_archives")
    features = write_tables_from_files(
        tmp_path, read_archive_records(archives), data_dir
    )
    result_df = maps.interactive_maps_job(spark, data_dir, str(tmp_path / "maps"))
    expected = [
        features[row["fid"]] | row for row in query_duckdb_rows(STYLED_SQL, tmp_path)
    ]
    assert_same_rows(
        collect_rows(result_df.drop("n_points")),
        select_columns(expected, *result_df.columns[:-1]),
    )

    path = require_version(str(tmp_path / "maps")).path
    assert_same_rows(
        read_json_lines(f"{path}/legends"), query_duckdb_rows(LEGEND_BREAKS, tmp_path)
    )
    unreadable = [row for row in unpack(archives)[0] if row["status"] == "unreadable"]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{path}/unreadable_archives")), unreadable
    )

    city_map = read_json_lines(f"{path}/city_map")
    state_map = read_json_lines(f"{path}/state_map")
    assert len(city_map) == len(query_duckdb_rows(CITY_MAP_SQL, tmp_path))
    features_by_key = group_rows(features, "source", "record_no")
    results_by_key = group_rows(collect_rows(result_df), "source", "record_no")
    for feature in city_map + state_map:
        key = feature["properties"]["source"], feature["properties"]["record_no"]
        exported, original = (
            shape
            and [
                [[{"x": x, "y": y} for x, y in ring] for ring in rings]
                for rings in shape["coordinates"]
            ]
            for shape in (
                feature["geometry"],
                to_multipolygon(features_by_key[key][0]["geometry"]),
            )
        )
        assert_simplified_from(exported, original, 0.008)
        assert results_by_key[key][0]["n_points"] == sum(
            map(len, get_rings(exported).values())
        )


def test_edition_trend(spark, data_dir, tmp_path):
    editions = {
        2021: read_archive_records(read_stored_rows(data_dir, "zip_archives")),
        2022: parse_delimited_records(read_stored_files(data_dir, "csv_files")),
        2023: read_stored_rows(data_dir, "microdata"),
    }
    expected = {}
    for year, records in editions.items():
        columns = f"{year} AS edition, {CITY}, {STATE}, head_count, {round_half_even('nota_med')} AS nota_med"
        for row in query_duckdb_rows(
            f"SELECT {columns} FROM ({CITY_PROFILE})",
            write_tables(
                tmp_path, microdata=select_columns(records, *ANALYSIS_COLUMNS)
            ),
        ):
            expected[year, row[CITY], row[STATE]] = row
    for (year, city, state), row in expected.items():
        current = row["nota_med"]
        previous = expected.get((year - 1, city, state), {}).get("nota_med")
        row |= {
            "previous_nota_med": previous,
            "nota_change": (
                None if None in (current, previous) else round(current - previous, 1)
            ),
        }
    assert_same_rows(
        collect_rows(profiles.edition_trend(spark, data_dir)), list(expected.values())
    )
