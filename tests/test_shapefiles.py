"""Tests for reading and ingesting shapefile layers and their coordinate reference systems (CRS)."""

import pytest

from scoreatlas.jobs.inputs import ingest_boundaries, load_map_boundaries
from scoreatlas.plans import files as queries
from scoreatlas.sources.crs import read_crs
from scoreatlas.sources.folders import list_files
from scoreatlas.sources.shapefile_format import parse_code_page
from scoreatlas.sources.shapefiles import read_boundaries
from scoreatlas.storage.versions import load_table
from tests.support.awkward import awkward_tables
from tests.support.builders import box, ring, make_shapefile, write_files
from tests.support.compare import (
    assert_same_rows,
    select_columns,
    collect_rows,
    read_stored_files,
)
from tests.support.plain_files import parse_boundary_features


@pytest.fixture
def awkward_files(spark, tmp_path):
    return list_files(
        spark, write_files(tmp_path, dict(awkward_tables()["shape_files"]))
    )


def test_features_match_reference_parser(spark, data_dir):
    expected = parse_boundary_features(read_stored_files(data_dir, "shape_files"))
    assert_same_rows(collect_rows(queries.read_boundaries(spark, data_dir)), expected)


def test_non_empty_layers_without_features_are_reported_unreadable(spark, data_dir):
    files = read_stored_files(data_dir, "shape_files")
    non_empty = {
        path[:-4]
        for path, data in files.items()
        if path.endswith((".shp", ".shx")) and len(data) > 100
    }
    readable = {feature["source"] for feature in parse_boundary_features(files)}
    assert {
        row.source for row in queries.unreadable_layers(spark, data_dir).collect()
    } == non_empty - readable


def test_unreadable_layers_report_failure_reason(awkward_files):
    assert dict(read_boundaries(awkward_files).unreadable.collect()) == {
        "municipios/cut": "the .shp file is cut off",
        "municipios/no_table": "the .dbf file is missing",
        "municipios/no_shapes": "the .shp file is missing",
        "municipios/unequal": "the .shp and .dbf files have different numbers of records",
        "outros/lines": "not a polygon layer",
    }


def test_reads_hand_encoded_shapefile(spark, tmp_path):
    zero, one = "0000000000000000", "000000000000f03f"
    header = "0000270a" + "00" * 20 + "0000006e" + "e8030000" + "05000000" + zero * 8
    record = (
        "00000001"
        + "00000038"
        + "05000000"
        + zero * 4
        + "01000000"
        + "04000000"
        + "00000000"
    )
    points = zero + zero + zero + one + one + zero + zero + zero
    dbf = bytes.fromhex("03000000" + "01000000" + "4100" + "0700" + "00" * 20)
    dbf += b"GEOCODIGO\0\0N\0\0\0\0\x06\x02" + bytes(14) + b"\r" + b"  42.00"
    folder = write_files(
        tmp_path, {"T.SHP": bytes.fromhex(header + record + points), "T.DBF": dbf}
    )
    assert collect_rows(read_boundaries(list_files(spark, folder)).features) == [
        {
            "source": "T",
            "record_no": 1,
            "code": "42",
            "nome": None,
            "geometry": [[ring((0, 0), (0, 1), (1, 0), (0, 0))]],
        }
    ]


def test_split_reads_match_reference_with_valid_missing_or_stale_index(spark, tmp_path):
    shapes = [[box(i, 0, i + 1, 1)] for i in range(40)]
    codes = {"GEOCODIGO": [str(i) for i in range(40)]}
    files = {}
    for source in ("indexed", "unindexed", "stale"):
        files |= make_shapefile(source, shapes, codes, deleted=[1, 17, 40])
    del files["unindexed.shx"]
    files["stale.shx"] = files["stale.shx"][:-16]
    result = read_boundaries(
        list_files(spark, write_files(tmp_path, files)), run_bytes=300
    )
    assert_same_rows(collect_rows(result.features), parse_boundary_features(files))


def test_empty_and_zero_area_rings_are_preserved(spark, tmp_path):
    outer = box(0, 0, 9, 9)
    degenerate = ring((1, 1), (2, 2), (1, 1))
    crossing_hole = box(8, 8, 10, 10)[::-1]
    files = make_shapefile(
        "odd",
        [[[], []], [], [outer, [], crossing_hole, degenerate]],
        {"GEOCODIGO": ["1", "2", "3"]},
    )
    features_df = read_boundaries(
        list_files(spark, write_files(tmp_path, files))
    ).features.orderBy("record_no")
    assert [row["geometry"] for row in collect_rows(features_df)] == [
        [[[]], [[]]],
        [],
        [[outer, degenerate], [[]], [crossing_hole]],
    ]


def test_corrupt_record_in_one_split_rejects_whole_layer(spark, tmp_path):
    files = make_shapefile(
        "sheet", [[box(i, 0, i + 1, 1)] for i in range(20)], {"GEOCODIGO": ["1"] * 20}
    )
    # Corrupt the last record so that its declared point count far exceeds the actual count.
    files["sheet.shp"] = (
        files["sheet.shp"][:-88] + b"\xff\xff\0\0" + files["sheet.shp"][-84:]
    )
    result = read_boundaries(
        list_files(spark, write_files(tmp_path, files)), run_bytes=300
    )
    assert result.features.isEmpty()
    assert dict(result.unreadable.collect()) == {"sheet": "a shape is damaged"}


@pytest.mark.parametrize(
    ("code_page", "encoded"),
    [
        (b"UTF-8\r\n", b"\xc3\xa7"),
        (b"65001", b"\xc3\xa7"),
        (b"88591", b"\xe7"),
        (b"OEM 850", b"\x87"),
        (b"hex", b"\xe7"),
        (b"", b"\xe7"),
    ],
)
def test_parse_code_page_handles_aliases_and_fallback(code_page, encoded):
    assert encoded.decode(parse_code_page(code_page)) == "ç"


def test_read_crs_returns_one_row_per_shp_file(spark, data_dir):
    files = read_stored_files(data_dir, "shape_files")
    rows = queries.read_crs(spark, data_dir).collect()
    assert sorted(row.source for row in rows) == sorted(
        path[:-4] for path in files if path.endswith(".shp")
    )
    for row in rows:
        wkt_names = files.get(f"{row.source}.prj", b"").decode().split('"')[1::2]
        assert row.crs_name == next(iter(wkt_names), None)
        assert not wkt_names or {row.datum, row.unit_name} <= set(wkt_names)


def test_read_crs_uses_only_top_level_unit_and_authority(awkward_files):
    crs_by_source = {
        source: tuple(fields) for source, *fields in read_crs(awkward_files).collect()
    }
    assert crs_by_source["municipios/a"] == (
        "Plana, [UNIT]",
        True,
        "São Tomé",
        6378000.0,
        298.25,
        "Meter",
        31983,
    )
    assert crs_by_source["uf/all"] == (
        "Base",
        False,
        "D",
        6378137.0,
        None,
        "Degree",
        4000,
    )
    assert (
        crs_by_source["municipios/cut"] == crs_by_source["outros/lines"] == (None,) * 7
    )


def test_ingested_features_match_reference_parser(spark, data_dir):
    rows = collect_rows(queries.ingest_boundaries(spark, data_dir))
    columns = ("source", "record_no", "nome", "geometry")
    for row in rows:
        row["nome"] = next(
            (field["value"] for field in row["attributes"] if field["name"] == "NOME"),
            None,
        )
    assert_same_rows(
        select_columns(rows, *columns),
        select_columns(
            parse_boundary_features(read_stored_files(data_dir, "shape_files")),
            *columns,
        ),
    )


@pytest.fixture
def mixed_systems(tmp_path):
    """Write one synthetic layer per CRS validation case and return their folder."""
    geographic_wkt = 'GEOGCS["G",DATUM["D",SPHEROID["S",6,2]],UNIT["Decimal_DEGREE",0.017],AUTHORITY["EPSG","4674"]]'
    layers = {
        "plain": (geographic_wkt, 90),
        "metres": (f'PROJCS["P",{geographic_wkt},UNIT["Meter",1]]', 1),
        "grads": ('GEOGCS["G",UNIT["Grad",0.015]]', 1),
        "far": (geographic_wkt, 91),
        "unknown": (None, 1),
    }
    fields = {"Nome": ["São", ""], "AREA": ["12.50", "3.0"], "AREA\0": ["again", ""]}
    for name, (wkt, max_y) in layers.items():
        files = make_shapefile(
            f"municipios/{name}",
            [[box(0, 0, 1, max_y)], None],
            fields,
            numeric=["AREA"],
        )
        write_files(
            tmp_path / "shapes",
            files | ({f"municipios/{name}.prj": wkt.encode()} if wkt else {}),
        )
    return str(tmp_path / "shapes")


def test_layers_are_stored_with_all_attributes_or_fully_quarantined(
    spark, tmp_path, mixed_systems
):
    for _ in range(2):
        rows = (
            ingest_boundaries(spark, mixed_systems, str(tmp_path))
            .orderBy("source", "record_no")
            .collect()
        )
    assert [
        (row.source[11:], row.crs_name, row.srid, row.status)
        for row in rows
        if row.record_no == 2
    ] == [
        ("far", "G", 4674, "not_degrees"),
        ("grads", "G", None, "not_degrees"),
        ("metres", "P", None, "projected"),
        ("plain", "G", 4674, "ok"),
        ("unknown", None, None, "no_crs"),
    ]
    assert rows[0].attributes == [
        ("Nome", "C", "São"),
        ("AREA", "N", "12.50"),
        ("AREA", "C", "again"),
    ]
    assert rows[1].attributes == [
        ("Nome", "C", None),
        ("AREA", "N", "3.0"),
        ("AREA", "C", None),
    ]
    assert spark.table("boundaries").count() == 4
    assert load_table(spark, str(tmp_path / "boundaries"), "set_aside").count() == 6


def test_map_jobs_report_layers_not_in_degrees(spark, tmp_path, mixed_systems, caplog):
    load_map_boundaries(spark, mixed_systems, 0.01, str(tmp_path))
    reported = spark.read.parquet(str(tmp_path / "layers_not_in_degrees")).collect()
    assert sorted(row.source[11:] for row in reported) == ["far", "grads", "metres"]
    assert "not in degrees: 3" in caplog.text
