"""Tests for profiles against hand-computed values, named tables, and the column and join operators."""

from collections import Counter

import pytest

from scoreatlas.operators.columns import cast_keys, select_typed_columns
from scoreatlas.operators.layers import ScoreMaps, join_city_stats
from scoreatlas.operators.profiles import (
    build_city_profile,
    round_composite,
    build_state_profile,
)
from scoreatlas.operators.vertices import (
    explode_points,
    join_vertex_attributes,
    replace_geometry,
)
from scoreatlas.operators.views import drop_table, sql_over_view
from scoreatlas.plans import rankings, records
from tests.support.builders import (
    make_candidate,
    features,
    make_df,
    square,
    write_tables,
)
from tests.support.compare import collect_rows, read_stored_rows

RECORDS = [
    make_candidate(1, "001", "AA", [500, 400, 600, 700, 800]),
    make_candidate(2, "001", "AA", [600, 500, 400, 300, None]),
    make_candidate(3, "001", "AA", 900, trainee="1"),
    make_candidate(4, "001", "AA", 900, trainee=None),
    make_candidate(5, "001", "AA", 900, attendance="0111"),
    make_candidate(6, "001", "AA", 900, attendance="1112"),
    make_candidate(7, "002", "AA", [400, 400, 400, 400, 0]),
    make_candidate(8, "003", "BB", [700, 700, 700, 761.25, 700]),
    make_candidate(9, "004", "CC", [500, 500, 500, "512,3", 500]),
    make_candidate(10, None, None, 300),
]
CITIES = [(i, f"00{i}", None, square(i, 0)) for i in range(1, 6)]
STATES = [(i, sigla) for i, sigla in enumerate(["AA", "BB", "CC", "DD"])]


@pytest.fixture
def raw(spark):
    return make_df(spark, "microdata", RECORDS)


def test_city_profile_matches_for_raw_and_typed_records(raw):
    expected = {
        ("001", "AA", 2, 550, 450, 500, 500, 800, 560),
        ("002", "AA", 1, 400, 400, 400, 400, 0, 320),
        ("003", "BB", 1, 700, 700, 700, 761.25, 700, 712.25),
        ("004", "CC", 1, 500, 500, 500, None, 500, None),
        (None, None, 1, 300, 300, 300, 300, 300, 300),
    }
    assert (
        set(build_city_profile(raw).collect())
        == set(build_city_profile(select_typed_columns(raw)).collect())
        == expected
    )


def test_state_profile_averages_over_candidates_not_cities(raw):
    composites_df = round_composite(build_state_profile(raw)).select(
        "sg_uf_residencia", "nota_med"
    )
    assert dict(composites_df.collect()) == {
        "AA": 453.3,
        "BB": 712.2,
        "CC": None,
        None: 300,
    }


def test_unscored_cities_are_dropped_and_unscored_states_are_grey(spark, raw):
    maps = ScoreMaps.of(
        raw,
        make_df(spark, "city_boundaries", CITIES),
        make_df(spark, "state_boundaries", STATES),
    )
    assert {
        row["geocodigo"]: row["geometry"] for row in collect_rows(maps.styled_cities())
    } == {f"00{i}": square(i, 0) for i in (1, 2, 3)}
    fills = dict(maps.styled_states().select("sigla", "fill").collect())
    assert fills == {"AA": "#FCFDBF", "BB": "#000004", "CC": "#808080", "DD": "#808080"}


def test_numeric_join_keys_are_cast_to_string(spark):
    cities_df = spark.createDataFrame([(1,), (7,)], "geocodigo int")
    profile_df = build_city_profile(
        make_df(
            spark,
            "microdata",
            [make_candidate(1, "001", "AA"), make_candidate(2, "7", "AA")],
        )
    )
    assert cast_keys(cities_df, ["geocodigo"]).dtypes == [("geocodigo", "string")]
    assert dict(
        join_city_stats(cities_df, profile_df)
        .select("geocodigo", "head_count")
        .collect()
    ) == {"1": None, "7": 1}


def test_top_regions_excludes_cities_below_min_head_count(spark, tmp_path):
    folder = write_tables(tmp_path, microdata=RECORDS, city_boundaries=CITIES)
    assert [
        rankings.top_regions(spark, folder, min_head_count)
        .first()
        .co_municipio_residencia
        for min_head_count in (1, 2)
    ] == ["003", "001"]


def test_preview_returns_up_to_ten_stored_rows(spark, data_dir):
    stored_counts = Counter(
        tuple(row.values())[:5] for row in read_stored_rows(data_dir, "microdata")
    )
    preview_counts = Counter(map(tuple, records.preview(spark, data_dir).collect()))
    assert preview_counts.total() == min(10, stored_counts.total())
    assert preview_counts <= stored_counts


def test_sql_over_view_binds_named_parameters(raw):
    statement = "SELECT nu_inscricao FROM people WHERE sg_uf_residencia = :state"
    assert sql_over_view(raw, "people", statement, state="BB").collect() == [(8,)]


def test_materialized_table_survives_source_overwrite_until_dropped(spark, tmp_path):
    cached_df = records.materialize_subset(
        spark, write_tables(tmp_path, microdata=RECORDS), "kept"
    )
    write_tables(tmp_path)
    assert spark.table("kept").count() == len(RECORDS)
    assert drop_table(spark, "kept")
    assert not spark.catalog.tableExists("kept")
    assert not cached_df.storageLevel.useMemory


def test_geometry_and_attributes_are_joined_by_key(spark):
    cities_df = make_df(
        spark,
        "city_boundaries",
        [(2, "b", None, square(9, 9)), (1, "a"), (3, "c", None, square(9, 9))],
    )
    shapes_df = features(spark, [square(1, 1), square(2, 2)])
    replaced = {
        row["geocodigo"]: row["geometry"]
        for row in collect_rows(replace_geometry(cities_df, shapes_df))
    }
    assert replaced == {"a": square(1, 1), "b": square(2, 2), "c": None}
    vertices_df = join_vertex_attributes(
        explode_points(shapes_df), cities_df.drop("geometry").filter("fid > 1")
    )
    assert Counter(row.geocodigo for row in vertices_df.collect()) == {None: 5, "b": 5}
