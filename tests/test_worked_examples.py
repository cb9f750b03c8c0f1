"""Test queries against hand-calculated results on small tables of synthetic candidates and locations."""

import math

import pytest

from scoreatlas.exam import CITY, STATE
from scoreatlas.plans import (
    distributions,
    estimates,
    geometry,
    profiles,
    quality,
    rankings,
    spatial,
    styling,
)
from tests.support.builders import box, make_candidate, ring, square, write_tables
from tests.support.compare import assert_same_rows, collect_rows

POLYGON_WITH_HOLE = [box(0, 0, 4, 4), box(1, 1, 2, 2)[::-1]]
OPEN_TRIANGLE = ring((10, 0), (14, 0), (10, 3))


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    """Write tables for a row of adjacent cities a-d, where a, b and c have mean composite scores 500, 700 and 300."""
    return write_tables(
        tmp_path_factory.mktemp("country"),
        microdata=[
            make_candidate(
                1, "a", "AA", [400, 600, 200, 400, 400], co_escola="s2", tp_sexo="F"
            ),
            make_candidate(
                2,
                "a",
                "AA",
                [600, 400, 800, 600, 600],
                co_escola="s1",
                tp_sexo="F",
                nu_idade="old",
            ),
            make_candidate(3, "b", "AA", 600, co_escola="s0", tp_sexo="f"),
            make_candidate(4, "b", "BB", 800, nu_idade="200"),
            make_candidate(5, "c", "BB", 300, co_escola="s1", nu_idade="99"),
            make_candidate(6, "x", None, [-1, 20, 20, 20, "NA"], co_escola="s1"),
            make_candidate(7, "a", "AA", "512,3", trainee="Yes", attendance="2000"),
            make_candidate(8, "a", "AA", "NA", trainee="?"),
            make_candidate(9, "a", "AA", None, attendance="0211"),
            make_candidate(10, "a", "AA", None, attendance="0x11"),
            make_candidate(11, "a", "AA", None, attendance="1x11"),
        ],
        city_boundaries=[
            (9, "a", "Later", square(0, 5)),
            (1, "a", None, square(0, 0)),
            (2, "b", "B", square(1, 0)),
            (3, "c", "C", square(2, 0)),
            (4, "d", "D", square(3, 0)),
            (5, None, "Nowhere", None),
        ],
        state_boundaries=[
            (1, "AA", "First", "North", [[box(-0.5, -0.5, 1.5, 1.5)]]),
            (2, "BB", "Second", "North", [[box(0.5, -0.5, 2.5, 1.5)]]),
        ],
        data_dictionary=[
            (1, "tp_sexo", "", "code", "F", "Female"),
            (2, "nu_idade", "", "number", None, None, 10.0, 99.0),
        ],
    )


@pytest.fixture(scope="module")
def shapes(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        city_boundaries=[
            (17, "a", "A", [POLYGON_WITH_HOLE, [OPEN_TRIANGLE]]),
            (18, "b", "B", None),
        ],
        state_boundaries=[
            (
                1,
                "AA",
                "",
                "",
                [
                    [
                        ring((-6, 0), (-2, 4), (-2, 4), (-2, 0), (-6, 4), (-6, 0)),
                        box(0, 7, 1, 8)[::-1],
                    ]
                ],
            )
        ],
    )


def assert_table_rows(df, columns, rows):
    names = columns.split()
    actual = collect_rows(df.select(names))
    casts = [
        float if dtype == "double" else lambda value: value
        for _, dtype in df.select(names).dtypes
    ]
    expected = [
        {
            name: None if value is None else cast(value)
            for name, cast, value in zip(names, casts, row)
        }
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_level_profiles(spark, country):
    assert_table_rows(
        profiles.level_profiles(spark, country).filter(
            f"geo_level <> 'city' OR {CITY} = 'b'"
        ),
        f"geo_level regiao {STATE} head_count nu_nota_mt",
        [
            ("city", "North", "AA", 1, 600),
            ("city", "North", "BB", 1, 800),
            ("state", "North", "AA", 3, 1600 / 3),
            ("state", "North", "BB", 2, 550),
            ("state", None, None, 1, 20),
            ("region", "North", None, 5, 540),
            ("region", None, None, 1, 20),
            ("country", None, None, 6, 2720 / 6),
        ],
    )


def test_subgroup_profiles(spark, country):
    assert_table_rows(
        profiles.subgroup_profiles(spark, country).filter(
            "grouped_by IN ('all', 'sex,income')"
        ),
        "grouped_by sg_uf sex income head_count nu_nota_redacao",
        [
            ("all", None, None, None, 6, 540),
            ("sex,income", None, "Female", "unknown", 2, 500),
            ("sex,income", None, "unknown", "unknown", 4, 1700 / 3),
        ],
    )


def test_school_ranking(spark, country):
    expected = [
        ("AA", 1, "s0", 600),
        ("AA", 2, "s1", 600),
        ("AA", 3, "s2", 400),
        ("BB", 1, "s1", 300),
    ]
    assert_table_rows(
        rankings.school_ranking(spark, country),
        f"{STATE} place co_escola nota_med",
        expected,
    )


def test_subject_maps(spark, country):
    assert_table_rows(
        styling.subject_maps(spark, country).filter("subject = 'mt' AND fid < 9"),
        f"fid {STATE} mean_score fill",
        [
            (3, "BB", 300, "#FCFDBF"),
            (1, "AA", 500, "#DE4968"),
            (2, "AA", 600, "#8C2981"),
            (2, "BB", 800, "#000004"),
        ],
    )


def test_collect_region_parts(spark, country):
    parts_df = geometry.collect_region_parts(spark, country).filter(
        "geocodigo IS NULL OR geocodigo = 'a'"
    )
    assert_table_rows(
        parts_df,
        "nome n_features n_polygons geometry",
        [("Later", 2, 2, square(0, 0) + square(0, 5))],
    )


def test_quantile_classes(spark, country):
    expected = [("c", 1, 300, 300), ("a", 2, 500, 500), ("b", 4, 700, 700)]
    assert_table_rows(
        spatial.quantile_classes(spark, country),
        "geocodigo class_no class_min class_max",
        expected,
    )


def test_city_adjacency(spark, country):
    expected = [("a", "b", 1, 1), ("b", "c", 1, 1), ("c", "d", 1, 1)]
    assert_table_rows(
        spatial.city_adjacency(spark, country),
        "city_a city_b n_segments border_deg",
        expected,
    )


def test_local_outliers(spark, country):
    expected = [("a", 1, 700, "pit"), ("b", 2, 400, "peak"), ("c", 1, 700, "pit")]
    assert_table_rows(
        spatial.local_outliers(spark, country),
        "geocodigo n_neighbours neighbour_mean kind",
        expected,
    )


def test_locate_cities_in_states(spark, country):
    assert_table_rows(
        spatial.locate_cities_in_states(spark, country),
        "fid sigla head_count n_mismatched",
        [
            (1, "AA", 2, 0),
            (2, "AA", 2, 1),
            (3, "BB", 1, 0),
            (4, None, 0, None),
            (5, None, 0, None),
            (9, None, 2, None),
        ],
    )


def test_rasterize_choropleth(spark, country):
    cells_df = spatial.rasterize_choropleth(spark, country)
    assert cells_df.count() == 4 * 40 * 40
    edge_df = cells_df.filter("cell_y = 39 AND cell_x IN (-1, 39, 40, 119, 120)")
    assert_table_rows(
        edge_df,
        "cell_x fid nota_med fill",
        [(39, 1, 500, "#DE4968"), (40, 2, 600, "#8C2981"), (119, 3, 300, "#FCFDBF")],
    )


def test_cast_loss_audit(spark, country):
    assert_table_rows(
        quality.cast_loss_audit(spark, country).filter(
            "column_name RLIKE 'treineiro|nota_mt|redacao'"
        ),
        "column_name n_null n_parsed n_lost top_lost top_lost_count",
        [
            ("in_treineiro", 0, 10, 1, "?", 1),
            ("nu_nota_mt", 3, 6, 2, "512,3", 1),
            ("nu_nota_redacao", 3, 5, 3, "NA", 2),
        ],
    )


def test_cohort_funnel(spark, country):
    assert_table_rows(
        quality.cohort_funnel(spark, country),
        f"{STATE} n_trainee n_unknown_flag n_expelled n_absent n_unknown_attendance n_cohort cohort_share",
        [
            ("AA", 1, 1, 1, 1, 1, 3, 3 / 8),
            ("BB", 0, 0, 0, 0, 0, 2, 1),
            (None, 0, 0, 0, 0, 0, 1, 1),
        ],
    )


def test_key_reconciliation(spark, country):
    assert_table_rows(
        quality.key_reconciliation(spark, country),
        "city_code n_features head_count n_states status",
        [
            ("a", 2, 2, 1, "several_features"),
            ("b", 1, 2, 2, "several_states"),
            ("c", 1, 1, 1, "ok"),
            ("d", 1, 0, 0, "no_candidates"),
            ("x", 0, 1, 1, "no_boundary"),
        ],
    )


def test_validate_against_dictionary(spark, country):
    assert_table_rows(
        quality.validate_against_dictionary(spark, country),
        "nu_inscricao raw_value reason",
        [
            (2, "old", "not_a_number"),
            (3, "f", "unknown_code"),
            (4, "200", "out_of_range"),
        ],
    )


def test_city_score_spread(spark, country):
    assert_table_rows(
        distributions.city_score_spread(spark, country).filter(
            f"subject = 'redacao' AND {CITY} <> 'b'"
        ),
        f"{CITY} n_scores mean_score std_dev std_error p25 p50 p75",
        [
            ("a", 2, 500, 100 * math.sqrt(2), 100, 450, 500, 550),
            ("c", 1, 300, None, None, 300, 300, 300),
        ],
    )


def test_score_histogram(spark, country):
    assert_table_rows(
        distributions.score_histogram(spark, country).filter("subject = 'ch'"),
        f"{STATE} bin_start n_scores cumulative_share",
        [
            ("AA", 400, 1, 1 / 3),
            ("AA", 600, 2, 1),
            ("BB", 300, 1, 0.5),
            ("BB", 800, 1, 1),
            (None, -20, 1, 1),
        ],
    )


def test_subject_correlations(spark, country):
    pairs_df = distributions.subject_correlations(spark, country).filter(
        "scope = 'state' AND subject_b = 'cn'"
    )
    assert_table_rows(
        pairs_df,
        f"{STATE} subject_a n_pairs correlation",
        [("AA", "ch", 3, -0.5), ("BB", "ch", 2, 1), (None, "ch", 1, None)],
    )


def test_shrunken_city_means(spark, country):
    # Grand mean = 540; within-city variance = 20,000; between-city variance = 40,000 - 40,000 / 3.
    assert_table_rows(
        estimates.shrunken_city_means(spark, country),
        f"{CITY} raw_mean weight shrunken_mean",
        [
            ("a", 500, 8 / 11, 540 - 320 / 11),
            ("b", 700, 8 / 11, 540 + 1280 / 11),
            ("c", 300, 4 / 7, 540 - 960 / 7),
        ],
    )


def test_explode_vertices(spark, shapes):
    assert_table_rows(
        geometry.explode_vertices(spark, shapes).filter("point_no = 2"),
        "polygon_no ring_no x y hole piece ring_group",
        [
            (1, 1, 0, 4, False, 1, "17.1"),
            (1, 2, 2, 1, True, 2, "17.2"),
            (2, 1, 14, 0, False, 3, "17.3"),
        ],
    )


def test_boundary_lines(spark, shapes):
    assert_table_rows(
        geometry.boundary_lines(spark, shapes).filter("layer = 'city'"),
        "polygon_no ring_no n_points length_deg outline",
        [
            (1, 1, 5, 16, POLYGON_WITH_HOLE[0]),
            (1, 2, 5, 4, POLYGON_WITH_HOLE[1]),
            (2, 1, 4, 12, OPEN_TRIANGLE + OPEN_TRIANGLE[:1]),
        ],
    )


def test_spatial_extent(spark, shapes):
    assert_table_rows(
        geometry.spatial_extent(spark, shapes).filter("layer = 'city'"),
        "fid n_points x_min y_min x_max y_max",
        [
            (17, 13, 0, 0, 14, 4),
            (18, 0, None, None, None, None),
            (None, 13, 0, 0, 14, 4),
        ],
    )


def test_project_equal(spark, shapes):
    points_df = geometry.project_equal(spark, shapes).filter("polygon_no = 2")
    assert_table_rows(
        points_df, "point_no px py", [(1, 800, 0), (2, 1000, 0), (3, 800, 150)]
    )


def test_area_and_centroid(spark, shapes):
    # Square (area 16, centroid (2, 2)) - hole (area 1, centroid (1.5, 1.5)) + triangle (area 6, centroid (34 / 3, 1)).
    expected = [(17, 21, 98.5 / 21, 36.5 / 21), (18, 0, None, None)]
    assert_table_rows(
        geometry.area_and_centroid(spark, shapes),
        "fid area_deg2 centroid_x centroid_y",
        expected,
    )


def test_validate_boundaries(spark, shapes):
    rows = collect_rows(geometry.validate_boundaries(spark, shapes))
    violations_by_fid = {
        row["fid"]: {name for name in row if row[name] is True} for row in rows
    }
    assert violations_by_fid == {
        17: {"short_ring", "open_ring", "wrong_winding"},
        18: {"no_points"},
        1: {"repeated_point", "crossing", "stray_hole"},
    }


def test_tile_index(spark, shapes):
    expected = [
        (4, 8, 7),
        (4, 8, 8),
        (5, 16, 15),
        (5, 16, 16),
        (5, 17, 15),
        (5, 17, 16),
    ]
    assert_table_rows(
        geometry.tile_index(spark, shapes).filter("zoom <= 5"),
        "zoom tile_x tile_y",
        expected,
    )
