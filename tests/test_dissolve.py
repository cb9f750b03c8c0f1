"""Tests for dissolving features into connected polygons."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreatlas.operators.dissolve import dissolve
from scoreatlas.operators.validation import repair_boundaries, validate_boundaries
from scoreatlas.plans import geometry as geometry_queries
from scoreatlas.plans import spatial
from scoreatlas.plans.geometry_sql import BOUNDARY_FAULTS
from scoreatlas.plans.spatial_sql import QUANTILE_CLASSES
from tests.support.builders import box, features, ring, square
from tests.support.compare import group_rows, collect_rows, query_duckdb_rows
from tests.support.plain_geometry import (
    has_crossing,
    get_rings,
    get_segments,
    signed_area,
)

INVALID_GEOMETRY_PREDICATE = "short_ring OR open_ring OR repeated_point OR wrong_winding OR crossing OR stray_hole"

# Case name -> (input geometries, expected (area, hole count) of each dissolved polygon).
DISSOLVE_CASES = {
    "shared border": ([square(0, 0), square(1, 0)], [(2, 0)]),
    "corner only": ([square(0, 0), square(1, 1)], [(1, 0), (1, 0)]),
    "copies, one reversed and open": (
        [square(0, 0), square(0, 0), [[box(0, 0, 1, 1)[:0:-1]]]],
        [(1, 0)],
    ),
    "overlap": ([[[box(0, 0, 2, 2)]], [[box(1, 1, 3, 3)]]], [(7, 0)]),
    "part of a border": ([[[box(0, 0, 1, 3)]], square(1, 1)], [(4, 0)]),
    "inside another": ([[[box(-3, -3, 3, 3)]], square(0, 0)], [(36, 0)]),
    "around a gap": (
        [square(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)],
        [(8, 1)],
    ),
    "gap touching the outside": (
        [
            square(x, y)
            for x in range(3)
            for y in range(3)
            if (x, y) not in ((1, 1), (2, 2))
        ],
        [(7, 1)],
    ),
    "four corners around a gap": (
        [square(1, 0), square(0, 1), square(2, 1), square(1, 2)],
        [(1, 0)] * 4,
    ),
    "filled hole": ([[[box(0, 0, 3, 3), box(1, 1, 2, 2)]], square(1, 1)], [(9, 0)]),
    "island in a lake": (
        [[[box(0, 0, 9, 5), box(1, 1, 4, 4), box(6, 2, 7, 3)]], square(2, 2)],
        [(1, 0), (35, 2)],
    ),
    "bow tie through a point": (
        [[[ring((0, 0), (1, 1), (2, 2), (2, 0), (1, 1), (0, 2))]]],
        [(1, 0), (1, 0)],
    ),
    "polygon stored twice": ([square(0, 0) + square(0, 0) + square(5, 5)], [(1, 0)]),
    "spike and nothing": (
        [
            [[ring((0, 0), (0, 1), (0, 5), (0, 1), (1, 1), (1, 0))]],
            None,
            [[ring((7, 7))]],
        ],
        [(1, 0)],
    ),
    "the whole world": (
        [
            [[ring((-180, -90), (-180, 90), (180, 90))]],
            [[ring((-180, 90), (180, -90), (-180, -90))]],
        ],
        [(48600, 0)],
    ),
}


def count_covering_shapes(sample_points, shapes):
    """Count the shapes containing each sample point, and flag points too close to a boundary to classify."""
    counts = np.zeros(len(sample_points), dtype=int)
    near_boundary = np.zeros(len(sample_points), dtype=bool)
    for rings in shapes:
        segments = np.array(
            [
                [complex(*a), complex(*b)]
                for points in rings
                for a, b in get_segments(points)
            ]
        ).reshape(-1, 2)
        a, b = segments.T
        if not len(a):
            continue
        for i in np.flatnonzero(
            np.abs(sample_points - a[0]) <= np.abs(a - a[0]).max() + 1e-6
        ):
            p = sample_points[i]
            local = (p - a) / (b - a)
            near_boundary[i] |= (
                np.abs((local - local.real.clip(0, 1)) * (b - a)) < 1e-6
            ).any()
            counts[i] += (
                ((a.imag > p.imag) != (b.imag > p.imag))
                & ((local.imag > 0) == (b.imag > a.imag))
            ).sum() % 2
    return counts, near_boundary


def assert_is_union(pieces, geometries):
    assert sorted(piece["piece_no"] for piece in pieces) == list(
        range(1, len(pieces) + 1)
    )
    piece_rings = [list(get_rings(piece["geometry"]).values()) for piece in pieces]
    for piece, rings in zip(pieces, piece_rings):
        assert len(piece["geometry"]) == 1
        assert all(
            points[0] == points[-1] and len(set(points)) == len(points) - 1 >= 3
            for points in rings
        )
        exterior_area, *hole_areas = (abs(signed_area(points)) for points in rings)
        assert piece["area_deg2"] == pytest.approx(
            exterior_area - sum(hole_areas), abs=1e-12
        )
    all_rings = [points for rings in piece_rings for points in rings]
    assert not has_crossing(all_rings)
    assert set(
        Counter(
            frozenset(segment)
            for points in all_rings
            for segment in get_segments(points)
        ).values()
    ) <= {1}
    assert_same_coverage([piece["geometry"] for piece in pieces], geometries)


def assert_same_coverage(merged, geometries):
    """Assert that the merged shapes cover the input area exactly once, sampling both sides of each input and output edge."""
    output_shapes, input_shapes = (
        [list(get_rings(shape).values()) for shape in shapes]
        for shapes in (merged, geometries)
    )
    segments = [
        (complex(*a), complex(*b))
        for rings in input_shapes + output_shapes
        for points in rings
        for a, b in get_segments(points)
    ]
    sample_points = np.array(
        [
            a + 0.37 * (b - a) + offset * (b - a) / abs(b - a)
            for a, b in segments
            for offset in (3e-6j, -3e-6j)
        ]
    )
    input_counts, near_boundary = count_covering_shapes(sample_points, input_shapes)
    assert (
        count_covering_shapes(sample_points, output_shapes)[0] == (input_counts > 0)
    )[~near_boundary].all()


def dissolve_groups(spark, groups, **options):
    names = F.lit([name for name, geometries in groups.items() for _ in geometries])
    df = features(
        spark, [geometry for geometries in groups.values() for geometry in geometries]
    )
    df = df.withColumn("name", F.element_at(names, F.col("fid").cast("int")))
    return group_rows(collect_rows(dissolve(df, "name", **options)), "name")


@pytest.fixture(scope="module")
def arranged(spark):
    return dissolve_groups(
        spark, {name: geometries for name, (geometries, _) in DISSOLVE_CASES.items()}
    )


@pytest.mark.parametrize("name", DISSOLVE_CASES)
def test_dissolve_returns_expected_polygons(arranged, name):
    geometries, expected = DISSOLVE_CASES[name]
    assert (
        sorted(
            (piece["area_deg2"], len(piece["geometry"][0]) - 1)
            for piece in arranged[name,]
        )
        == expected
    )
    assert_is_union(arranged[name,], geometries)


def test_dissolves_random_overlaps_including_dense_cells(spark):
    rng = random.Random(3)

    def random_polygons(count, make_point):
        return [
            [[ring(*[make_point() for _ in range(rng.choice([3, 4, 5]))])]]
            for _ in range(count)
        ]

    groups = {
        f"lattice {i}": random_polygons(
            4, lambda: (rng.randint(-4, 4), rng.randint(-4, 4))
        )
        for i in range(40)
    }
    groups |= {
        f"grid steps {i}": random_polygons(
            5, lambda: (rng.randint(-9, 9) / 1e7, rng.randint(-9, 9) / 1e7)
        )
        for i in range(40)
    }
    groups["crowd"] = random_polygons(
        25, lambda: (round(rng.uniform(160, 175), 6), round(rng.uniform(-80, -65), 6))
    )
    pieces = dissolve_groups(spark, groups, cell_segments=40)
    for name, geometries in groups.items():
        assert_is_union(pieces.get((name,), []), geometries)


def test_score_classes_are_the_union_of_valid_city_geometries(spark, data_dir):
    valid_cities_sql = f"""
        SELECT class_no, geometry FROM city_boundaries JOIN ({QUANTILE_CLASSES}) USING (geocodigo)
        JOIN ({BOUNDARY_FAULTS}) USING (fid) WHERE layer = 'city' AND NOT crossing AND NOT stray_hole"""
    pieces = group_rows(
        collect_rows(spatial.dissolve_score_classes(spark, data_dir)), "class_no"
    )
    for class_no, rows in group_rows(
        query_duckdb_rows(valid_cities_sql, data_dir), "class_no"
    ).items():
        assert_is_union(pieces.pop(class_no, []), [row["geometry"] for row in rows])
    assert not pieces


def test_repaired_cities_are_valid_and_preserve_coverage(spark, data_dir):
    repaired_df = geometry_queries.repair_boundaries(spark, data_dir)
    assert validate_boundaries(repaired_df).filter(INVALID_GEOMETRY_PREDICATE).isEmpty()

    rows_by_fid = group_rows(collect_rows(repaired_df), "fid")
    cities_sql = f"""
        SELECT city_boundaries.*, {INVALID_GEOMETRY_PREDICATE} AS repaired
        FROM city_boundaries JOIN ({BOUNDARY_FAULTS}) USING (fid) WHERE layer = 'city'"""
    for city in query_duckdb_rows(cities_sql, data_dir):
        (row,) = rows_by_fid.pop((city["fid"],))
        if city["repaired"]:
            assert_same_coverage([row.pop("geometry")], [city.pop("geometry")])
        assert row == city
    assert not rows_by_fid


def test_repairs_random_geometries_without_a_shuffle(spark, capsys):
    rng = random.Random(4)

    def random_ring():
        return ring(
            *[
                (rng.randint(-4, 4), rng.randint(-4, 4))
                for _ in range(rng.randint(1, 7))
            ]
        )

    geometries = [
        [[random_ring() for _ in range(rng.randint(1, 3))]] for _ in range(300)
    ]
    repaired_df = repair_boundaries(features(spark, geometries))
    repaired_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert validate_boundaries(repaired_df).filter(INVALID_GEOMETRY_PREDICATE).isEmpty()
    for row in collect_rows(repaired_df):
        assert_same_coverage([row["geometry"]], [geometries[row["fid"] - 1]])
