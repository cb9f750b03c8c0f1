"""Tests for polygon intersection areas against manually computed cases and a sweep-line reference."""

import random
from itertools import combinations, pairwise, product

import pytest

from scoreatlas.operators.overlay import overlay
from scoreatlas.plans import spatial
from tests.support.builders import (
    box,
    features,
    ring,
    make_shapefile,
    square,
    write_tables,
)
from tests.support.compare import collect_rows, read_stored_files, read_stored_rows
from tests.support.plain_files import parse_boundary_features
from tests.support.plain_geometry import is_inside, get_rings, get_segments


def reference_intersection_area(*geometries):
    """Sum the areas of the trapezoids between horizontal sweep lines whose centres lie inside every geometry."""
    shapes = [list(get_rings(geometry).values()) for geometry in geometries]
    points = [[point for points in rings for point in points] for rings in shapes]
    axes = zip(*(zip(*shape_points) for shape_points in points))
    if not all(points) or any(
        max(map(min, axis)) >= min(map(max, axis)) for axis in axes
    ):
        return 0
    segments = [
        sorted((a[::-1], b[::-1]))
        for rings in shapes
        for points in rings
        for a, b in get_segments(points)
    ]

    def interpolate_x(segment, y):
        (y1, x1), (y2, x2) = segment
        return x1 + (x2 - x1) * (y - y1) / (y2 - y1)

    sweep_lines = {y for segment in segments for y, _ in segment}
    for s, t in combinations(segments, 2):
        if (low := max(s[0][0], t[0][0])) < (high := min(s[1][0], t[1][0])):
            dx_low = interpolate_x(s, low) - interpolate_x(t, low)
            dx_high = interpolate_x(s, high) - interpolate_x(t, high)
            if dx_low * dx_high < 0:
                sweep_lines.add(low + (high - low) * dx_low / (dx_low - dx_high))
    area = 0
    for low, high in pairwise(sorted(sweep_lines)):
        y = (low + high) / 2
        crossings = sorted(
            interpolate_x(segment, y)
            for segment in segments
            if segment[0][0] < y < segment[1][0]
        )
        for west, east in pairwise(crossings):
            area += (
                (east - west)
                * (high - low)
                * all(is_inside(((west + east) / 2, y), rings) for rings in shapes)
            )
    return area


def reference_overlay(sources, targets):
    overlaps = {}
    for (source_key, source), (target_key, target) in product(
        sources.items(), targets.items()
    ):
        if (area := reference_intersection_area(source, target)) > 1e-8:
            area_fractions = [
                area / reference_intersection_area(geometry)
                for geometry in (source, target)
            ]
            overlaps[source_key, target_key] = pytest.approx(
                [area, *area_fractions], rel=1e-6
            )
    return overlaps


def run_overlay(spark, sources, targets):
    rows = overlay(
        features(spark, sources).withColumnRenamed("fid", "source"),
        features(spark, targets),
    ).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {(source, target): metrics for source, target, *metrics in rows}


def test_overlay_matches_known_intersection_areas(spark):
    polygon_with_hole = [[box(0, 0, 4, 4), box(1, 1, 3, 3)]]
    bow_tie = [[ring((0, 0), (4, 4), (4, 0), (0, 4))]]
    targets = [
        square(0, 0),
        square(1, 1),
        square(4, 0),
        [[box(-100, -80, 100, 80)[::-1]]],
        None,
        square(0, 0) * 2,
    ]
    assert run_overlay(
        spark, [polygon_with_hole, bow_tie, [], [[ring((1, 1), (2, 2))]]], targets
    ) == {
        (1, 1): [1, 1 / 12, 1],
        (1, 4): [12, 1, 12 / 32_000],
        (2, 1): [0.5, 0.5 / 8, 0.5],
        (2, 2): [0.5, 0.5 / 8, 0.5],
        (2, 4): [8, 1, 8 / 32_000],
    }


def test_overlay_matches_reference_for_random_polygons_at_varied_scales(spark):
    rng = random.Random(0)

    def random_polygon():
        scale = 2.0 ** rng.randint(-5, 2)
        x = rng.randint(-2, 2)
        y = rng.randint(-2, 2)
        return [
            [
                ring(
                    *[
                        (x + scale * rng.randint(-3, 3), y + scale * rng.randint(-3, 3))
                        for _ in range(6)
                    ]
                )
            ]
        ]

    sources, targets = ([random_polygon() for _ in range(40)] for _ in range(2))
    assert run_overlay(spark, sources, targets) == reference_overlay(
        dict(enumerate(sources, 1)), dict(enumerate(targets, 1))
    )


def test_crosswalk_computes_area_weights_for_all_overlapping_city_pairs(
    spark, data_dir
):
    shapefile_cities = [
        row
        for row in parse_boundary_features(read_stored_files(data_dir, "shape_files"))
        if "municipios/" in row["source"]
    ]
    sources = {
        (row["source"], row["record_no"], row["code"]): row["geometry"]
        for row in shapefile_cities
    }
    targets = {
        (row["fid"], row["geocodigo"]): row["geometry"]
        for row in read_stored_rows(data_dir, "city_boundaries")
    }
    rows = [
        tuple(row.values())
        for row in collect_rows(spatial.boundary_crosswalk(spark, data_dir))
    ]
    assert {(row[:3], row[3:5]): list(row[5:]) for row in rows} == reference_overlay(
        sources, targets
    )


def test_resurveyed_city_uses_boundary_with_matching_code_and_largest_overlap(
    spark, tmp_path
):
    polygons = [[box(0.9, 0, 2, 1)], [box(0, 0, 0.9, 1)], [box(0, 0, 1, 1)]]
    shapefile = make_shapefile(
        "municipios/sheet", polygons, {"GEOCODIGO": ["a", "a", "b"]}
    )
    city_rows = [(1, "a", "A", square(0, 0)), (2, "b", "B", square(5, 5))]
    updated_df = spatial.resurveyed_cities(
        spark,
        write_tables(
            tmp_path, shape_files=shapefile.items(), city_boundaries=city_rows
        ),
    )
    assert {row["nome"]: row["geometry"] for row in collect_rows(updated_df)} == {
        "A": [polygons[1]],
        "B": None,
    }
