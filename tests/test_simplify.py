"""Thinning boundaries: alone, with shared borders, and per zoom level."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreatlas.kernels import arrays
from scoreatlas.kernels.rings import Rings
from scoreatlas.kernels.thinning import refine, simplify_preserving_topology
from scoreatlas.operators.shared_borders import simplify_shared_borders
from scoreatlas.operators.simplify import simplify_boundaries
from scoreatlas.operators.vertices import explode_points
from scoreatlas.plans import geometry as queries, maps
from scoreatlas.plans.styling_sql import STYLED_FEATURES
from tests.support.builders import GEOMETRY, box, features, random_walks, ring
from tests.support.compare import (
    group_rows,
    collect_rows,
    query_duckdb_rows,
    read_stored_rows,
)
from tests.support.plain_geometry import (
    assert_valid_simplification,
    assert_within_tolerance,
    douglas_peucker,
    has_crossing,
    kept_indices,
    mercator,
    get_rings,
    get_segments,
)

lattice_paths = st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=7)


def read_stored_rings(data_dir):
    return {
        (layer, row["fid"]): get_rings(row["geometry"])
        for layer in ("city", "state")
        for row in read_stored_rows(data_dir, f"{layer}_boundaries")
    }


def max_allowed_vertices(rings, tolerance):
    return 1.25 * sum(
        max(5, len(douglas_peucker(points, tolerance))) for points in rings.values()
    )


def simplify_with_kernel(geometry, tolerance):
    rings = Rings.from_arrow(pa.array([geometry], GEOMETRY))
    (polygons,) = rings.numbered(
        simplify_preserving_topology(rings, tolerance)
    ).to_pylist()
    return {
        (polygon_no, ring_no): [point["point_no"] - 1 for point in points]
        for polygon_no, polygon in enumerate(polygons, start=1)
        for ring_no, points in enumerate(polygon, start=1)
    }


def test_simplified_features_are_valid_and_within_vertex_budget(spark, data_dir):
    vertices = group_rows(
        collect_rows(queries.simplify_boundaries(spark, data_dir)),
        "layer",
        "fid",
        "tolerance_deg",
    )
    remaining_budget = Counter()
    for (layer, fid), rings in read_stored_rings(data_dir).items():
        for tolerance in (0.025, 0.008):
            rows = vertices.pop((layer, fid, tolerance), [])
            assert all(
                rings[r["polygon_no"], r["ring_no"]][r["point_no"] - 1]
                == (r["x"], r["y"])
                for r in rows
            )
            assert_valid_simplification(rings, kept_indices(rows), tolerance)
            remaining_budget[layer, tolerance] += max_allowed_vertices(
                rings, tolerance
            ) - len(rows)
    assert not vertices
    assert all(n_vertices >= 0 for n_vertices in remaining_budget.values())


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.tuples(lattice_paths, st.booleans()), max_size=3),
    st.sampled_from([0.5, 1.5, 4.0, 20.0]),
)
def test_simplification_is_valid_for_arbitrary_rings(paths, tolerance):
    geometry = [[ring(*path, *path[:closed]) for path, closed in paths]]
    assert_valid_simplification(
        get_rings(geometry), simplify_with_kernel(geometry, tolerance), tolerance
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=20, unique=True)
)
def test_simplification_is_direction_independent(path):
    rings = Rings.from_arrow(pa.array([[[ring(*path), ring(*path[::-1])]]], GEOMETRY))
    keep_mask = refine(rings.points, rings.ends(), 1.0).tolist()
    assert keep_mask == keep_mask[::-1]


def make_simple_ring(path):
    """Reorder the points in place into a ring without self-intersections and return it."""
    while has_crossing([path]):
        for i, j in combinations(range(len(path)), 2):
            if has_crossing([[path[i - 1], path[i]], [path[j - 1], path[j]]]):
                path[i:j] = path[i:j][::-1]
    return path


@pytest.mark.parametrize("seed", range(40))
def test_simplification_is_valid_for_jagged_rings_with_islands(seed):
    rng = random.Random(seed)
    rings = [
        make_simple_ring([(rng.randrange(16), rng.randrange(16)) for _ in range(30)])
    ]
    for x, y in ((rng.randrange(32) / 2, rng.randrange(32) / 2) for _ in range(12)):
        island = [(x, y), (x + 0.5, y), (x + 0.5, y + 0.25), (x, y + 0.5)]
        if not has_crossing([*rings, island]):
            rings.append(island)
    geometry = [[ring(*points, points[0]) for points in rings]]
    for tolerance in (1, 3, 30):
        assert_valid_simplification(
            get_rings(geometry), simplify_with_kernel(geometry, tolerance), tolerance
        )


@pytest.mark.parametrize("chunk", [3, arrays.CHUNK])
def test_simplified_tight_spiral_does_not_self_intersect(monkeypatch, chunk):
    monkeypatch.setattr(arrays, "CHUNK", chunk)
    angles = [i / 10 for i in range(250)]
    outer_edge, inner_edge = (
        [
            ((radius + t / 20) * math.cos(t), (radius + t / 20) * math.sin(t))
            for t in angles
        ]
        for radius in (1.1, 1.0)
    )
    geometry = [[ring(*outer_edge, *inner_edge[::-1], outer_edge[0])]]
    (points,) = get_rings(geometry).values()
    assert not has_crossing([points])
    assert has_crossing([[points[i] for i in sorted(douglas_peucker(points, 0.5))]])
    assert_valid_simplification(
        get_rings(geometry), simplify_with_kernel(geometry, 0.5), 0.5
    )


def test_preserve_topology_keeps_bump_only_if_it_contains_a_hole(spark):
    bump = ring((0, 0), (0, 10), (4, 10), (5, 10.9), (6, 10), (10, 10), (10, 0), (0, 0))
    df = features(spark, [[[bump]], [[bump, box(4.9, 10.1, 5.1, 10.3)[::-1]]]])

    def get_fids_with_bump(**options):
        return sorted(
            row.fid
            for row in explode_points(simplify_boundaries(df, 1.0, **options))
            .filter("y = 10.9")
            .collect()
        )

    assert get_fids_with_bump() == [2]
    assert get_fids_with_bump(preserve_topology=False) == []


def assert_borders_stay_shared(geometries, vertices, tolerance):
    indices_by_fid = {
        fid: kept_indices(rows) for (fid,), rows in group_rows(vertices, "fid").items()
    }
    rings = {
        (fid, ring_key): points
        for fid, shape in geometries.items()
        for ring_key, points in get_rings(shape).items()
        if points
    }
    retained_points = {(row["x"], row["y"]) for row in vertices}
    adjacency = defaultdict(set)
    for a, b in (
        segment for points in rings.values() for segment in get_segments(points)
    ):
        adjacency[a].add(b)
        adjacency[b].add(a)
    anchors = {point for point, neighbours in adjacency.items() if len(neighbours) > 2}
    anchors |= {points[end] for points in rings.values() for end in (0, -1)}
    assert anchors <= retained_points

    reference_points = set(anchors)
    for (fid, ring_key), points in rings.items():
        assert indices_by_fid[fid][ring_key] == [
            i for i, point in enumerate(points) if point in retained_points
        ]
        assert_within_tolerance(points, indices_by_fid[fid][ring_key], tolerance)
        assert len(retained_points.intersection(points)) >= min(3, len(set(points)))
        for first, last in pairwise(
            i for i, point in enumerate(points) if point in anchors
        ):
            reference_points |= {
                points[first + i]
                for i in douglas_peucker(points[first : last + 1], tolerance)
            }
    assert len(retained_points) <= 1.25 * len(reference_points) + 2 * len(rings)


def test_neighbours_keep_identical_borders(spark, data_dir):
    geometries = {
        row["fid"]: row["geometry"]
        for row in read_stored_rows(data_dir, "city_boundaries")
    }
    assert_borders_stay_shared(
        geometries,
        collect_rows(queries.simplify_shared_borders(spark, data_dir)),
        0.008,
    )


def test_seamless_layer_styles_every_city_and_preserves_shared_borders(spark, data_dir):
    vertices = collect_rows(maps.seamless_city_layer(spark, data_dir))
    columns = ("fid", "nome", "sg_uf", "head_count", "nota_med", "fill")
    expected_sql = f"""
        SELECT c.fid, c.nome, sg_uf, head_count, nota_med, coalesce(fill, '#808080') AS fill
        FROM city_boundaries AS c LEFT JOIN {STYLED_FEATURES} AS s ON c.fid = s.fid AND layer = 'city'
        WHERE len(flatten(flatten(geometry))) > 0"""
    vertex_groups = group_rows(vertices, *columns)
    assert (
        vertex_groups.keys()
        == group_rows(query_duckdb_rows(expected_sql, data_dir), *columns).keys()
    )
    deduped_vertices = [
        row
        for rows in {key[0]: rows for key, rows in vertex_groups.items()}.values()
        for row in rows
    ]
    geometries = {
        row["fid"]: row["geometry"]
        for row in read_stored_rows(data_dir, "city_boundaries")
    }
    assert_borders_stay_shared(geometries, deduped_vertices, 0.025)


@pytest.mark.parametrize("tolerance", [0.8, 30.0])
def test_shared_borders_are_preserved_for_merging_repeating_and_backtracking_paths(
    spark, tolerance
):
    geometries = random_walks(count=150, steps=25, spread=120, seed=1)
    geometries += [[[points[5:] + points[:6]]] for ((points,),) in geometries[:20]]
    vertices = collect_rows(
        explode_points(simplify_shared_borders(features(spark, geometries), tolerance))
    )
    assert_borders_stay_shared(
        dict(enumerate(geometries, start=1)), vertices, tolerance
    )


def test_zoom_levels_are_projected_and_simplified(spark, data_dir):
    vertices = group_rows(
        collect_rows(queries.project_zoom_levels(spark, data_dir)),
        "layer",
        "fid",
        "zoom",
    )
    remaining_budget = Counter()
    for (layer, fid), source_rings in read_stored_rings(data_dir).items():
        tolerance_px = {"city": 0.9, "state": 0.5}[layer]
        for zoom in range(4, 9):
            rings = {
                ring_key: [mercator(point, 256 << zoom) for point in points]
                for ring_key, points in source_rings.items()
            }
            rows = vertices.pop((layer, fid, zoom), [])
            indices_by_ring = kept_indices(rows)
            assert all(
                math.dist(
                    rings[r["polygon_no"], r["ring_no"]][r["point_no"] - 1],
                    (r["px"], r["py"]),
                )
                < 1e-7
                for r in rows
            )
            for ring_key, points in rings.items():
                assert_within_tolerance(
                    points, indices_by_ring.get(ring_key, []), tolerance_px
                )
            remaining_budget[layer, zoom] += max_allowed_vertices(
                rings, tolerance_px
            ) - len(rows)
    assert not vertices
    assert all(n_vertices >= 0 for n_vertices in remaining_budget.values())
