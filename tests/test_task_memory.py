"""Tests that a task's peak memory does not scale with the number of points in its batch."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scoreatlas.operators.dissolve import dissolve
from scoreatlas.operators.validation import repair_boundaries
from tests.support.builders import features, ring
from tests.support.compare import collect_rows
from tests.support.plain_geometry import get_rings

MAX_BYTES = 32_000_000


@pytest.fixture(autouse=True)
def limit_task_memory(spark, monkeypatch):
    """Fail any Arrow function whose peak memory in Python objects and NumPy arrays exceeds MAX_BYTES."""
    dataframe_cls = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = dataframe_cls.mapInArrow

    @contextmanager
    def enforce_memory_limit():
        # Arrow lazily imports pandas and its own kernels. Warm it up so that this memory is not counted.
        pa.array([0]).is_null()
        tracemalloc.start()
        try:
            yield
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        if peak > MAX_BYTES:
            raise MemoryError(f"A task held {peak} bytes")

    def limited_udf(function, return_type):
        def run(*columns):
            with enforce_memory_limit():
                return function(*columns)

        return arrow_udf(run, return_type)

    def limited_map(df, function, schema):
        def run(batches):
            with enforce_memory_limit():
                yield from function(batches)

        return map_in_arrow(df, run, schema)

    monkeypatch.setattr(F, "arrow_udf", limited_udf)
    monkeypatch.setattr(dataframe_cls, "mapInArrow", limited_map)


def circle(x, y, n_points):
    """Return a closed clockwise ring approximating a circle centred on (x, y)."""
    points = np.round(
        complex(x, y) + 0.4 * np.exp(-2j * np.pi * np.arange(n_points) / n_points), 6
    )
    return ring(*[(point.real, point.imag) for point in (*points, points[0])])


def sorted_vertices(geometry):
    return sorted(sorted(points[1:]) for points in get_rings(geometry).values())


def test_dissolve_of_large_geometries_stays_within_memory_limit(spark):
    geometries = [[[circle(x, 0, 40_000 if x == 50 else 1000)]] for x in range(100)]
    df = features(spark, geometries).coalesce(1).withColumn("name", F.lit("discs"))
    pieces = sorted(
        collect_rows(dissolve(df, "name")), key=lambda piece: piece["piece_no"]
    )
    assert [piece["piece_no"] for piece in pieces] == list(range(1, 101))
    for piece, geometry in zip(pieces, geometries):
        assert sorted_vertices(piece["geometry"]) == sorted_vertices(geometry)
        assert piece["area_deg2"] == pytest.approx(np.pi * 0.4**2, rel=1e-4)


def test_validation_and_repair_of_large_geometries_stay_within_memory_limit(spark):
    invalid_geometries = [
        [[circle(x, 0, 1000), circle(x, 2, 1000)[::-1]]] for x in range(100)
    ]
    geometries = [
        None,
        *invalid_geometries[:50],
        [],
        [[circle(0, 0, 1000)]],
        *invalid_geometries[50:],
        None,
    ]
    rows = sorted(
        collect_rows(repair_boundaries(features(spark, geometries).coalesce(1))),
        key=lambda row: row["fid"],
    )
    for row, geometry in zip(rows, geometries, strict=True):
        assert row["repaired"] == (geometry in invalid_geometries)
        if row["repaired"]:
            assert [len(polygon) for polygon in row["geometry"]] == [1, 1]
            assert sorted_vertices(row["geometry"]) == sorted_vertices(geometry)
        else:
            assert row["geometry"] == geometry
