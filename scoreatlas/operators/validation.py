"""Validate and repair feature geometry."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.functions.geometry import (
    GEOMETRY_TYPE,
    NEGLIGIBLE_AREA,
    closed_sql,
    is_open_sql,
    count_points,
    signed_area_sql,
)
from scoreatlas.kernels.arrays import parent_indices
from scoreatlas.kernels.nesting import nest_rings
from scoreatlas.kernels.outlines import chain_rings, build_outline_edges, separate_faces
from scoreatlas.kernels.predicates import locate_points_in_rings, has_self_crossing
from scoreatlas.kernels.rings import Rings, apply_in_slices
from scoreatlas.operators.vertices import attribute_columns
from scoreatlas.tasks import batch_udf

# SQL predicates that detect errors in a single ring. `place` is the ring's index in its polygon.
_RING_CHECKS = {
    "short_ring": "size(ring) < 4",
    "open_ring": is_open_sql("ring"),
    "repeated_point": "size(filter(ring, (point, i) -> point = get(ring, i + 1))) > 0",
    "wrong_winding": f"{signed_area_sql('ring')} * IF(place = 0, 1, -1) >= {NEGLIGIBLE_AREA}",
}


def _has_hole_outside_shell(rings: Rings) -> np.ndarray:
    polygon_indices = parent_indices(rings.polygon_offsets)
    shells = rings.polygon_offsets[polygon_indices]
    holes = np.flatnonzero(
        (np.arange(len(polygon_indices)) > shells) & (np.diff(rings.ring_offsets) > 0)
    )
    first_points = rings.points[rings.ring_offsets[holes]]
    containment = locate_points_in_rings(
        first_points,
        rings.points,
        rings.ring_offsets[shells[holes]],
        rings.ring_offsets[shells[holes] + 1],
    )
    invalid_features = parent_indices(rings.feature_offsets)[
        polygon_indices[holes[containment < 0]]
    ]
    return np.bincount(invalid_features, minlength=rings.n_features) > 0


def _check_topology(geometry: pa.Array) -> pa.Array:
    rings = Rings.from_arrow(geometry)
    has_crossing = has_self_crossing(rings, np.ones(rings.n_features, dtype=bool))
    return pa.StructArray.from_arrays(
        [has_crossing, _has_hole_outside_shell(rings)], ["crossing", "stray_hole"]
    )


def validate_boundaries(features: DataFrame) -> DataFrame:
    """Add a non-null boolean column for each type of geometry error.

    ``no_points``: null or empty geometry, in which case the other flags are false. ``short_ring``:
    fewer than four points. ``open_ring``: the first and last points differ. ``repeated_point``: consecutive
    duplicate points. ``wrong_winding``: a counter-clockwise exterior ring or a clockwise hole. ``crossing``:
    two segments cross (touching is allowed). ``stray_hole``: a hole starts outside its exterior ring.
    """

    def any_ring_sql(predicate: str) -> str:
        return f"exists(geometry, polygon -> size(filter(polygon, (ring, place) -> {predicate})) > 0)"

    topology_udf = batch_udf(
        apply_in_slices(_check_topology), "crossing boolean, stray_hole boolean"
    )
    checked = features.withColumns(
        {"no_points": count_points() == 0, "faults": topology_udf("geometry")}
    )
    ring_flags = [
        F.expr(f"NOT no_points AND {any_ring_sql(predicate)} AS {name}")
        for name, predicate in _RING_CHECKS.items()
    ]
    return checked.select(
        *attribute_columns(features), "geometry", "no_points", *ring_flags, "faults.*"
    )


def _normalise_rings_sql() -> str:
    """Return SQL that removes consecutive duplicate points, closes rings and corrects their winding order."""
    steps = (
        "filter(ring, (point, i) -> NOT point <=> get(ring, i + 1))",
        closed_sql("ring"),
        f"IF({_RING_CHECKS['wrong_winding']}, reverse(ring), ring)",
    )
    polygon_sql = reduce(
        lambda acc, step: f"transform({acc}, (ring, place) -> {step})", steps, "polygon"
    )
    return f"transform(geometry, polygon -> {polygon_sql})"


def _rebuild_geometry(geometry: pa.Array) -> pa.Array:
    edges = build_outline_edges(Rings.from_arrow(geometry))
    rings_by_feature = [[] for _ in range(len(geometry))]
    for edge, ring in chain_rings(separate_faces(edges)):
        rings_by_feature[edges.group[edge]].append(ring)
    return Rings.from_lists(list(map(nest_rings, rings_by_feature))).to_arrow()


def repair_boundaries(features: DataFrame) -> DataFrame:
    """Repair each invalid feature independently, without a shuffle, and flag it as ``repaired``.

    Rings are closed, consecutive duplicate points are removed and winding order is corrected. A feature with any
    other error is rebuilt from the area it encloses: rings are split at self-crossings, holes outside their shell
    become separate polygons, and zero-area parts are dropped. Valid and empty features are unchanged.
    """
    is_invalid = F.expr(" OR ".join([*_RING_CHECKS, "crossing", "stray_hole"]))
    checked = validate_boundaries(features).withColumn("repaired", is_invalid)
    normalised = checked.withColumn(
        "geometry", F.expr(f"IF(repaired, {_normalise_rings_sql()}, geometry)")
    )
    has_short_ring_sql = (
        f"repaired AND exists(flatten(geometry), ring -> {_RING_CHECKS['short_ring']})"
    )
    needs_rebuild = F.expr(f"crossing OR stray_hole OR {has_short_ring_sql}")
    rebuild_udf = batch_udf(apply_in_slices(_rebuild_geometry), GEOMETRY_TYPE)
    rebuilt = normalised.withColumn(
        "rebuilt", rebuild_udf(F.when(needs_rebuild, F.col("geometry")))
    )
    geometry = F.when(needs_rebuild, F.col("rebuilt")).otherwise(F.col("geometry"))
    return rebuilt.select(
        *attribute_columns(features), "repaired", geometry.alias("geometry")
    )
