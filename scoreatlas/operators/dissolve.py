"""Dissolve each group's features into one polygon per connected area.

The algorithm operates on an edge table, so no task has to hold all of a group's features:

1. Convert each feature to edges on an integer grid, with a ``weight`` of 1 if the interior is on the right and -1
   if it is on the left. Weights of duplicate edges are summed, so shared borders cancel out immediately.
2. Split the remaining edges wherever they cross or touch, one grid cell at a time.
3. Sort the edges around each vertex to link their sides (half-edges) into *cycles*, each bordering one face.
4. Compute running totals of the weights along horizontal scan lines to count the features covering each face.
5. Merge covered faces that share an edge into a *piece*. Pieces are numbered first, and only then is each
   outline collected into a single row.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.functions.geometry import GEOMETRY_TYPE, signed_area_sql
from scoreatlas.kernels.outlines import (
    Edges,
    chain_rings,
    find_split_points,
    build_outline_edges,
)
from scoreatlas.kernels.rings import Rings, slice_by_point_count, twice_signed_area
from scoreatlas.operators.graph import connected_components
from scoreatlas.operators.ranking import with_running_totals
from scoreatlas.operators.vertices import IS_NORTHWARD, SEGMENT_COLUMNS, orient_segments
from scoreatlas.storage.scratch import stage, stage_with_metric

# Cells start 2^26 grid steps wide (about 7 degrees). Cells with too many segments are split into 8 x 8 subcells.
MAX_SEGMENTS_PER_CELL = 100_000
_FIRST_CELL_BITS, _SPLIT_BITS = 26, 3

# Half-edge links are ordered by position, so even a small batch contains nearly all of its cycles in full.
_CYCLE_LINKS = 1 << 17

_SEGMENT_KEYS = ["group", *SEGMENT_COLUMNS]
_CELL_KEYS = ["group", "bits", "cell_x", "cell_y"]


def _merge_duplicate_segments(segments: DataFrame) -> DataFrame:
    signed = segments.withColumn(
        "weight", F.expr(f"IF({IS_NORTHWARD}, weight, -weight)")
    )
    return (
        orient_segments(signed)
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight <> 0")
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows] for batch in batches for rows in slice_by_point_count(batch[column])
    )


def _extract_member_edges(features: DataFrame) -> DataFrame:
    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "geometry"):
            feature_idx, *endpoints = build_outline_edges(
                Rings.from_arrow(batch["geometry"])
            )
            a, b = (
                pa.StructArray.from_arrays(
                    [np.int64(end.real), np.int64(end.imag)], ["x", "y"]
                )
                for end in endpoints
            )
            yield pa.record_batch(
                {"group": batch["group"].take(feature_idx), "a": a, "b": b}
            )

    point = F.lit(None).cast("struct<x:bigint,y:bigint>")
    schema = features.select("group", point.alias("a"), point.alias("b")).schema
    return features.mapInArrow(extract_edges, schema).withColumn("weight", F.lit(1))


def _assign_to_cells(segments: DataFrame, bits: int) -> DataFrame:
    """Explode each segment to one row per nearby grid cell, limited to its parent cell if it has one."""
    for axis in "xy":
        first, last = (
            f"shiftright({func}({axis}1, {axis}2), {bits})"
            for func in ("least", "greatest")
        )
        if "bits" in segments.columns:
            first = f"greatest({first}, shiftleft(cell_{axis}, {_SPLIT_BITS}))"
            last = f"least({last}, shiftleft(cell_{axis} + 1, {_SPLIT_BITS}) - 1)"
        segments = segments.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({first}, {last}))")
        )
    cell_size = f"{1 << bits}D"
    cross_product = f"(x2 - x1) * ((cell_y + 0.5D) * {cell_size} - y1) - (y2 - y1) * ((cell_x + 0.5D) * {cell_size} - x1)"
    return segments.filter(
        f"abs({cross_product}) <= (abs(x2 - x1) + y2 - y1) * ({cell_size} / 2 + 1)"
    ).withColumn("bits", F.lit(bits))


def _partition_into_balanced_cells(
    segments: DataFrame, cell_segments: int
) -> DataFrame:
    balanced_dfs = []
    assigned = _assign_to_cells(segments, _FIRST_CELL_BITS)
    for bits in range(_FIRST_CELL_BITS - _SPLIT_BITS, 0, -_SPLIT_BITS):
        oversized, n_oversized = stage_with_metric(
            assigned.groupBy(*_CELL_KEYS).count().filter(F.col("count") > cell_segments)
        )
        if not n_oversized:
            break
        balanced_dfs.append(assigned.join(oversized, _CELL_KEYS, "left_anti"))
        assigned = stage(
            _assign_to_cells(assigned.join(oversized, _CELL_KEYS, "left_semi"), bits)
        )
    return reduce(DataFrame.unionByName, balanced_dfs, assigned)


def _get_endpoints(segments: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        segments[f"x{end}"].to_numpy() + 1j * segments[f"y{end}"].to_numpy()
        for end in "12"
    ]


def _find_split_points(cell: pa.Table) -> pa.Table:
    segment_idx, points = find_split_points(
        Edges(np.zeros(len(cell)), *_get_endpoints(cell))
    )
    x, y = (pa.array(coords.astype(np.int64)) for coords in (points.real, points.imag))
    return (
        cell.select(_SEGMENT_KEYS)
        .take(segment_idx)
        .append_column("x", x)
        .append_column("y", y)
    )


def _split_into_planar_edges(segments: DataFrame, cell_segments: int) -> DataFrame:
    """Split segments into edges that intersect only at their endpoints."""
    schema = segments.selectExpr(*_SEGMENT_KEYS, "x1 AS x", "y1 AS y").schema
    cells = _partition_into_balanced_cells(
        segments.select(*_SEGMENT_KEYS), cell_segments
    )
    split_points = cells.groupBy(*_CELL_KEYS).applyInArrow(_find_split_points, schema)
    sorted_points_sql = "sort_array(collect_set(struct(abs(x - x1) + y - y1 AS along, struct(x, y) AS point))).point AS cuts"
    paths = segments.join(
        split_points.groupBy(*_SEGMENT_KEYS).agg(F.expr(sorted_points_sql)),
        _SEGMENT_KEYS,
        "left",
    ).selectExpr(
        "group",
        "weight",
        "concat(array((x1 AS x, y1 AS y)), coalesce(cuts, array())) AS a",
        "concat(coalesce(cuts, array()), array((x2 AS x, y2 AS y))) AS b",
    )
    return _merge_duplicate_segments(
        paths.selectExpr("group", "weight", "inline(arrays_zip(a, b))")
    )


def _with_cycles(edges: DataFrame) -> DataFrame:
    """Add each edge's ``left`` and ``right`` cycle IDs. Its half-edges are numbered 2 * id and 2 * id + 1."""
    half_edges = edges.selectExpr(
        "group",
        """stack(2,
            x1, y1, atan2(y2 - y1, x2 - x1), 2 * id,
            x2, y2, atan2(y1 - y2, x1 - x2), 2 * id + 1) AS (x, y, angle, left_side)""",
    )
    # Unlike hash partitioning, range partitioning co-locates nearby vertices, so most cycles resolve within a task.
    half_edges = half_edges.repartitionByRange("group", "x", "y")
    vertex_window = Window.partitionBy("group", "x", "y").orderBy("angle")
    next_side = F.coalesce(
        F.lead("left_side").over(vertex_window),
        F.first("left_side").over(vertex_window),
    )
    cycles = connected_components(
        half_edges.select("left_side", next_side.bitwiseXOR(1)), _CYCLE_LINKS
    )
    for side, node_sql in (("left", "2 * id"), ("right", "2 * id + 1")):
        edges = edges.withColumn("node", F.expr(node_sql)).join(
            cycles.toDF("node", side), "node"
        )
    return edges.drop("node", "id")


def _find_covered_spans(edges: DataFrame, strip: int) -> DataFrame:
    """Return the cycle pairs that bound a covered scan line span. Every covered cycle appears in a pair."""
    by_cycle = edges.selectExpr(
        "group", "explode(array(left, right)) AS cycle", "y1", "y2"
    ).groupBy("group", "cycle")
    # Scan each cycle at the y in its range with the most trailing zero bits, so most cycles share a scan line.
    trailing_zeros = "IF(min(y1) <= 0 AND max(y2) > 0, 63, length(bin((min(y1) - 1) ^ (max(y2) - 1))) - 1)"
    scan_lines = by_cycle.agg(
        F.expr(
            f"shiftleft(shiftright(max(y2) - 1, {trailing_zeros}), {trailing_zeros}) AS y"
        )
    )
    scan_lines = scan_lines.selectExpr(
        "group", "y", f"floor(y / {strip}) AS strip"
    ).distinct()

    strips = F.expr(f"explode(sequence(floor(y1 / {strip}), floor(y2 / {strip})))")
    crossings = (
        edges.withColumn("strip", strips)
        .join(scan_lines, ["group", "strip"])
        .filter("y1 <= y AND y < y2")
    )
    numerator = "(x2 - x1) * (y - y1)"
    remainder = "pmod((x2 - x1) * (y - y1), y2 - y1)"
    position = f"(x1 + ({numerator} - {remainder}) DIV (y2 - y1), {remainder} / (y2 - y1), (x2 - x1) / (y2 - y1)) AS position"
    # A single scan line may cross a large share of the edges, so distribute its running totals across tasks.
    positioned = crossings.selectExpr("group", "y", "left", "right", "weight", position)
    cumulative = with_running_totals(
        positioned,
        ["group", "y"],
        ["position"],
        {"rows": F.lit(1), "cover": F.col("weight")},
    )
    span_ends = cumulative.selectExpr(
        "group",
        "y",
        """stack(2,
            rows_before, cover_before, left,
            rows_before + 1, cover_before + weight, right) AS (span, cover, cycle)""",
    )
    spans = span_ends.filter("cover <> 0").groupBy("group", "y", "span")
    return (
        spans.agg(F.min("cycle").alias("left"), F.max("cycle").alias("right"))
        .select("left", "right")
        .distinct()
    )


def _find_outline_edges(edges: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each boundary ``edge`` of a ``group``, with its ``piece`` on the right and the exterior on the left."""
    covered_cycles = spans.selectExpr("explode(array(left, right)) AS cycle").distinct()
    interior_edges = edges.select("left", "right").distinct()
    for side in ("left", "right"):
        interior_edges = interior_edges.join(
            covered_cycles.toDF(side), side, "left_semi"
        )
    pieces = connected_components(spans.unionByName(interior_edges))
    for side in ("left", "right"):
        edges = edges.join(pieces.toDF(side, f"{side}_piece"), side, "left")
    return edges.filter("isnull(left_piece) <> isnull(right_piece)").selectExpr(
        "group",
        "coalesce(left_piece, right_piece) AS piece",
        "IF(left_piece IS NULL, (x1, y1, x2, y2), (x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2)) AS edge",
    )


def _build_polygons(outlines: pa.Array) -> pa.Array:
    endpoints = _get_endpoints(pa.RecordBatch.from_struct_array(outlines.flatten()))
    edges = Edges(outlines.value_parent_indices().to_numpy(), *endpoints)
    polygons = [[] for _ in range(len(outlines))]
    for polygon_idx, ring in chain_rings(edges):
        polygons[polygon_idx].append(ring)
    return Rings.from_lists(
        [[sorted(rings, key=twice_signed_area)] for rings in polygons]
    ).to_arrow()


def _with_geometry(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ``outline`` with its polygon ``geometry``."""

    def polygonise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "outline"):
            yield batch.drop_columns("outline").append_column(
                "geometry", _build_polygons(batch["outline"])
            )

    schema = (
        pieces.drop("outline")
        .withColumn("geometry", F.lit(None).cast(GEOMETRY_TYPE))
        .schema
    )
    return pieces.mapInArrow(polygonise, schema)


def dissolve(
    features: DataFrame, by: str, cell_segments: int = MAX_SEGMENTS_PER_CELL
) -> DataFrame:
    """Return each group's geometric union as rows of ``piece_no``, ``area_deg2`` and a single-polygon ``geometry``.

    Features merge if they overlap or share a border, but not if they only touch at a point. Features with a null
    group are dropped. Borders shift by less than 3e-7 degrees.
    """
    segments = stage(
        _merge_duplicate_segments(
            _extract_member_edges(
                features.select(F.col(by).alias("group"), "geometry").dropna()
            )
        )
    )
    planar_edges = _split_into_planar_edges(segments, cell_segments).withColumn(
        "id", F.monotonically_increasing_id()
    )
    edges, mean_height = stage_with_metric(planar_edges, F.expr("avg(y2 - y1)"))
    edges = stage(_with_cycles(edges))
    outlines = stage(
        _find_outline_edges(
            edges,
            stage(_find_covered_spans(edges, strip=int(4 * (mean_height or 0)) + 1)),
        )
    )

    first_edges = outlines.groupBy("group", "piece").agg(
        F.min("edge").alias("first_edge")
    )
    piece_numbers = with_running_totals(
        first_edges, ["group"], ["first_edge"]
    ).selectExpr("piece", "rows_before + 1 AS piece_no")
    by_piece = outlines.join(piece_numbers, "piece").groupBy(
        "group", "piece", "piece_no"
    )
    pieces = by_piece.agg(F.sort_array(F.collect_list("edge")).alias("outline"))
    return _with_geometry(pieces).selectExpr(
        f"group AS `{by}`",
        "piece_no",
        f"aggregate(geometry[0], 0D, (area, ring) -> area - {signed_area_sql('ring')}) AS area_deg2",
        "geometry",
    )
