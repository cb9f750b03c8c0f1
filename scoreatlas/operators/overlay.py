"""Compute intersection areas between the features of two layers.

Bounding boxes are equi-joined on a hierarchical grid with power-of-two cell sizes. Each pair is matched at the level
of the larger box, where each box spans at most four cells, so the cost is independent of feature size.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import iter_bounded_slices
from scoreatlas.kernels.rings import Rings
from scoreatlas.kernels.slabs import intersection_areas
from scoreatlas.operators.measures import BBOX_COLUMNS, with_bounding_box
from scoreatlas.operators.vertices import attribute_columns
from scoreatlas.storage.scratch import stage_with_metric
from scoreatlas.tasks import batch_udf

# Overlaps below this area, in square degrees, are treated as noise.
MIN_OVERLAP_AREA = 1e-8
_POINTS_PER_SLICE = 1 << 17


def _intersection_area(*geometries: pa.Array) -> pa.Array:
    offsets = sum(Rings.from_arrow(geometry).point_offsets for geometry in geometries)
    chunks = [
        [Rings.from_arrow(geometry[rows]) for geometry in geometries]
        for rows in iter_bounded_slices(offsets, _POINTS_PER_SLICE)
    ]
    return pa.concat_arrays([pa.array(intersection_areas(layers)) for layers in chunks])


def _index_features(
    features: DataFrame, min_area: float
) -> tuple[DataFrame, list[int]]:
    """Return features larger than ``min_area`` with an ID, bounding box and grid level, plus the levels in use."""
    area = batch_udf(_intersection_area, "double")("geometry").alias("area")
    with_area = features.select(
        F.struct(*attribute_columns(features)).alias("about"), "geometry", area
    )
    level = F.expr("int(ceil(log2(greatest(x_max - x_min, y_max - y_min))))")
    indexed = with_bounding_box(with_area.filter(F.col("area") > min_area)).withColumn(
        "level", level
    )
    return stage_with_metric(
        indexed.withColumn("id", F.monotonically_increasing_id()),
        F.collect_set("level"),
    )


def _cell_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} / pow(2, level))"


def _assign_to_cells(
    boxes: DataFrame, alias: str, other_levels: list[int]
) -> DataFrame:
    """Explode each box, as struct ``alias``, to its cells at its own level and the other layer's coarser levels."""
    coarser_levels = F.filter(
        F.lit(other_levels).cast("array<int>"), lambda level: level > F.col("level")
    )
    box = F.struct("id", "level", *BBOX_COLUMNS).alias(alias)
    exploded = boxes.select(
        box, F.explode(F.array_append(coarser_levels, boxes.level)).alias("level")
    )
    for axis in "xy":
        first, last = (
            _cell_index_sql(f"{alias}.{axis}_{bound}") for bound in ("min", "max")
        )
        exploded = exploded.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({first}, {last}))")
        )
    return exploded


def overlay(
    sources: DataFrame, targets: DataFrame, min_area: float = MIN_OVERLAP_AREA
) -> DataFrame:
    """Return one row per source-target pair that overlaps by more than ``min_area`` square degrees.

    Rows have both features' attributes, ``overlap_deg2``, and the overlap's ``source_share`` and ``target_share``.
    Areas use the even-odd rule, so invalid geometries do not need to be repaired first.
    """
    (sources, source_levels), (targets, target_levels) = _index_features(
        sources, min_area
    ), _index_features(targets, min_area)
    join_keys = ["level", "cell_x", "cell_y"]
    pairs = _assign_to_cells(sources, "a", target_levels).join(
        _assign_to_cells(targets, "b", source_levels), join_keys
    )
    pairs = pairs.filter("level = greatest(a.level, b.level)")
    for axis in "xy":
        # Deduplicate pairs by keeping only the cell that contains the lower-left corner of the boxes' overlap.
        corner = f"greatest(a.{axis}_min, b.{axis}_min)"
        pairs = pairs.filter(
            f"{corner} < least(a.{axis}_max, b.{axis}_max) AND cell_{axis} = {_cell_index_sql(corner)}"
        )

    pairs = pairs.selectExpr("a.id AS source_id", "b.id AS target_id")
    for name, features in (("source", sources), ("target", targets)):
        pairs = pairs.join(
            features.selectExpr(
                f"id AS {name}_id", f"(about, area, geometry) AS {name}"
            ),
            f"{name}_id",
        )
    overlaps = pairs.withColumn(
        "overlap_deg2",
        batch_udf(_intersection_area, "double")("source.geometry", "target.geometry"),
    )
    return overlaps.filter(F.col("overlap_deg2") > min_area).selectExpr(
        "source.about.*",
        "target.about.*",
        "overlap_deg2",
        "overlap_deg2 / source.area AS source_share",
        "overlap_deg2 / target.area AS target_share",
    )
