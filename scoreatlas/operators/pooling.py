"""Merge regions with low head counts into contiguous areas that are large enough to publish."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.exam import HEAD_COUNT
from scoreatlas.operators.graph import connected_components
from scoreatlas.storage.scratch import stage, stage_with_metric

MIN_HEAD_COUNT = 10


def _select_merge_targets(border_areas: DataFrame, min_head_count: int) -> DataFrame:
    """Pair each undersized area's id with its smallest neighbour's id, given rows of ``border`` and ``area``.

    Each area is compared only with the smallest area on the same border, which avoids an all-pairs self-join.
    """
    smallest = (
        border_areas.groupBy("border")
        .agg(F.min("area").alias("smallest"))
        .filter(F.col("smallest.size") < min_head_count)
    )
    pairs = border_areas.join(smallest, "border").filter("area.id <> smallest.id")
    neighbours = pairs.selectExpr(
        "stack(2, area, smallest, smallest, area) AS (area, other)"
    )
    return (
        neighbours.filter(F.col("area.size") < min_head_count)
        .groupBy("area.id")
        .agg(F.min("other")["id"].alias("picked"))
    )


def _merge_areas(
    members: DataFrame, merge_edges: DataFrame, code_col: str
) -> DataFrame:
    components = connected_components(merge_edges)
    labelled = members.withColumn("node", F.col("area.id")).join(
        components, "node", "left"
    )
    area_agg = F.struct(
        F.sum(HEAD_COUNT).alias("size"), F.min(code_col).alias("id")
    ).alias("area")
    merged = labelled.drop("area").join(
        labelled.groupBy("component").agg(area_agg), "component"
    )
    return merged.unionByName(labelled.filter("component IS NULL")).select(
        members.columns
    )


def pool_regions(
    regions: DataFrame,
    borders: DataFrame,
    min_head_count: int = MIN_HEAD_COUNT,
    code_col: str = "geocodigo",
) -> DataFrame:
    """Assign each region to an area, adding ``area_id`` (the area's smallest code) and ``area_head_count``.

    In each iteration, every area below ``min_head_count`` links to its neighbour with the lowest head count, breaking
    ties by smallest id, and each connected component is merged. This at least halves the number of undersized areas
    that have a neighbour, so few iterations are needed. The loop stops when none remain.
    """
    members = stage(
        regions.withColumn(
            "area",
            F.struct(F.col(HEAD_COUNT).alias("size"), F.col(code_col).alias("id")),
        )
    )
    while True:
        border_areas = (
            borders.select("border", F.col("city").alias(code_col))
            .join(members, code_col)
            .select("border", "area")
        )
        merge_edges, n_edges = stage_with_metric(
            _select_merge_targets(border_areas, min_head_count)
        )
        if not n_edges:
            return members.selectExpr(
                *regions.columns, "area.id AS area_id", "area.size AS area_head_count"
            )
        members = stage(_merge_areas(members, merge_edges, code_col))
