"""Point-in-polygon tests by ray casting. A point is inside if a ray from it crosses an odd number of segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.operators.measures import with_bounding_box
from scoreatlas.operators.vertices import explode_segments

_CROSSING_X = "x1 + (x2 - x1) * least(greatest((y - y1) / (y2 - y1), 0), 1)"


def locate_points(
    points: DataFrame,
    features: DataFrame,
    key: str = "fid",
    cell_height: float = 0.125,
    cell_width: float = 8.0,
) -> DataFrame:
    """Return the lowest ``key`` of the features containing each distinct (``x``, ``y``), dropping unmatched points.

    Points and segments are equi-joined on wide, short grid cells. Each segment is replicated to the cells from
    which an eastward ray within its feature's bounding box can reach it, so a point is only tested against the
    few segments at its own latitude, and neither side of the join has to be small.
    """

    def explode_cells(low: str, high: str, cell_size: float) -> str:
        return f"explode(sequence(floor({low} / {cell_size}D), floor({high} / {cell_size}D)))"

    segments = (
        explode_segments(with_bounding_box(features).select(key, "x_min", "geometry"))
        .filter("y1 < y2")
        .withColumn("cell_y", F.expr(explode_cells("y1", "y2", cell_height)))
        .withColumn(
            "cell_x", F.expr(explode_cells("x_min", "greatest(x1, x2)", cell_width))
        )
    )
    query_points = points.select("x", "y").distinct()
    query_points = query_points.selectExpr(
        "x",
        "y",
        f"floor(x / {cell_width}D) AS cell_x",
        f"floor(y / {cell_height}D) AS cell_y",
    )
    crossings = query_points.join(segments, ["cell_x", "cell_y"]).filter(
        f"x_min <= x AND IF(y1 <= y AND y < y2, x < {_CROSSING_X}, false)"
    )
    matches = crossings.groupBy("x", "y", key).count().filter("count % 2 = 1")
    return matches.groupBy("x", "y").agg(F.min(key).alias(key))


def rasterize(
    features: DataFrame, cells_per_degree: int = 40, key: str = "fid"
) -> DataFrame:
    """Return each grid cell (``cell_x``, ``cell_y``) whose centre is inside a feature, with the lowest matching ``key``.

    Uses a scanline fill: segments are intersected with each row of cell centres, and the cells between alternate
    crossings are filled. Cost scales with the cells covered, not with bounding box area or cells times segments.
    """

    def next_centre_index(coordinate: str) -> str:
        return f"int(ceil(({coordinate}) * {cells_per_degree} - 0.5D))"

    crossings = (
        explode_segments(features.select(key, "geometry"))
        .filter(f"{next_centre_index('y1')} < {next_centre_index('y2')}")
        .withColumn(
            "cell_y",
            F.expr(
                f"explode(sequence({next_centre_index('y1')}, {next_centre_index('y2')} - 1))"
            ),
        )
        .withColumn("y", F.expr(f"(cell_y + 0.5D) / {cells_per_degree}"))
    )
    edges = F.expr(
        f"sort_array(collect_list({next_centre_index(_CROSSING_X)})) AS edges"
    )
    scanlines = crossings.groupBy(key, "cell_y").agg(edges)
    spans = scanlines.withColumn(
        "i", F.expr("explode(sequence(1, size(edges) - 1, 2))")
    ).filter("edges[i - 1] < edges[i]")
    covered_cells = spans.select(
        F.expr("explode(sequence(edges[i - 1], edges[i] - 1)) AS cell_x"), "cell_y", key
    )
    return covered_cells.groupBy("cell_x", "cell_y").agg(F.min(key).alias(key))
