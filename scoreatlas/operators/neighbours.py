"""Statistics over adjacent regions. ``scores`` has one row per region, with its code and a ``score``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.operators.borders import get_segments_by_city, group_cities_by_borders
from scoreatlas.operators.graph import connected_components
from scoreatlas.operators.vertices import SEGMENT_COLUMNS


def find_local_outliers(
    scores: DataFrame, borders: DataFrame, code: str = "geocodigo"
) -> DataFrame:
    """Classify each region as ``peak``, ``pit``, ``between`` or ``alone`` relative to its scored neighbours."""
    plots, edges = group_cities_by_borders(borders)
    scored = scores.join(plots.select(F.col("city").alias(code), "plot"), code, "left")
    plot_stats = (
        scored.dropna(subset="plot")
        .groupBy("plot")
        .agg(
            F.count("*").alias("n"),
            F.sum("score").alias("total"),
            F.min("score").alias("low"),
            F.max("score").alias("high"),
            F.expr(
                f"min((score, `{code}`)).`{code}` = max((-score, `{code}`)).`{code}` AS lone_low"
            ),
            F.expr(
                f"max((score, `{code}`)).`{code}` = min((-score, `{code}`)).`{code}` AS lone_high"
            ),
        )
    )
    neighbours_by_plot = edges.join(
        plot_stats.withColumnRenamed("plot", "neighbour"), "neighbour"
    ).groupBy("plot")
    neighbour_stats = neighbours_by_plot.agg(
        F.expr(
            "(sum(n) AS n, sum(total) AS total, min(low) AS low, max(high) AS high) AS around"
        )
    )
    # A region's neighbours are the regions in adjacent plots plus the other regions in its own plot.
    return (
        scored.join(plot_stats.join(neighbour_stats, "plot", "left"), "plot", "left")
        .withColumn(
            "n_neighbours", F.expr("coalesce(around.n, 0) + coalesce(n - 1, 0)")
        )
        .selectExpr(
            code,
            "score",
            "n_neighbours",
            "try_divide(coalesce(around.total, 0) + (total - score), n_neighbours) AS neighbour_mean",
            """CASE
                WHEN n_neighbours = 0 THEN 'alone'
                WHEN lone_high AND score = high AND coalesce(score > around.high, true) THEN 'peak'
                WHEN lone_low AND score = low AND coalesce(score < around.low, true) THEN 'pit'
                ELSE 'between'
            END AS kind""",
        )
    )


def find_contiguous_clusters(
    regions: DataFrame, features: DataFrame, code: str = "geocodigo"
) -> DataFrame:
    """Cluster ``regions`` into connected components using the borders they share with each other.

    Adds ``cluster_id`` (the smallest code), ``cluster_cities`` and the summed ``cluster_head_count``.
    """
    # Linking each city on a segment to the segment's first city gives the same components as linking all pairs.
    segments = get_segments_by_city(features.join(regions, code, "left_semi"), code)
    shared_segments = (
        segments.groupBy(*SEGMENT_COLUMNS)
        .agg(F.min("city").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    edges = (
        segments.join(shared_segments.hint("merge"), list(SEGMENT_COLUMNS))
        .select("city", "first")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", code)
    members = regions.join(components, code, "left").withColumn(
        "component", F.coalesce("component", code)
    )
    clusters = members.groupBy("component").agg(
        F.min(code).alias("cluster_id"),
        F.count("*").alias("cluster_cities"),
        F.sum("head_count").alias("cluster_head_count"),
    )
    return members.join(clusters, "component").drop("component")
