"""Deterministic k-means clustering.

Clusters are initialised as equal-sized groups along a sort order instead of from random points, so the
result is reproducible and never worse than that baseline. Each Lloyd iteration is a single aggregation
that returns one row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scoreatlas.operators.ranking import with_running_totals
from scoreatlas.storage.scratch import stage

# Convergence threshold: stop when at most this fraction of points is closer to another cluster's centroid.
MAX_MISPLACED = 0.005

Centres = list[list[float]]


def _squared_distances(centroids: Centres) -> str:
    distance_exprs = [
        " + ".join(
            f"pow(point[{i}] - {value!r}D, 2)" for i, value in enumerate(centroid)
        )
        for centroid in centroids
    ]
    return f"CAST(array({', '.join(distance_exprs)}) AS array<double>)"


def _nearest_centre(centroids: Centres) -> Column:
    distances = _squared_distances(centroids)
    return F.expr(f"int(array_position({distances}, array_min({distances})))")


def _compute_cluster_stats(
    assigned: DataFrame, n_features: int, is_reassigned: Column
) -> list[Row]:
    """Collect each cluster's ``type``, ``centre``, ``size`` and ``moved`` count, sorted by centroid coordinate sum."""
    centroid = F.expr(
        f"array({', '.join(f'avg(point[{i}])' for i in range(n_features))}) AS centre"
    )
    stats = (
        assigned.groupBy("type")
        .agg(
            centroid,
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("moved"),
        )
        .collect()
    )
    return sorted(stats, key=lambda cluster: (sum(cluster.centre), cluster.centre))


def _reseed_empty_clusters(points: DataFrame, centroids: Centres, k: int) -> Centres:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while len(centroids) < k:
        farthest_point = F.expr(
            f"max((array_min({_squared_distances(centroids)}), point)).point"
        )
        centroids = [*centroids, points.select(farthest_point).first()[0]]
    return centroids


def _run_lloyd_iterations(
    points: DataFrame, n_features: int, k: int
) -> tuple[Column, list[Row]]:
    """Iterate to convergence and return the final cluster assignment expression and per-cluster statistics."""
    k = points.select("point").distinct().limit(k).count()
    assignment = F.col("type")
    stats = _compute_cluster_stats(points, n_features, F.lit(True))
    seen_centroids = []
    # Guard against cycles, which can only come from rounding among points that differ in their last bits.
    while (centroids := [cluster.centre for cluster in stats]) not in seen_centroids:
        seen_centroids.append(centroids)
        next_assignment = _nearest_centre(_reseed_empty_clusters(points, centroids, k))
        reassigned = points.select(
            "point", assignment.alias("earlier"), next_assignment.alias("type")
        )
        next_stats = _compute_cluster_stats(
            reassigned, n_features, F.expr("type <> earlier")
        )
        converged = sum(cluster.moved for cluster in next_stats) <= MAX_MISPLACED * sum(
            cluster.size for cluster in next_stats
        )
        if converged and len(stats) == k:
            break
        assignment, stats = next_assignment, next_stats
    return assignment, stats


def fit_k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int = 5,
) -> DataFrame:
    """Add each row's cluster number (``type_no``) and distance to its centroid (``centre_distance``).

    Clusters are numbered by ascending centroid coordinate sum. There are ``k`` clusters, capped at the number
    of distinct points. ``order`` determines the initial clusters and should have no ties.
    """
    ranked = with_running_totals(df.dropna(subset=list(feature_cols)), [], order)
    base_size = f"(rows_total DIV {k})"
    remainder = f"(rows_total % {k})"
    initial_cluster = f"""IF(rows_before < {remainder} * ({base_size} + 1),
        rows_before DIV ({base_size} + 1),
        (rows_before - {remainder}) DIV {base_size})"""
    points = stage(
        ranked.select(
            *df.columns,
            F.array(*feature_cols).alias("point"),
            F.expr(f"int({initial_cluster}) AS type"),
        )
    )
    cached_points = points.select("point", "type").persist()
    try:
        assignment, stats = _run_lloyd_iterations(cached_points, len(feature_cols), k)
    finally:
        cached_points.unpersist()

    centroids = [cluster.centre for cluster in stats]
    type_no = F.array_position(
        F.lit([cluster.type for cluster in stats]).cast("array<int>"), assignment
    ).cast("int")
    distance = F.expr(
        f"sqrt({_squared_distances(centroids)}[type_no - 1]) AS centre_distance"
    )
    return points.withColumn("type_no", type_no).select(
        *df.columns, "type_no", distance
    )
