"""Impute missing region scores by propagating estimates from scored neighbours.

Graph nodes (``plot``) with missing scores are split into size-bounded spatial partitions (``district``). A task runs
a full breadth-first search of a partition, starting from its incoming messages. Partitions then exchange messages
and repeat until convergence, so the iteration count depends on how many partitions a gap spans, not how many hops.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.kernels.arrays import sizes_to_offsets, concat_ranges
from scoreatlas.operators.borders import group_cities_by_borders
from scoreatlas.operators.graph import EDGES_PER_TASK
from scoreatlas.operators.ranking import with_running_totals
from scoreatlas.storage.scratch import stage


def _sweep(district: pa.Table) -> pa.Table:
    """Propagate estimates through one partition by breadth-first search.

    Each row is either a message (``hops``, ``weight``, ``total``) to a ``plot`` or an edge to it from a ``neighbour``.
    """
    encoded = pa.concat_arrays(
        district["plot"].chunks + district["neighbour"].chunks
    ).dictionary_encode()
    plot, neighbour = np.split(encoded.indices.fill_null(-1).to_numpy(), 2)
    message_hops, weight, total = (
        district[name].fill_null(0).to_numpy() for name in ("hops", "weight", "total")
    )
    messages = np.flatnonzero(neighbour < 0)
    edges = np.flatnonzero(neighbour >= 0)
    messages = messages[np.argsort(message_hops[messages])]
    edges = edges[np.argsort(neighbour[edges])]
    message_hops = message_hops[messages]
    offsets = sizes_to_offsets(
        np.bincount(neighbour[edges], minlength=len(encoded.dictionary))
    )

    hops = np.zeros(len(encoded.dictionary), np.int32)
    estimate = np.zeros(len(encoded.dictionary))
    frontier = np.empty(0, np.int64)
    level = 0
    n_consumed = 0
    while len(frontier) or n_consumed < len(messages):
        level = level + 1 if len(frontier) else message_hops[n_consumed]
        level_messages = messages[
            n_consumed : np.searchsorted(message_hops, level, "right")
        ]
        frontier_edges = edges[
            concat_ranges(offsets[frontier], offsets[frontier + 1] - offsets[frontier])
        ]
        rows = np.append(level_messages, frontier_edges)
        totals = np.append(
            total[level_messages],
            weight[frontier_edges] * estimate[neighbour[frontier_edges]],
        )
        unvisited = hops[plot[rows]] == 0
        frontier, frontier_idx = np.unique(plot[rows[unvisited]], return_inverse=True)
        hops[frontier] = level
        estimate[frontier] = np.bincount(frontier_idx, totals[unvisited]) / np.bincount(
            frontier_idx, weight[rows[unvisited]]
        )
        n_consumed += len(level_messages)
    return pa.table(
        {"plot": encoded.dictionary, "hops": hops, "estimate": estimate}
    ).filter(hops > 0)


def _sum_nearest_estimates(messages: DataFrame) -> DataFrame:
    """Sum the messages with the fewest hops for each ``plot``."""
    hop_totals = messages.groupBy("district", "plot", "hops").agg(
        *[F.sum(name).alias(name) for name in ("weight", "total")]
    )
    nearest = hop_totals.groupBy("district", "plot").agg(
        F.min(F.struct("hops", "weight", "total")).alias("offer")
    )
    return stage(nearest.select("district", "plot", "offer.*"))


def _propagate_estimates(
    seed_messages: DataFrame, links: DataFrame, num_partitions: int
) -> DataFrame:
    local_links = links.filter("district = home")
    cross_partition_links = links.filter("district <> home")
    messages = seed_messages = _sum_nearest_estimates(seed_messages)
    while True:
        # Repartition by ID, or Spark would coalesce the partitions into one task because their input is small.
        partitioned = messages.unionByName(
            local_links, allowMissingColumns=True
        ).repartitionById(num_partitions, "district")
        estimates = stage(
            partitioned.groupBy("district").applyInArrow(
                _sweep, "plot string, hops int, estimate double"
            )
        )
        outgoing = cross_partition_links.join(
            estimates.withColumnRenamed("plot", "neighbour"), "neighbour"
        )
        outgoing = outgoing.selectExpr(
            "district", "plot", "hops + 1", "weight", "weight * estimate"
        )
        previous = messages.selectExpr("plot", "hops", "weight", "total AS before")
        messages = _sum_nearest_estimates(seed_messages.union(outgoing))
        compared = messages.join(previous, ["plot", "hops", "weight"], "left")
        # Ignore floating-point differences caused by summation order.
        has_changed = "before IS NULL OR total <> before AND abs(total - before) > 1e-12 * (1 + abs(total))"
        if compared.filter(has_changed).isEmpty():
            return estimates


def impute_unscored_regions(
    regions: DataFrame,
    scores: DataFrame,
    borders: DataFrame,
    code: str = "geocodigo",
    task_edges: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add ``hops`` to the nearest region with a ``score``, and an ``estimate``; both are null if none is reachable.

    A region's estimate is the mean over its neighbours that are one hop closer. Edges are split into one
    ``district`` per shuffle partition, or more if needed to keep each to about ``task_edges`` edges. This bounds
    task memory; neither setting affects the result.
    """
    plots, links = group_cities_by_borders(borders)
    city_scores = plots.join(
        scores.select(F.col(code).alias("city"), "score"), "city", "left"
    )
    plot_stats = city_scores.groupBy("plot", "place").agg(
        F.count("score").alias("n_scored"),
        F.sum("score").alias("total"),
        F.count_if(F.isnull("score")).alias("n_blank"),
    )
    # Add self-loops so that scores propagate to unscored cities within the same plot.
    links = links.union(plot_stats.select("plot", "plot"))
    links = links.join(plot_stats.filter("n_blank > 0").select("plot", "place"), "plot")
    links = stage(
        links.join(
            plot_stats.drop("place").withColumnRenamed("plot", "neighbour"), "neighbour"
        )
    )

    cumulative = with_running_totals(
        links.groupBy("plot", "place").count(),
        [],
        ["place", "plot"],
        {"links": F.col("count")},
    )
    num_partitions = int(borders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links_per_partition = f"least({task_edges}, ceil(links_total / {num_partitions}))"
    partition_ids = cumulative.selectExpr(
        "plot", f"int(links_before DIV {links_per_partition}) AS district"
    )
    links = stage(
        links.join(partition_ids, "plot").join(
            partition_ids.toDF("neighbour", "home"), "neighbour", "left"
        )
    )
    seed_messages = links.filter("n_scored > 0").selectExpr(
        "district", "plot", "1 AS hops", "n_scored AS weight", "total"
    )
    estimates = _propagate_estimates(
        seed_messages,
        links.selectExpr("district", "plot", "home", "neighbour", "n_blank AS weight"),
        num_partitions,
    )

    imputed = (
        city_scores.filter("score IS NULL")
        .join(estimates, "plot")
        .select("city", "hops", "estimate")
    )
    return regions.join(
        scores.selectExpr(code, "0 AS hops", "score AS estimate").union(imputed),
        code,
        "left",
    )
