"""Tests for region adjacency and neighbour-based operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import permutations
from statistics import fmean

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from scoreatlas.exam import CITY, SCORES
from scoreatlas.operators import filling
from scoreatlas.operators.borders import (
    build_adjacency,
    group_cities_by_borders,
    find_shared_borders,
)
from scoreatlas.operators.filling import impute_unscored_regions
from scoreatlas.operators.neighbours import find_local_outliers
from scoreatlas.operators.pooling import pool_regions
from scoreatlas.plans import spatial
from scoreatlas.plans.common_sql import COHORT
from scoreatlas.plans.spatial_sql import CITY_ADJACENCY
from tests.support.builders import features, square
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    query_duckdb_rows,
    read_stored_rows,
)


def make_borders_df(spark, borders):
    rows = [
        (border_id, city, 0)
        for border_id, cities in enumerate(borders)
        for city in cities
    ]
    return spark.createDataFrame(rows, "border int, city string, place bigint")


def make_scores_df(spark, scores):
    return spark.createDataFrame(list(scores.items()), "geocodigo string, score double")


def neighbours_of(borders):
    neighbours = defaultdict(set)
    for a, b in (pair for cities in borders for pair in permutations(cities, 2)):
        neighbours[a].add(b)
    return neighbours


def random_borders(seed):
    """Generate random borders along a strip of polygons, some of which are shared by several cities."""
    rng = random.Random(seed)
    city_groups = [
        [f"{group_id:02d}{suffix}" for suffix in "abc"[: rng.choice([1, 1, 2, 3])]]
        for group_id in range(40)
    ]
    return [
        sum(rng.sample(city_groups[i : i + 4], rng.choice([2, 2, 3])), [])
        for i in range(37)
    ] + [["xa", "xb"]]


def collect_imputed_scores(spark, borders, scores, **options):
    codes_df = spark.createDataFrame(
        [(code,) for code in neighbours_of(borders)], "geocodigo string"
    )
    imputed_df = impute_unscored_regions(
        codes_df,
        make_scores_df(spark, scores),
        make_borders_df(spark, borders),
        **options,
    )
    return {code: (hops, estimate) for code, hops, estimate in imputed_df.collect()}


def test_adjacency_emits_each_pair_once_for_thousands_of_colocated_cities(spark):
    cities_df = features(spark, [square(0, 0)] * 3000 + [square(1, 0)]).withColumn(
        "geocodigo", F.expr("string(fid)")
    )
    borders_df = find_shared_borders(cities_df)
    assert borders_df.count() == 3000 + 3001
    assert group_cities_by_borders(borders_df)[1].count() == 2
    pair_counts_df = (
        build_adjacency(borders_df).groupBy("n_segments", "border_deg").count()
    )
    assert sorted(pair_counts_df.collect()) == [(1, 1, 3000), (4, 4, 3000 * 2999 // 2)]


@pytest.mark.parametrize("task_edges", [1, 8, 1_000_000])
def test_imputation_is_independent_of_graph_partition_size(spark, task_edges):
    borders = [
        "Aa",
        "Ab",
        "Bb",
        "ab",
        "ac",
        "bc",
        "bd",
        "cd",
        "ce",
        "de",
        "ef",
        "Bg",
        "gh",
        "xy",
    ]
    assert collect_imputed_scores(
        spark, borders, {"A": 400.0, "B": 800.0}, task_edges=task_edges
    ) == {
        "A": (0, 400),
        "B": (0, 800),
        "a": (1, 400),
        "b": (1, 600),
        "g": (1, 800),
        "c": (2, 500),
        "d": (2, 600),
        "h": (2, 800),
        "e": (3, 550),
        "f": (4, 550),
        "x": (None, None),
        "y": (None, None),
    }


def test_long_chain_imputation_iterates_per_graph_partition_not_per_hop(spark):
    chain = [(f"{i:04d}", f"{i + 1:04d}") for i in range(3000)]
    assert collect_imputed_scores(spark, chain, {"0000": 500.0}, task_edges=4000)[
        "3000"
    ] == (3000, 500)


def test_imputation_uses_all_shuffle_partitions_for_small_input(
    spark, monkeypatch, tmp_path
):
    original_sweep = filling._sweep

    def sweep_spy(subgraph):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        return original_sweep(subgraph)

    monkeypatch.setattr(filling, "_sweep", sweep_spy)
    scores = {f"{i:02d}": float(i) for i in range(40)}
    borders = [
        (code + "x" * hops, code + "x" * (hops + 1))
        for code in scores
        for hops in range(2)
    ]
    expected = {
        code + "x" * hops: (hops, score)
        for code, score in scores.items()
        for hops in range(3)
    }
    assert collect_imputed_scores(spark, borders, scores) == expected
    assert len(list(tmp_path.iterdir())) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_imputation_counts_every_colocated_city(spark):
    borders = random_borders(1)
    neighbours = neighbours_of(borders)
    scores = {
        city: float(100 * i)
        for i, city in enumerate(random.Random(0).sample(sorted(neighbours), 6))
    }
    expected, frontier, hops = dict.fromkeys(neighbours, (None, None)), scores, 0
    while frontier:
        expected |= {
            city: (hops, pytest.approx(estimate)) for city, estimate in frontier.items()
        }
        reached = [
            city
            for city in neighbours
            if expected[city][0] is None and neighbours[city] & frontier.keys()
        ]
        frontier = {
            city: fmean(
                frontier[neighbour] for neighbour in neighbours[city] & frontier.keys()
            )
            for city in reached
        }
        hops += 1
    assert collect_imputed_scores(spark, borders, scores, task_edges=40) == expected


def test_finds_local_outliers_among_colocated_cities(spark):
    borders, rng = random_borders(2), random.Random(0)
    scores = {
        city: float(rng.randrange(6))
        for city in [*neighbours_of(borders), "island"]
        if rng.random() < 0.8
    }
    expected = []
    for city, score in scores.items():
        neighbour_scores = [
            scores[neighbour]
            for neighbour in neighbours_of(borders)[city]
            if neighbour in scores
        ]
        kind = (
            "alone"
            if not neighbour_scores
            else (
                "peak"
                if score > max(neighbour_scores)
                else "pit" if score < min(neighbour_scores) else "between"
            )
        )
        expected.append(
            (
                city,
                score,
                len(neighbour_scores),
                fmean(neighbour_scores) if neighbour_scores else None,
                kind,
            )
        )
    outliers_df = find_local_outliers(
        make_scores_df(spark, scores), make_borders_df(spark, borders)
    )
    assert sorted(outliers_df.collect()) == sorted(expected)


def reference_pools(counts, neighbours, min_count=10):
    pools = {city: frozenset([city]) for city in counts}

    def sort_key(members):
        return sum(counts[city] for city in members), min(members)

    while True:
        undersized = [
            members
            for members in set(pools.values())
            if sort_key(members)[0] < min_count
        ]
        adjacent_pools = {
            members: {
                pools[neighbour] for city in members for neighbour in neighbours[city]
            }
            - {members}
            for members in undersized
        }
        merge_pairs = [
            (min(members), min(min(adjacent, key=sort_key)))
            for members, adjacent in adjacent_pools.items()
            if adjacent
        ]
        if not merge_pairs:
            return {city: sort_key(members)[::-1] for city, members in pools.items()}
        for a, b in merge_pairs:
            pools |= dict.fromkeys(pools[a] | pools[b], pools[a] | pools[b])


def test_iterative_pooling_matches_reference(spark):
    borders, rng = random_borders(3), random.Random(0)
    counts = {
        city: rng.choice([0, 0, 0, 1, 1, 2, 10])
        for city in [*neighbours_of(borders), "island"]
    }
    regions_df = spark.createDataFrame(
        list(counts.items()), "geocodigo string, head_count bigint"
    )
    pooled = pool_regions(regions_df, make_borders_df(spark, borders)).collect()
    assert {row.geocodigo: row[2:] for row in pooled} == reference_pools(
        counts, neighbours_of(borders)
    )


def test_pooled_composite_score_is_suppressed_below_minimum_candidate_count(
    spark, data_dir
):
    cohort = query_duckdb_rows(f"FROM {COHORT}", data_dir)
    codes = {
        row["geocodigo"] for row in read_stored_rows(data_dir, "city_boundaries")
    } - {None}
    counts = {code: sum(row[CITY] == code for row in cohort) for code in codes}
    pairs = [
        (row["city_a"], row["city_b"])
        for row in query_duckdb_rows(CITY_ADJACENCY, data_dir)
    ]
    areas = reference_pools(counts, neighbours_of(pairs))
    expected = []
    for code, (area_id, head_count) in areas.items():
        members = [
            row for row in cohort if areas.get(row[CITY]) == (area_id, head_count)
        ]
        scores = [
            [row[name] for row in members if row[name] is not None] for name in SCORES
        ]
        composite = (
            fmean(map(fmean, scores)) if head_count >= 10 and all(scores) else None
        )
        pool = {
            "area_id": area_id,
            "area_head_count": head_count,
            "area_nota_med": composite,
        }
        expected.append({"geocodigo": code, "head_count": counts[code], **pool})
    assert_same_rows(collect_rows(spatial.pool_small_cities(spark, data_dir)), expected)
