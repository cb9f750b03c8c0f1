"""Spatial queries over city scores and boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import CITY, COMPOSITE_SCORE, HEAD_COUNT, STATE
from scoreatlas.functions.geometry import get_first_point
from scoreatlas.jobs.inputs import CITY_LAYER_PREFIX
from scoreatlas.operators import classes, neighbours
from scoreatlas.operators.borders import build_adjacency, find_shared_borders
from scoreatlas.operators.containment import locate_points, rasterize
from scoreatlas.operators.dissolve import dissolve
from scoreatlas.operators.filling import impute_unscored_regions
from scoreatlas.operators.overlay import overlay
from scoreatlas.operators.pooling import MIN_HEAD_COUNT, pool_regions
from scoreatlas.operators.profiles import (
    merge_totals,
    totals_to_profile,
    round_composite,
    aggregate_score_totals,
)
from scoreatlas.operators.ranking import top_k_per_group
from scoreatlas.operators.validation import validate_boundaries
from scoreatlas.operators.vertices import replace_geometry
from scoreatlas.plans.common import (
    cities,
    load_city_scores,
    read_cohort,
    landed_files,
    load_score_maps,
    totals_to_city_scores,
    states,
)
from scoreatlas.sources.shapefiles import read_boundaries
from scoreatlas.storage.scratch import stage


def quantile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin city scores into five quantile classes, so that outliers do not dominate the colour scale."""
    return classes.assign_quantile_classes(load_city_scores(spark, data_dir), "score")


def natural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin city scores into five classes using natural breaks."""
    return classes.classify_natural_breaks(load_city_scores(spark, data_dir), "score")


def dissolve_score_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the valid features of each quantile class into contiguous areas to reduce map size."""
    classified = cities(spark, data_dir, spread=True).join(
        stage(quantile_classes(spark, data_dir)), "geocodigo"
    )
    return dissolve(
        validate_boundaries(classified).filter("NOT (crossing OR stray_hole)"),
        "class_no",
    )


def _load_city_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_shared_borders(cities(spark, data_dir, spread=True))


def city_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent cities and the length of their shared border."""
    return build_adjacency(_load_city_borders(spark, data_dir))


def local_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scored city with its neighbours to find local maxima and minima."""
    return neighbours.find_local_outliers(
        load_city_scores(spark, data_dir), _load_city_borders(spark, data_dir)
    )


def high_score_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous clusters of cities that score above the national composite."""
    totals = stage(aggregate_score_totals(read_cohort(spark, data_dir), [CITY]))
    features = cities(spark, data_dir)
    national_score = (
        round_composite(totals_to_profile(merge_totals(totals, [])))
        .select(COMPOSITE_SCORE)
        .scalar()
    )
    high_scoring_cities = stage(
        totals_to_city_scores(totals, features).filter(F.col("score") > national_score)
    )
    return neighbours.find_contiguous_clusters(high_scoring_cities, features).drop(
        HEAD_COUNT
    )


def fill_unscored_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's score, iteratively imputing missing scores from its neighbours."""
    city_codes = cities(spark, data_dir).select("geocodigo").dropna().distinct()
    return impute_unscored_regions(
        city_codes,
        load_city_scores(spark, data_dir),
        _load_city_borders(spark, data_dir),
    )


def pool_small_cities(
    spark: SparkSession, data_dir: str, min_head_count: int = MIN_HEAD_COUNT
) -> DataFrame:
    """Pool cities into reporting areas of at least ``min_head_count`` candidates to avoid disclosing individual scores.

    The composite score is suppressed for areas that cannot reach the threshold.
    """
    totals = stage(
        aggregate_score_totals(read_cohort(spark, data_dir), [CITY]).withColumnRenamed(
            CITY, "geocodigo"
        )
    )
    city_codes = cities(spark, data_dir).select("geocodigo").dropna().distinct()
    head_counts = city_codes.join(
        totals.select("geocodigo", HEAD_COUNT), "geocodigo", "left"
    ).fillna(0)
    pooled = pool_regions(
        head_counts, _load_city_borders(spark, data_dir), min_head_count
    )
    profiles = totals_to_profile(
        merge_totals(totals.join(pooled.drop(HEAD_COUNT), "geocodigo"), ["area_id"])
    )
    reportable = profiles.filter(F.col(HEAD_COUNT) >= min_head_count).select(
        "area_id", F.col(COMPOSITE_SCORE).alias(f"area_{COMPOSITE_SCORE}")
    )
    return pooled.join(reportable, "area_id", "left").select(
        *pooled.columns, f"area_{COMPOSITE_SCORE}"
    )


def _read_surveyed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    city_files = landed_files(spark, data_dir, "shape_files").filter(
        F.col("file_path").startswith(CITY_LAYER_PREFIX)
    )
    return read_boundaries(city_files).features.drop("nome")


def boundary_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area weights for reallocating statistics from shapefile cities to the stored city boundaries."""
    return overlay(
        _read_surveyed_cities(spark, data_dir),
        cities(spark, data_dir, spread=True).drop("nome"),
    )


def resurveyed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace stored city geometries with the surveyed shapefile geometries, preserving feature keys.

    Each feature gets the geometry with the same city code and the largest overlap, or null if none overlaps.
    """
    surveyed = _read_surveyed_cities(spark, data_dir)
    stored = cities(spark, data_dir)
    matches = overlay(
        surveyed, cities(spark, data_dir, spread=True).drop("nome")
    ).filter("code = geocodigo")
    best_matches = top_k_per_group(
        matches, ["fid"], [F.round("target_share", 9).desc(), "source", "record_no"], 1
    )
    return replace_geometry(
        stored, best_matches.join(surveyed, ["source", "record_no"])
    )


def locate_cities_in_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the state containing each city feature's first vertex, and count candidates with a mismatched state."""
    first_points = (
        cities(spark, data_dir)
        .withColumn("anchor", get_first_point())
        .select("fid", "geocodigo", "anchor.*")
    )
    polygons = states(spark, data_dir).withColumnRenamed("fid", "state_fid")
    located_points = locate_points(first_points, polygons, "state_fid").join(
        polygons.select("state_fid", "sigla"), "state_fid"
    )

    grouped_candidates = read_cohort(spark, data_dir).groupBy(
        F.col(CITY).alias("geocodigo"), F.col(STATE).alias("sigla")
    )
    city_state_counts = stage(grouped_candidates.agg(F.count("*").alias("n_matching")))
    city_counts = city_state_counts.groupBy("geocodigo").agg(
        F.sum("n_matching").alias(HEAD_COUNT)
    )
    return (
        first_points.join(located_points, ["x", "y"], "left")
        .join(city_counts, "geocodigo", "left")
        .join(city_state_counts, ["geocodigo", "sigla"], "left")
        .fillna(0, [HEAD_COUNT, "n_matching"])
        .selectExpr(
            "fid",
            "geocodigo",
            "sigla",
            HEAD_COUNT,
            f"nvl2(sigla, {HEAD_COUNT} - n_matching, NULL) AS n_mismatched",
        )
    )


def rasterize_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize the city choropleth to a 0.025-degree grid, for maps with too many polygons to render."""
    styled = load_score_maps(spark, data_dir).styled_cities().drop("geometry")
    fill_colors = stage(
        top_k_per_group(styled, ["fid"], [F.asc_nulls_last("sg_uf")], 1).select(
            "fid", COMPOSITE_SCORE, "fill"
        )
    )
    cells = rasterize(
        cities(spark, data_dir, spread=True).join(fill_colors, "fid", "left_semi")
    )
    return cells.join(fill_colors, "fid").select(
        "cell_x", "cell_y", *fill_colors.columns
    )
