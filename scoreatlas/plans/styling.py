"""Queries that join scores to boundaries and build map colours, legends and popups."""

from pyspark.sql import DataFrame, SparkSession

from scoreatlas.exam import COMPOSITE_SCORE, HEAD_COUNT, STATE
from scoreatlas.functions.labels import build_city_popup, build_state_popup
from scoreatlas.functions.numbers import round_score
from scoreatlas.operators import layers, scales
from scoreatlas.operators.columns import unpivot_scores
from scoreatlas.operators.profiles import build_city_profile, build_state_profile
from scoreatlas.plans.common import (
    read_all_boundaries,
    cities,
    read_microdata,
    load_score_maps,
    states,
)
from scoreatlas.storage.scratch import stage


def join_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join city boundaries to their statistics, rounding the composite score for display."""
    return layers.join_city_stats(
        cities(spark, data_dir).drop("geometry"),
        build_city_profile(read_microdata(spark, data_dir)),
    )


def join_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join state boundaries to their statistics, keeping states with no candidates."""
    features = states(spark, data_dir).drop("regiao", "geometry")
    return layers.join_state_stats(
        features, build_state_profile(read_microdata(spark, data_dir))
    )


def _load_mapped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    maps = load_score_maps(spark, data_dir)
    features = layers.union_layers(
        city=maps.scored_cities(), state=maps.scored_states()
    )
    return features.select("layer", "fid", "sg_uf", COMPOSITE_SCORE)


def value_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum composite score of each map layer."""
    return scales.compute_value_domain(
        _load_mapped_scores(spark, data_dir), COMPOSITE_SCORE, by=["layer"]
    )


def color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each mapped feature a fill colour, scaled to its layer's score range."""
    return scales.apply_color_scale(
        _load_mapped_scores(spark, data_dir), COMPOSITE_SCORE, by=["layer"]
    )


def legend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legend entries for the city and state maps."""
    return scales.build_legend_breaks(
        _load_mapped_scores(spark, data_dir), COMPOSITE_SCORE, by=["layer"]
    )


def feature_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the HTML popup for each mapped city and state."""
    maps = load_score_maps(spark, data_dir)
    features = layers.union_layers(
        city=maps.scored_cities().withColumn("popup", build_city_popup()),
        state=maps.scored_states().withColumn("popup", build_state_popup()),
    )
    return features.select("layer", "fid", "sg_uf", "popup")


def graticule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled latitude and longitude grid lines for each boundary layer."""
    return scales.graticule(read_all_boundaries(spark, data_dir), by=["layer"])


def subject_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one city map per subject, each with its own colour scale."""
    subject_means = unpivot_scores(
        stage(join_city_stats(spark, data_dir)),
        ["fid", STATE, HEAD_COUNT],
        "mean_score",
    )
    rounded = subject_means.withColumn("mean_score", round_score("mean_score"))
    colored = scales.apply_color_scale(rounded, "mean_score", by=["subject"])
    return colored.select("subject", "fid", STATE, HEAD_COUNT, "mean_score", "fill")
