"""Build map layers from profiles and boundaries.

City boundaries are keyed by ``geocodigo`` and state boundaries by ``sigla``; both have a ``nome``.
Geometry and attributes share a row throughout, so filtering can never misalign them.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.exam import CITY, COMPOSITE_SCORE, SCORES, STATE
from scoreatlas.functions.labels import build_city_popup, build_state_popup
from scoreatlas.operators.columns import cast_keys
from scoreatlas.operators.profiles import (
    aggregate_city_totals,
    drop_unscored,
    merge_totals,
    totals_to_profile,
    round_composite,
)
from scoreatlas.operators.scales import apply_color_scale
from scoreatlas.operators.simplify import simplify_boundaries
from scoreatlas.storage.scratch import stage


def join_stats(
    features: DataFrame, profile: DataFrame, feature_key: str, profile_key: str
) -> DataFrame:
    """Left join features to their profile rows, rounding the composite score for display.

    Join keys are compared as exact strings and nulls never match. Unmatched features are kept; unmatched
    profile rows are dropped.
    """
    stats = cast_keys(round_composite(profile), [profile_key]).withColumnRenamed(
        profile_key, feature_key
    )
    joined = cast_keys(features, [feature_key]).join(stats, feature_key, "left")
    return joined.select(
        *features.columns,
        *[column for column in profile.columns if column != profile_key]
    )


def join_city_stats(cities: DataFrame, profile: DataFrame) -> DataFrame:
    """Join city boundaries to the city profile. A city profiled under two states produces two rows."""
    return join_stats(cities, profile, "geocodigo", CITY)


def join_state_stats(states: DataFrame, profile: DataFrame) -> DataFrame:
    """Join state boundaries to the state profile."""
    return join_stats(states, profile, "sigla", STATE)


def with_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the macro-region ``regiao``, taken from the first boundary feature of each row's state."""
    regions = states.groupBy(F.col("sigla").alias(STATE)).agg(
        F.min_by("regiao", "fid").alias("regiao")
    )
    return df.join(regions, STATE, "left")


def union_layers(**layers: DataFrame) -> DataFrame:
    """Union the DataFrames, tagging each with its name in ``layer``. Missing columns are filled with null."""
    tagged = [df.select(F.lit(name).alias("layer"), "*") for name, df in layers.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def stack_layers(**layers: DataFrame) -> DataFrame:
    """Union layers as in :func:`union_layers`, adding the 1-based drawing order ``z``."""
    numbered = enumerate(layers.items(), start=1)
    return union_layers(
        **{name: df.select(F.lit(z).alias("z"), "*") for z, (name, df) in numbered}
    )


def _with_fill_color(scored: DataFrame) -> DataFrame:
    return apply_color_scale(scored, COMPOSITE_SCORE).drop(
        "domain_min", "domain_max", "scaled"
    )


@dataclass(frozen=True)
class ScoreMaps:
    """City and state maps for one set of candidates.

    All outputs keep the boundary columns and store the state in ``sg_uf``. If ``city_tolerance`` is set, city
    boundaries are simplified after unscored cities are dropped.
    """

    totals: DataFrame
    cities: DataFrame
    states: DataFrame
    city_tolerance: float | None = None

    @classmethod
    def of(
        cls,
        records: DataFrame,
        cities: DataFrame,
        states: DataFrame,
        tolerance: float | None = None,
    ) -> "ScoreMaps":
        """Scan the candidate records once and stage the per-city totals that the maps are derived from."""
        states = states if tolerance is None else simplify_boundaries(states, tolerance)
        return cls(stage(aggregate_city_totals(records)), cities, states, tolerance)

    def scored_cities(self) -> DataFrame:
        """Return cities with their composite score and candidate count, excluding unscored cities."""
        joined = join_city_stats(self.cities, totals_to_profile(self.totals))
        return drop_unscored(joined).drop(*SCORES).withColumnRenamed(STATE, "sg_uf")

    def scored_states(self) -> DataFrame:
        """Return all states, with a composite score and candidate count for those that have candidates."""
        profile = totals_to_profile(merge_totals(self.totals, [STATE]))
        return join_state_stats(self.outlines(), profile).drop(*SCORES)

    def outlines(self) -> DataFrame:
        """Return state boundaries without statistics, for drawing over the cities."""
        return self.states.withColumn("sg_uf", F.col("sigla"))

    def styled_cities(self) -> DataFrame:
        """Return the scored cities with ``fill`` and ``popup``."""
        styled = _with_fill_color(self.scored_cities()).withColumn(
            "popup", build_city_popup()
        )
        return (
            styled
            if self.city_tolerance is None
            else simplify_boundaries(styled, self.city_tolerance)
        )

    def styled_states(self) -> DataFrame:
        """Return all states with ``fill`` and ``popup``; unscored states are grey."""
        return _with_fill_color(self.scored_states()).withColumn(
            "popup", build_state_popup()
        )

    def city_map(self) -> DataFrame:
        """Stack the state outlines on top of the styled cities."""
        return stack_layers(city=self.styled_cities(), outline=self.outlines())
