"""Score rankings for cities, schools and candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import (
    CANDIDATE_ID,
    CITY,
    COMPOSITE_SCORE,
    HEAD_COUNT,
    SCHOOL,
    SCORES,
    STATE,
)
from scoreatlas.functions.numbers import row_mean
from scoreatlas.operators.layers import with_region
from scoreatlas.operators.profiles import (
    build_city_profile,
    drop_unscored,
    build_group_profile,
    round_composite,
)
from scoreatlas.operators.ranking import rank_within, top_k_per_group
from scoreatlas.plans.common import cities, read_cohort, read_microdata, states
from scoreatlas.storage.scratch import stage


def _load_scored_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = round_composite(
        drop_unscored(build_city_profile(read_microdata(spark, data_dir)))
    )
    return with_region(
        profile.filter(F.col(CITY).isNotNull()).drop(*SCORES), states(spark, data_dir)
    )


def top_regions(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Return the top mapped city nationally and per macro-region, among those with at least ``min_count`` candidates."""
    city_names = (
        cities(spark, data_dir)
        .groupBy(F.col("geocodigo").alias(CITY))
        .agg(F.min_by("nome", "fid").alias("nome"))
    )
    eligible_cities = (
        _load_scored_cities(spark, data_dir)
        .filter(F.col(HEAD_COUNT) >= min_count)
        .join(city_names, CITY)
    )
    cities_by_scope = eligible_cities.selectExpr(
        "stack(2, 'country', NULL, 'region', regiao) AS (scope, regiao)",
        CITY,
        STATE,
        "nome",
        HEAD_COUNT,
        COMPOSITE_SCORE,
    ).filter("scope = 'country' OR regiao IS NOT NULL")
    sort_order = [F.desc(COMPOSITE_SCORE), CITY, F.asc_nulls_last(STATE)]
    return top_k_per_group(cities_by_scope, ["scope", "regiao"], sort_order, 1).drop(
        "place"
    )


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scored city nationally and within its macro-region and state."""
    scopes = {"country": None, "region": "regiao", "state": STATE}
    ranked = rank_within(
        stage(_load_scored_cities(spark, data_dir)), COMPOSITE_SCORE, scopes
    )
    return ranked.select(
        CITY,
        STATE,
        "regiao",
        HEAD_COUNT,
        COMPOSITE_SCORE,
        *[f"{scope}_rank" for scope in scopes],
    )


def candidate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact national, state and city ranks for candidates with no missing scores."""
    mean_score = F.round(row_mean(SCORES), 6).alias("mean_score")
    candidates = read_cohort(spark, data_dir).select(
        CANDIDATE_ID, CITY, STATE, mean_score
    )
    scopes = {"country": None, "state": STATE, "city": CITY}
    ranked = rank_within(
        stage(candidates.distinct()).dropna(subset="mean_score"), "mean_score", scopes
    )
    rank_columns = [f"{scope}_rank" for scope in scopes]
    return ranked.select(
        *candidates.columns,
        *rank_columns,
        F.col("country_share_below").alias("share_below"),
    )


def school_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` schools in each state by composite score."""
    candidates = read_cohort(spark, data_dir).filter(
        F.col(STATE).isNotNull() & F.col(SCHOOL).isNotNull()
    )
    schools = round_composite(
        drop_unscored(build_group_profile(candidates, [STATE, SCHOOL]))
    )
    top_schools = top_k_per_group(
        schools, [STATE], [F.desc(COMPOSITE_SCORE), SCHOOL], k
    )
    return top_schools.select(STATE, "place", SCHOOL, HEAD_COUNT, COMPOSITE_SCORE)
