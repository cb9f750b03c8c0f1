"""DuckDB reference SQL for the ranking queries."""

from scoreatlas.exam import CANDIDATE_ID, CITY, SCHOOL, STATE
from scoreatlas.plans.common_sql import (
    COHORT,
    COMPOSITE_AGG,
    REGIONS,
    ROW_MEAN,
    round_half_even,
)
from scoreatlas.plans.profiles_sql import CITY_PROFILE

_SCORED_CITIES = f"""(
    SELECT {CITY}, {STATE}, regiao, head_count, {round_half_even("nota_med")} AS nota_med
    FROM ({CITY_PROFILE}) LEFT JOIN {REGIONS} USING ({STATE})
    WHERE {CITY} IS NOT NULL AND nota_med IS NOT NULL)"""


def _rank_within_sql(partition_key: str, order_column: str) -> str:
    return f"if({partition_key} IS NULL, NULL, rank() OVER (PARTITION BY {partition_key} ORDER BY {order_column} DESC))"


TOP_REGIONS = f"""
    WITH names AS (SELECT geocodigo AS {CITY}, first(nome ORDER BY fid) AS nome FROM city_boundaries GROUP BY 1),
    contenders AS (
        SELECT regiao, {CITY}, {STATE}, nome, head_count, nota_med FROM {_SCORED_CITIES} JOIN names USING ({CITY}))
    SELECT * FROM (
        SELECT 'country' AS scope, * REPLACE (NULL AS regiao) FROM contenders
        UNION ALL SELECT 'region', * FROM contenders WHERE regiao IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY scope, regiao ORDER BY nota_med DESC, {CITY}, {STATE} NULLS LAST) = 1"""

CITY_RANKING = f"""
    SELECT *, rank() OVER (ORDER BY nota_med DESC) AS country_rank,
           {_rank_within_sql("regiao", "nota_med")} AS region_rank, {_rank_within_sql(STATE, "nota_med")} AS state_rank
    FROM {_SCORED_CITIES}"""

CANDIDATE_RANKS = f"""
    SELECT *, rank() OVER (ORDER BY mean_score DESC) AS country_rank,
           {_rank_within_sql(STATE, "mean_score")} AS state_rank, {_rank_within_sql(CITY, "mean_score")} AS city_rank,
           (rank() OVER (ORDER BY mean_score) - 1) / count(*) OVER () AS share_below
    FROM (SELECT DISTINCT {CANDIDATE_ID}, {CITY}, {STATE}, round({ROW_MEAN}, 6) AS mean_score FROM {COHORT})
    WHERE mean_score IS NOT NULL"""

SCHOOL_RANKING = f"""
    SELECT {STATE}, row_number() OVER (PARTITION BY {STATE} ORDER BY nota_med DESC, {SCHOOL}) AS place,
           {SCHOOL}, head_count, nota_med
    FROM (SELECT {STATE}, {SCHOOL}, count(*) AS head_count, {round_half_even(COMPOSITE_AGG)} AS nota_med
          FROM {COHORT} GROUP BY 1, 2)
    WHERE {STATE} IS NOT NULL AND {SCHOOL} IS NOT NULL AND nota_med IS NOT NULL
    QUALIFY place <= 10"""
