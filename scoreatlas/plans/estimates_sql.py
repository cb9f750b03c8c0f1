"""DuckDB reference SQL for the model queries that have a closed-form solution."""

from scoreatlas.exam import CITY
from scoreatlas.plans.common_sql import COHORT, ROW_MEAN

SHRUNKEN_CITY_MEANS = f"""
    WITH valued AS (
        SELECT {CITY}, {ROW_MEAN} AS value, avg({ROW_MEAN}) OVER (PARTITION BY {CITY}) AS city_mean
        FROM {COHORT} WHERE {CITY} IS NOT NULL AND {ROW_MEAN} IS NOT NULL),
    cities AS (
        SELECT {CITY}, count(*) AS n_rows, avg(value) AS raw_mean, (SELECT avg(value) FROM valued) AS m,
               (SELECT sum((value - city_mean) ^ 2) / nullif(count(*) - count(DISTINCT {CITY}), 0) FROM valued) AS s
        FROM valued GROUP BY 1)
    SELECT {CITY}, n_rows, raw_mean, if(t > 0, t / (t + s / n_rows), 0) AS weight,
           m + weight * (raw_mean - m) AS shrunken_mean
    FROM (SELECT *, var_samp(raw_mean) OVER () - avg(s / n_rows) OVER () AS t FROM cities)"""
