"""DuckDB reference SQL for the distribution queries."""

from itertools import combinations

from scoreatlas.exam import CITY, STATE, SUBJECTS
from scoreatlas.plans.common_sql import COHORT, unpivot_scores

CITY_SCORE_SPREAD = f"""
    SELECT {CITY}, {STATE}, subject, count(*) AS n_scores, avg(score) AS mean_score,
           stddev_samp(score) AS std_dev, stddev_samp(score) / sqrt(count(*)) AS std_error,
           quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75
    FROM {unpivot_scores(COHORT, f"{CITY}, {STATE}")} GROUP BY ALL"""

SCORE_HISTOGRAM = f"""
    SELECT *, sum(n_scores) OVER (PARTITION BY {STATE}, subject ORDER BY bin_start)
              / sum(n_scores) OVER (PARTITION BY {STATE}, subject) AS cumulative_share
    FROM (SELECT {STATE}, subject, floor(score / 20) * 20 AS bin_start, count(*) AS n_scores
          FROM {unpivot_scores(COHORT, STATE)} GROUP BY ALL)"""


def _correlation_sql(a: str, b: str) -> str:
    non_null_filter = f"FILTER (nu_nota_{a} IS NOT NULL AND nu_nota_{b} IS NOT NULL)"
    return f"""
        SELECT if(grouping({STATE}) = 1, 'country', 'state') AS scope, {STATE}, '{a}' AS subject_a, '{b}' AS subject_b,
               count(*) {non_null_filter} AS n_pairs,
               if(count(DISTINCT nu_nota_{a}) {non_null_filter} > 1 AND count(DISTINCT nu_nota_{b}) {non_null_filter} > 1,
                  corr(nu_nota_{a}, nu_nota_{b}), NULL) AS correlation
        FROM cohort GROUP BY ROLLUP ({STATE}) HAVING count(*) > 0"""


SUBJECT_CORRELATIONS = f"WITH cohort AS {COHORT} " + " UNION ALL ".join(
    _correlation_sql(a, b) for a, b in combinations(SUBJECTS, 2)
)
