"""DuckDB reference SQL for the record queries."""

from scoreatlas.exam import ANALYSIS_COLUMNS, CANDIDATE_ID, CITY, STATE, TRAINEE
from scoreatlas.plans.common_sql import COHORT, SCORE_COLUMNS, cast_records

TRAINEE_SPELLINGS = f"""
    SELECT {STATE}, {TRAINEE}, count(*) AS n_rows, count(DISTINCT {CANDIDATE_ID}) AS n_candidates
    FROM microdata GROUP BY ALL"""

TYPED_SUBSET = (
    f"SELECT {', '.join(ANALYSIS_COLUMNS)} FROM ({cast_records('microdata')})"
)

COHORT_RECORDS = (
    f"SELECT {CANDIDATE_ID}, {CITY}, {STATE}, {SCORE_COLUMNS} FROM {COHORT}"
)
