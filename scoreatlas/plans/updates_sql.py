"""DuckDB reference SQL for the correction and streaming queries."""

from scoreatlas.exam import ANALYSIS_COLUMNS, CANDIDATE_ID, CITY, STATE
from scoreatlas.plans.common_sql import IN_COHORT, PROFILE_AGGS, cast_records

_RECORD_COLUMNS = ", ".join((CANDIDATE_ID, *ANALYSIS_COLUMNS))

_LATEST_PER_CANDIDATE = f"""(
    SELECT *, count(*) OVER (PARTITION BY {CANDIDATE_ID}) AS n_corrections FROM (SELECT DISTINCT * FROM corrections)
    QUALIFY row_number() OVER (PARTITION BY {CANDIDATE_ID} ORDER BY issued_at DESC, correction_id DESC) = 1)"""

CORRECTED_CANDIDATES = f"""
    SELECT DISTINCT {_RECORD_COLUMNS}, CAST(NULL AS BIGINT) AS correction_id
    FROM microdata ANTI JOIN corrections USING ({CANDIDATE_ID})
    UNION ALL SELECT {_RECORD_COLUMNS}, correction_id FROM {_LATEST_PER_CANDIDATE} WHERE change_type = 'upsert'"""

CORRECTED_CITY_PROFILE = f"""
    SELECT {CITY}, {STATE}, {PROFILE_AGGS}
    FROM ({cast_records(f"({CORRECTED_CANDIDATES})")}) WHERE {IN_COHORT} GROUP BY 1, 2"""

LATEST_CORRECTIONS = f"""
    SELECT {CANDIDATE_ID}, correction_id, change_type,
           coalesce(change_type = 'upsert' AND {IN_COHORT}, false) AS in_cohort,
           n_corrections
    FROM ({cast_records(_LATEST_PER_CANDIDATE)})"""

DAILY_CORRECTIONS = f"""
    SELECT CAST(issued_at AS DATE) AS issue_day, {STATE}, count(*) AS n_corrections,
           count(*) FILTER (change_type = 'delete') AS n_deletes,
           count(*) FILTER (received_at - issued_at > INTERVAL 24 HOURS) AS n_late
    FROM (SELECT DISTINCT * FROM corrections) GROUP BY 1, 2"""
