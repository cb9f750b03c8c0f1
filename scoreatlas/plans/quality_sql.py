"""DuckDB reference SQL for the data quality queries."""

from scoreatlas.exam import (
    ATTENDANCE,
    CANDIDATE_ID,
    CITY,
    RECORD_COLUMNS,
    SCORES,
    STATE,
    TRAINEE,
)
from scoreatlas.plans.common_sql import (
    COHORT,
    IN_COHORT,
    parse_flag,
    number,
    cast_records,
)


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    selects = [
        f"SELECT {CANDIDATE_ID}, '{column}' AS column_name, {column} AS raw_value FROM microdata"
        for column in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


def _cast_audit_sql(column: str, cast_expr: str) -> str:
    cast_failed = f"{column} IS NOT NULL AND {cast_expr} IS NULL"
    top_failure_sql = f"FROM microdata WHERE {cast_failed} GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
        SELECT '{column}' AS column_name, count(*) - count({column}) AS n_null, count({cast_expr}) AS n_parsed,
               count(*) FILTER ({cast_failed}) AS n_lost,
               (SELECT {column} {top_failure_sql}) AS top_lost, coalesce((SELECT count(*) {top_failure_sql}), 0) AS top_lost_count
        FROM microdata"""


CAST_LOSSES = " UNION ALL ".join(
    [
        _cast_audit_sql(TRAINEE, parse_flag(TRAINEE)),
        *(_cast_audit_sql(column, number(column)) for column in (*ATTENDANCE, *SCORES)),
    ]
)

_FUNNEL_OUTCOMES = (
    "trainee",
    "unknown_flag",
    "expelled",
    "absent",
    "unknown_attendance",
    "cohort",
)

COHORT_FUNNEL = f"""
    SELECT {STATE}, count(*) AS n_rows,
           {", ".join(f"count(*) FILTER (fate = '{outcome}') AS n_{outcome}" for outcome in _FUNNEL_OUTCOMES)},
           count(*) FILTER (fate = 'cohort') / count(*) AS cohort_share
    FROM (SELECT {STATE}, CASE
              WHEN {IN_COHORT} THEN 'cohort'
              WHEN {TRAINEE} THEN 'trainee'
              WHEN {TRAINEE} IS NULL THEN 'unknown_flag'
              WHEN {" OR ".join(f"{column} = 2" for column in ATTENDANCE)} THEN 'expelled'
              WHEN {" OR ".join(f"{column} = 0" for column in ATTENDANCE)} THEN 'absent'
              ELSE 'unknown_attendance' END AS fate
          FROM ({cast_records("microdata")}))
    GROUP BY {STATE}"""

KEY_RECONCILIATION = f"""
    WITH mapped AS (SELECT geocodigo AS city_code, count(*) AS features FROM city_boundaries GROUP BY 1),
    sat AS (SELECT {CITY} AS city_code, count(*) AS heads, count(DISTINCT [{STATE}]) AS states FROM {COHORT} GROUP BY 1)
    SELECT city_code, coalesce(features, 0) AS n_features, coalesce(heads, 0) AS head_count,
           coalesce(states, 0) AS n_states,
           CASE WHEN features IS NULL THEN 'no_boundary' WHEN heads IS NULL THEN 'no_candidates'
                WHEN states > 1 THEN 'several_states' WHEN features > 1 THEN 'several_features' ELSE 'ok' END AS status
    FROM mapped FULL JOIN sat USING (city_code) WHERE city_code IS NOT NULL"""

DICTIONARY_FAILURES = f"""
    WITH rules AS (FROM data_dictionary QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY entry_id) = 1)
    SELECT DISTINCT * FROM (
        SELECT {CANDIDATE_ID}, column_name, raw_value, CASE
            WHEN kind = 'code' AND NOT EXISTS (
                FROM data_dictionary AS d WHERE d.column_name = rules.column_name AND d.code = raw_value
            ) THEN 'unknown_code'
            WHEN kind = 'number' AND value IS NULL THEN 'not_a_number'
            WHEN kind = 'number' AND (value < min_value OR value > max_value) THEN 'out_of_range' END AS reason
        FROM (SELECT *, {number("raw_value")} AS value FROM {_unpivot_sql(RECORD_COLUMNS[1:])})
        JOIN rules USING (column_name))
    WHERE raw_value IS NOT NULL AND reason IS NOT NULL"""
