"""DuckDB reference SQL for the profile queries."""

from scoreatlas.exam import CITY, INCOME, SCHOOL_TYPE, SEX, STATE
from scoreatlas.plans.common_sql import COHORT, PROFILE_AGGS, REGIONS

CITY_PROFILE = (
    f"SELECT {CITY}, {STATE}, {PROFILE_AGGS} FROM {COHORT} GROUP BY {CITY}, {STATE}"
)

STATE_PROFILE = f"SELECT {STATE}, {PROFILE_AGGS} FROM {COHORT} GROUP BY {STATE}"

LEVEL_PROFILES = f"""
    WITH placed AS (SELECT * FROM {COHORT} LEFT JOIN {REGIONS} USING ({STATE}))
    SELECT 'city' AS geo_level, regiao, {STATE}, {CITY}, {PROFILE_AGGS} FROM placed GROUP BY 2, 3, 4
    UNION ALL SELECT 'state', regiao, {STATE}, NULL, {PROFILE_AGGS} FROM placed GROUP BY 2, 3
    UNION ALL SELECT 'region', regiao, NULL, NULL, {PROFILE_AGGS} FROM placed GROUP BY 2
    UNION ALL SELECT 'country', NULL, NULL, NULL, {PROFILE_AGGS} FROM placed HAVING count(*) > 0"""


def _label_lookup_sql(column: str) -> str:
    from_clause = (
        f"FROM data_dictionary WHERE column_name = '{column}' AND code = {column}"
    )
    return f"coalesce((SELECT first(code_label ORDER BY entry_id) {from_clause}), 'unknown')"


_GROUPED_NAMES = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)"
    for name in ("sg_uf", "sex", "school_type", "income")
)

SUBGROUP_PROFILES = f"""
    SELECT coalesce(nullif(concat_ws(',', {_GROUPED_NAMES}), ''), 'all') AS grouped_by,
           sg_uf, sex, school_type, income, {PROFILE_AGGS}
    FROM (SELECT *, {STATE} AS sg_uf, {_label_lookup_sql(SEX)} AS sex, {_label_lookup_sql(SCHOOL_TYPE)} AS school_type,
                 {_label_lookup_sql(INCOME)} AS income
          FROM {COHORT})
    GROUP BY CUBE (sg_uf, sex, school_type, income)
    HAVING count(*) > 0"""
