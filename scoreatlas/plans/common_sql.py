"""DuckDB SQL fragments for the ``*_sql`` modules.

Those modules state what the queries beside them return, as directly as SQL allows and without regard
for speed. The tests compare each query with its statement. Input tables are views under their names.
"""

from scoreatlas.exam import ATTENDANCE, CITY, SCORES, STATE, SUBJECTS, TRAINEE


def number(column: str) -> str:
    """A text's finite decimal value."""
    decimal = rf"regexp_extract({column}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    return f"(CASE WHEN isfinite(TRY_CAST({decimal} AS DOUBLE)) THEN TRY_CAST({decimal} AS DOUBLE) END)"


def parse_flag(column: str) -> str:
    """A text's truth value."""
    word = rf"lower(regexp_replace({column}, '^\s+|\s+$', '', 'g'))"
    return f"""(CASE
        WHEN {word} IN ('1', 't', 'true', 'y', 'yes') THEN true
        WHEN {word} IN ('0', 'f', 'false', 'n', 'no') THEN false END)"""


def round_half_even(value: str) -> str:
    """One decimal, with ties and near ties to even."""
    tenths = f"floor(({value}) * 10)"
    return f"""(CASE
        WHEN abs(({value}) * 10 - {tenths} - 0.5) <= 1e-8 THEN {tenths} + abs({tenths} % 2)
        ELSE round(({value}) * 10) END / 10)"""


def cast_records(records: str) -> str:
    """Raw records with their flag, attendance codes and scores typed."""
    numbers = ", ".join(
        f"{number(column)} AS {column}" for column in (*ATTENDANCE, *SCORES)
    )
    return f"SELECT * REPLACE ({parse_flag(TRAINEE)} AS {TRAINEE}, {numbers}) FROM {records}"


IN_COHORT = (
    f"(NOT {TRAINEE} AND {' AND '.join(f'{column} = 1' for column in ATTENDANCE)})"
)
COHORT = f"(SELECT * FROM ({cast_records('microdata')}) WHERE {IN_COHORT})"
SCORE_COLUMNS = ", ".join(SCORES)
ROW_MEAN = f"(({' + '.join(SCORES)}) / 5)"
COMPOSITE_AGG = f"(({' + '.join(f'avg({score})' for score in SCORES)}) / 5)"
PROFILE_AGGS = (
    f"count(*) AS head_count, {', '.join(f'avg({score}) AS {score}' for score in SCORES)}, "
    f"{COMPOSITE_AGG} AS nota_med"
)


def unpivot_scores(table: str, keys: str) -> str:
    """One row of ``keys``, ``subject`` and ``score`` per non-null score."""
    selects = [
        f"SELECT {keys}, '{subject}' AS subject, {score} AS score FROM wide WHERE {score} IS NOT NULL"
        for subject, score in zip(SUBJECTS, SCORES)
    ]
    return f"(WITH wide AS {table} {' UNION ALL '.join(selects)})"


REGIONS = f"(SELECT sigla AS {STATE}, first(regiao ORDER BY fid) AS regiao FROM state_boundaries GROUP BY sigla)"

CITY_SCORES = f"""(
    SELECT {CITY} AS geocodigo, {round_half_even(COMPOSITE_AGG)} AS score, count(*) AS head_count
    FROM {COHORT}
    WHERE {CITY} IN (SELECT geocodigo FROM city_boundaries)
    GROUP BY {CITY}
    HAVING {COMPOSITE_AGG} IS NOT NULL)"""

FEATURES = """(
    SELECT 'city' AS layer, fid, geometry FROM city_boundaries
    UNION ALL SELECT 'state', fid, geometry FROM state_boundaries)"""

RINGS = f"""(
    SELECT layer, fid, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM (SELECT layer, fid, generate_subscripts(geometry, 1) AS polygon_no, unnest(geometry) AS polygon
          FROM {FEATURES}))"""

# Every stored point with the one that follows it, the first following the last.
POINTS = f"""(
    SELECT layer, fid, polygon_no, ring_no, point_no, p.x AS x, p.y AS y, q.x AS next_x, q.y AS next_y
    FROM (SELECT layer, fid, polygon_no, ring_no, generate_subscripts(ring, 1) AS point_no,
                 unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q
          FROM {RINGS}))"""
