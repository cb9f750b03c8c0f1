"""DuckDB reference SQL for the spatial queries."""

from scoreatlas.exam import CITY, STATE
from scoreatlas.plans.common_sql import (
    CITY_SCORES,
    COHORT,
    COMPOSITE_AGG,
    POINTS,
    round_half_even,
)
from scoreatlas.plans.styling_sql import STYLED_FEATURES

# Whether an eastward ray from (px, py) crosses the segment that starts at (x, y).
_RAY_CROSSES = (
    "(y > py) <> (next_y > py) AND px < x + (next_x - x) * (py - y) / (next_y - y)"
)

QUANTILE_CLASSES = f"""
    SELECT *, min(score) OVER (PARTITION BY class_no) AS class_min, max(score) OVER (PARTITION BY class_no) AS class_max
    FROM (SELECT geocodigo, score, 1 + 5 * (rank() OVER (ORDER BY score) - 1) // count(*) OVER () AS class_no
          FROM {CITY_SCORES})"""

CITY_ADJACENCY = f"""
    WITH segments AS (
        SELECT DISTINCT geocodigo, least([x, y], [next_x, next_y]) AS p, greatest([x, y], [next_x, next_y]) AS q
        FROM {POINTS} JOIN city_boundaries USING (fid) WHERE layer = 'city' AND (x <> next_x OR y <> next_y))
    SELECT a.geocodigo AS city_a, b.geocodigo AS city_b, count(*) AS n_segments, sum(list_distance(p, q)) AS border_deg
    FROM segments AS a JOIN segments AS b USING (p, q) WHERE a.geocodigo < b.geocodigo GROUP BY 1, 2"""

_ADJACENCY_EDGES = f"(SELECT unnest([city_a, city_b]) AS city, unnest([city_b, city_a]) AS neighbour FROM ({CITY_ADJACENCY}))"

LOCAL_OUTLIERS = f"""
    WITH scores AS {CITY_SCORES}
    SELECT own.geocodigo, own.score, count(other.score) AS n_neighbours, avg(other.score) AS neighbour_mean,
           CASE WHEN count(other.score) = 0 THEN 'alone' WHEN bool_and(own.score > other.score) THEN 'peak'
                WHEN bool_and(own.score < other.score) THEN 'pit' ELSE 'between' END AS kind
    FROM scores AS own
    LEFT JOIN {_ADJACENCY_EDGES} ON city = own.geocodigo LEFT JOIN scores AS other ON neighbour = other.geocodigo
    GROUP BY 1, 2"""

HIGH_SCORE_CLUSTERS = f"""
    WITH RECURSIVE high AS MATERIALIZED (
        FROM {CITY_SCORES} WHERE score > (SELECT {round_half_even(COMPOSITE_AGG)} FROM {COHORT})),
    links AS MATERIALIZED (FROM {_ADJACENCY_EDGES} WHERE neighbour IN (SELECT geocodigo FROM high)),
    reach AS (
        SELECT geocodigo, geocodigo AS member FROM high
        UNION SELECT geocodigo, neighbour FROM reach JOIN links ON member = city)
    SELECT own.geocodigo, own.score, min(member) AS cluster_id, count(*) AS cluster_cities,
           CAST(sum(other.head_count) AS BIGINT) AS cluster_head_count
    FROM high AS own JOIN reach USING (geocodigo) JOIN high AS other ON member = other.geocodigo GROUP BY 1, 2"""

FILLED_CITY_SCORES = f"""
    WITH RECURSIVE links AS MATERIALIZED {_ADJACENCY_EDGES},
    filled(geocodigo, hops, estimate) USING KEY (geocodigo) AS (
        SELECT geocodigo, 0, score FROM {CITY_SCORES}
        UNION ALL
        SELECT city, min(hops) + 1, avg(estimate) FROM filled JOIN links ON neighbour = geocodigo
        WHERE city NOT IN (SELECT geocodigo FROM recurring.filled) GROUP BY city)
    SELECT * FROM (SELECT DISTINCT geocodigo FROM city_boundaries WHERE geocodigo IS NOT NULL)
    LEFT JOIN filled USING (geocodigo)"""

CITIES_IN_STATES = f"""
    WITH anchors AS (
        SELECT fid, x AS px, y AS py FROM {POINTS} WHERE layer = 'city'
        QUALIFY row_number() OVER (PARTITION BY fid ORDER BY polygon_no, ring_no, point_no) = 1),
    inside AS (
        SELECT anchors.fid, segments.fid AS state_fid
        FROM anchors JOIN {POINTS} AS segments ON layer = 'state' AND {_RAY_CROSSES}
        GROUP BY ALL HAVING count(*) % 2 = 1),
    found AS (
        SELECT inside.fid, first(sigla ORDER BY state_fid) AS sigla
        FROM inside JOIN state_boundaries AS s ON s.fid = state_fid GROUP BY 1)
    SELECT fid, geocodigo, sigla, count({CITY}) AS head_count,
           if(sigla IS NULL, NULL, count({CITY}) FILTER ({STATE} IS DISTINCT FROM sigla)) AS n_mismatched
    FROM city_boundaries LEFT JOIN found USING (fid) LEFT JOIN {COHORT} ON geocodigo = {CITY} GROUP BY 1, 2, 3"""

CHOROPLETH_CELLS = f"""
    WITH points AS MATERIALIZED (FROM {POINTS} WHERE layer = 'city'),
    near AS (
        SELECT *, unnest(range(CAST(least(y, next_y) * 40 - 2 AS INT), CAST(greatest(y, next_y) * 40 + 2 AS INT)))
                  AS cell_y
        FROM points),
    box_columns AS (
        SELECT fid, unnest(range(CAST(min(x) * 40 - 2 AS INTEGER), CAST(max(x) * 40 + 2 AS INTEGER))) AS cell_x
        FROM points GROUP BY fid),
    inside AS (
        SELECT fid, cell_x, cell_y
        FROM (SELECT *, (cell_x + 0.5) / 40 AS px, (cell_y + 0.5) / 40 AS py FROM near JOIN box_columns USING (fid))
        WHERE {_RAY_CROSSES} GROUP BY ALL HAVING count(*) % 2 = 1)
    SELECT cell_x, cell_y, fid, nota_med, fill FROM inside JOIN {STYLED_FEATURES} USING (fid) WHERE layer = 'city'
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY fid, sg_uf NULLS LAST) = 1"""
