"""DuckDB reference SQL for the geometry queries."""

from scoreatlas.plans.common_sql import FEATURES, POINTS, RINGS

FEATURE_IDS = """
    SELECT fid, geocodigo, CAST(row_number() OVER (ORDER BY geocodigo NULLS LAST, fid) AS VARCHAR) AS feature_id
    FROM city_boundaries"""

REGION_PARTS = """
    SELECT geocodigo, first(nome ORDER BY fid) FILTER (nome IS NOT NULL) AS nome, count(*) AS n_features,
           CAST(coalesce(sum(len(geometry)), 0) AS INTEGER) AS n_polygons,
           flatten(list(coalesce(geometry, []) ORDER BY fid)) AS geometry
    FROM city_boundaries WHERE geocodigo IS NOT NULL GROUP BY geocodigo"""

CITY_VERTICES = f"""
    WITH pieces AS (
        SELECT layer, fid, polygon_no, ring_no,
               row_number() OVER (PARTITION BY fid ORDER BY polygon_no, ring_no) AS piece
        FROM {RINGS} WHERE layer = 'city')
    SELECT fid, polygon_no, ring_no, point_no, x, y, ring_no > 1 AS hole, piece, fid || '.' || piece AS ring_group,
           geocodigo, nome
    FROM {POINTS} JOIN pieces USING (layer, fid, polygon_no, ring_no) JOIN city_boundaries USING (fid)"""

BOUNDARY_LINES = f"""
    WITH lengths AS (
        SELECT layer, fid, polygon_no, ring_no, sum(sqrt((next_x - x) ^ 2 + (next_y - y) ^ 2)) AS length_deg
        FROM {POINTS} GROUP BY ALL)
    SELECT layer, fid, polygon_no, ring_no, len(outline) AS n_points, length_deg, outline
    FROM (SELECT *, if(ring[1] = ring[-1], ring, ring || ring[:1]) AS outline FROM {RINGS})
    JOIN lengths USING (layer, fid, polygon_no, ring_no)"""

_EXTENT_AGGS = "count(x) AS n_points, min(x) AS x_min, min(y) AS y_min, max(x) AS x_max, max(y) AS y_max"

SPATIAL_EXTENTS = f"""
    SELECT layer, fid, {_EXTENT_AGGS} FROM {FEATURES} LEFT JOIN {POINTS} USING (layer, fid) GROUP BY layer, fid
    UNION ALL
    SELECT layer, NULL, {_EXTENT_AGGS} FROM (VALUES ('city'), ('state')) AS t(layer) LEFT JOIN {POINTS} USING (layer)
    GROUP BY layer"""

CANVAS_POINTS = f"""
    SELECT layer, fid, polygon_no, ring_no, point_no,
           if(side = 0, 0, east * (1000 / side)) AS px, if(side = 0, 0, north * (1000 / side)) AS py
    FROM (SELECT *, max(greatest(east, north)) OVER () AS side
          FROM (SELECT *, x - min(x) OVER () AS east, y - min(y) OVER () AS north FROM {POINTS}))"""

AREAS_AND_CENTROIDS = f"""
    WITH shifted AS (
        SELECT *, (x - x0) * (next_y - y0) - (next_x - x0) * (y - y0) AS lace
        FROM (SELECT *, first(x) OVER ring AS x0, first(y) OVER ring AS y0 FROM {POINTS} WHERE layer = 'city'
              WINDOW ring AS (PARTITION BY fid, polygon_no, ring_no ORDER BY point_no))),
    rings AS (
        SELECT fid, abs(sum(lace)) / if(ring_no = 1, 2, -2) AS weight,
               x0 + sum((x - x0 + next_x - x0) * lace) / sum(3 * lace) AS x,
               y0 + sum((y - y0 + next_y - y0) * lace) / sum(3 * lace) AS y
        FROM shifted GROUP BY fid, polygon_no, ring_no, x0, y0 HAVING abs(sum(lace)) / 2 >= 1e-10)
    SELECT fid, coalesce(sum(weight), 0) AS area_deg2,
           if(sum(weight) >= 1e-10, sum(weight * x) / sum(weight), NULL) AS centroid_x,
           if(sum(weight) >= 1e-10, sum(weight * y) / sum(weight), NULL) AS centroid_y
    FROM city_boundaries LEFT JOIN rings USING (fid) GROUP BY fid"""


def _orientation_sql(segment: str, x: str, y: str) -> str:
    dx, dy = (f"({segment}.next_{axis} - {segment}.{axis})" for axis in "xy")
    return f"sign({dx} * ({y} - {segment}.y) - {dy} * ({x} - {segment}.x))"


def _has_fault_sql(fault_query: str) -> str:
    return f"EXISTS (SELECT 1 FROM ({fault_query}) AS faulty WHERE faulty.layer = f.layer AND faulty.fid = f.fid)"


_WRONG_WINDING = """
    SELECT layer, fid FROM points GROUP BY layer, fid, polygon_no, ring_no
    HAVING sum((x - next_x) * (y + next_y)) / if(ring_no = 1, 2, -2) >= 1e-10"""

_SELF_INTERSECTION = f"""
    SELECT layer, fid FROM points AS a JOIN points AS b USING (layer, fid)
    WHERE {_orientation_sql("a", "b.x", "b.y")} * {_orientation_sql("a", "b.next_x", "b.next_y")} < 0
      AND {_orientation_sql("b", "a.x", "a.y")} * {_orientation_sql("b", "a.next_x", "a.next_y")} < 0"""

_HOLE_OUTSIDE_SHELL = f"""
    SELECT layer, fid FROM (FROM points WHERE ring_no > 1 AND point_no = 1) AS h
    LEFT JOIN (FROM points WHERE ring_no = 1) AS s USING (layer, fid, polygon_no)
    GROUP BY layer, fid, polygon_no, h.ring_no
    HAVING count(*) FILTER ((s.y > h.y) <> (s.next_y > h.y)
                            AND {_orientation_sql("s", "h.x", "h.y")} = sign(s.next_y - s.y)) % 2 = 0
       AND count(*) FILTER ({_orientation_sql("s", "h.x", "h.y")} = 0
                            AND (s.x - h.x) * (s.next_x - h.x) <= 0 AND (s.y - h.y) * (s.next_y - h.y) <= 0) = 0"""

_REPEATED_POINT = """
    SELECT layer, fid FROM points
    QUALIFY (x, y) = lag((x, y)) OVER (PARTITION BY layer, fid, polygon_no, ring_no ORDER BY point_no)"""

BOUNDARY_FAULTS = f"""
    WITH points AS MATERIALIZED {POINTS}, rings AS {RINGS}
    SELECT layer, fid,
           NOT {_has_fault_sql("FROM points")} AS no_points,
           {_has_fault_sql("FROM points")} AND {_has_fault_sql("FROM rings WHERE len(ring) < 4")} AS short_ring,
           {_has_fault_sql("FROM rings WHERE ring[1] <> ring[-1]")} AS open_ring,
           {_has_fault_sql(_REPEATED_POINT)} AS repeated_point,
           {_has_fault_sql(_WRONG_WINDING)} AS wrong_winding,
           {_has_fault_sql(_SELF_INTERSECTION)} AS crossing,
           {_has_fault_sql(_HOLE_OUTSIDE_SHELL)} AS stray_hole
    FROM {FEATURES} AS f"""

TILE_INDEX = f"""
    WITH placed AS (
        SELECT fid, zoom,
               CAST(greatest(0, least(2 ^ zoom - 1, floor(2 ^ zoom * (x + 180) / 360))) AS INTEGER) AS tile_x,
               CAST(greatest(0, least(2 ^ zoom - 1, floor(2 ^ zoom * (1 - asinh(tan(radians(y))) / pi()) / 2)))
                    AS INTEGER) AS tile_y
        FROM (SELECT *, unnest(range(4, 9)) AS zoom FROM {POINTS} WHERE layer = 'city')),
    by_column AS (
        SELECT fid, zoom, unnest(generate_series(min(tile_x), max(tile_x))) AS tile_x,
               generate_series(min(tile_y), max(tile_y)) AS tile_rows
        FROM placed GROUP BY fid, zoom)
    SELECT zoom, tile_x, unnest(tile_rows) AS tile_y, fid, geocodigo FROM by_column JOIN city_boundaries USING (fid)"""
