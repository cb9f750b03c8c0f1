"""DuckDB reference SQL for the styling queries."""

from scoreatlas.exam import CITY, STATE
from scoreatlas.functions.colors import REVERSED_MAGMA
from scoreatlas.plans.common_sql import (
    POINTS,
    SCORE_COLUMNS,
    unpivot_scores,
    round_half_even,
)
from scoreatlas.plans.profiles_sql import CITY_PROFILE, STATE_PROFILE


def _min_max_scale_sql(value: str, low: str, high: str) -> str:
    return f"if({value} IS NULL, NULL, if({low} = {high}, 0.5, ({value} - {low}) / ({high} - {low})))"


def _fill_color_sql(scaled: str) -> str:
    """Build SQL that linearly interpolates a fill colour between adjacent colour stops."""

    def channel_sql(offset: int) -> str:
        weighted_terms = [
            f"{int(color_stop[offset : offset + 2], 16)} * greatest(0, 1 - abs({scaled} * 5 - {i}))"
            for i, color_stop in enumerate(REVERSED_MAGMA)
        ]
        return f"CAST(floor({' + '.join(weighted_terms)} + 0.500000001) AS INTEGER)"

    return f"if({scaled} IS NULL, '#808080', printf('#%02X%02X%02X', {channel_sql(1)}, {channel_sql(3)}, {channel_sql(5)}))"


def _format_number_sql(value: str) -> str:
    return rf"regexp_replace(CAST(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 20)) AS VARCHAR), '\.?0*$', '')"


def _nice_breaks_sql(ranges: str, keys: str) -> str:
    """Build SQL returning ``keys``, ``low``, ``high``, ``place`` and ``tick`` for each range's round-number ticks."""
    decimal_cast = "CAST(CAST({} AS VARCHAR) AS DECIMAL(36, 18))"
    return f"""(
        WITH exact AS (SELECT *, {decimal_cast.format("low")} AS lo, {decimal_cast.format("high")} AS hi FROM {ranges}),
        steps AS (
            SELECT {decimal_cast.format("digit || 'e' || exponent")} AS step
            FROM (SELECT exponent, unnest([1, 2, 5]) AS digit FROM range(-12, 16) AS t(exponent))),
        stepped AS (SELECT *, (SELECT min(step) FROM steps WHERE step * 5 >= hi - lo) AS step FROM exact),
        ticks AS (
            SELECT {keys}, low, high, CAST(CAST(k * step AS VARCHAR) AS DOUBLE) AS tick
            FROM (SELECT *, CAST(low / step AS BIGINT) + unnest(range(-1, 8)) AS k FROM stepped WHERE low < high)
            WHERE k * step BETWEEN lo AND hi
            UNION ALL SELECT {keys}, low, high, low FROM exact WHERE low = high)
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY tick) AS place FROM ticks)"""


def _escape_html_sql(text: str) -> str:
    return f"coalesce(replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NA')"


CITY_STATS = f"""
    SELECT fid, geocodigo, nome, {STATE}, head_count, {SCORE_COLUMNS}, {round_half_even("nota_med")} AS nota_med
    FROM city_boundaries LEFT JOIN ({CITY_PROFILE}) ON geocodigo = {CITY}"""

STATE_STATS = f"""
    SELECT fid, sigla, nome, head_count, {SCORE_COLUMNS}, {round_half_even("nota_med")} AS nota_med
    FROM state_boundaries LEFT JOIN ({STATE_PROFILE}) ON sigla = {STATE}"""

_MAPPED_FEATURES = f"""(
    SELECT 'city' AS layer, fid, {STATE} AS sg_uf, nome, head_count, nota_med
    FROM ({CITY_STATS}) WHERE nota_med IS NOT NULL
    UNION ALL SELECT 'state', fid, sigla, nome, head_count, nota_med FROM ({STATE_STATS}))"""

STYLED_FEATURES = f"""(
    SELECT *, {_fill_color_sql("scaled")} AS fill,
           if(layer = 'city',
              '<strong>Cidade: </strong>' || {_escape_html_sql("nome")}
              || '<br><strong>Estado: </strong>' || {_escape_html_sql("sg_uf")},
              '<strong>Estado: </strong>' || {_escape_html_sql("nome")})
           || '<br><strong>Média das notas: </strong>' || coalesce({_format_number_sql("nota_med")}, 'NA')
           || '<br><strong>nº de provas analisadas: </strong>' || coalesce(CAST(head_count AS VARCHAR), 'NA') AS popup
    FROM (SELECT *, {_min_max_scale_sql("nota_med", "domain_min", "domain_max")} AS scaled
          FROM (SELECT *, min(nota_med) OVER (PARTITION BY layer) AS domain_min,
                       max(nota_med) OVER (PARTITION BY layer) AS domain_max
                FROM {_MAPPED_FEATURES})))"""

VALUE_DOMAINS = f"SELECT layer, min(nota_med) AS domain_min, max(nota_med) AS domain_max FROM {_MAPPED_FEATURES} GROUP BY layer"

COLOR_SCALE = f"SELECT layer, fid, sg_uf, nota_med, domain_min, domain_max, scaled, fill FROM {STYLED_FEATURES}"

FEATURE_POPUPS = f"SELECT layer, fid, sg_uf, popup FROM {STYLED_FEATURES}"

_DOMAINS = (
    f"(SELECT layer, domain_min AS low, domain_max AS high FROM ({VALUE_DOMAINS}))"
)

LEGEND_BREAKS = f"""
    SELECT layer, place AS break_no, tick AS break_value, {_fill_color_sql("scaled")} AS fill,
           '   ' || {_format_number_sql("tick")} AS break_label
    FROM (SELECT *, {_min_max_scale_sql("tick", "low", "high")} AS scaled FROM {_nice_breaks_sql(_DOMAINS, "layer")})"""

_AXES = f"""(
    SELECT layer, 'lon' AS axis, min(x) AS low, max(x) AS high FROM {POINTS} GROUP BY layer
    UNION ALL SELECT layer, 'lat', min(y), max(y) FROM {POINTS} GROUP BY layer)"""

GRATICULE = f"""
    SELECT layer, axis, place AS line_no, tick AS coordinate,
           {_format_number_sql("abs(tick)")} || CASE
               WHEN tick = 0 THEN '°'
               WHEN axis = 'lon' THEN if(tick < 0, '° O', '° E')
               ELSE if(tick < 0, '° S', '° N') END AS line_label
    FROM {_nice_breaks_sql(_AXES, "layer, axis")}"""

SUBJECT_MAPS = f"""
    WITH means AS (
        SELECT *, {round_half_even("score")} AS mean_score FROM {unpivot_scores(f"({CITY_STATS})", f"fid, {STATE}, head_count")}),
    domains AS (SELECT subject, min(mean_score) AS low, max(mean_score) AS high FROM means GROUP BY subject)
    SELECT subject, fid, {STATE}, head_count, mean_score, {_fill_color_sql("scaled")} AS fill
    FROM (SELECT *, {_min_max_scale_sql("mean_score", "low", "high")} AS scaled FROM means JOIN domains USING (subject))"""
