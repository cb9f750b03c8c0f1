"""Read and validate the coordinate reference system (CRS) of shapefile layers from their ``.prj`` files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.operators.measures import compute_spatial_extent
from scoreatlas.sources.folders import estimate_task_count
from scoreatlas.sources.shapefiles import list_layers
from scoreatlas.storage.filesystem import Folder
from scoreatlas.tasks import map_rows

# Statuses of layers whose coordinates can be treated as degrees.
MAPPABLE_STATUSES = ("ok", "no_crs")

# Well-known text (WKT) tokens: quoted names, brackets, and bare keywords or numbers.
_TOKEN = r'"(?:[^"]++|"")*+"|[\[\]()]|[^\s\[\](),"]+'
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?$"


def _element_index_sql(keyword: str, outermost_only: bool = False) -> str:
    """Build a SQL expression for the token index of the first WKT element with this keyword."""
    depth = "aggregate(slice(tokens, 1, i), 0, (depth, t) -> depth + int(t IN ('[', '(')) - int(t IN (']', ')')))"
    is_element_start = (
        f"token RLIKE '(?i)^{keyword}$' AND get(tokens, i + 1) IN ('[', '(')"
    )
    predicate = (
        f"{is_element_start} AND {depth} = 1" if outermost_only else is_element_start
    )
    return f"array_min(transform(tokens, (token, i) -> IF({predicate}, i, NULL)))"


def _element_name_sql(element_index: str) -> str:
    token = f"get(tokens, {element_index} + 2)"
    return f"""IF(startswith({token}, '"'), replace(substr({token}, 2, length({token}) - 2), '""', '"'), NULL)"""


def _number_at_sql(index: str) -> str:
    return f"double(regexp_substr(get(tokens, {index}), r'{_DECIMAL}'))"


def describe_crs(df: DataFrame, wkt_column: str) -> DataFrame:
    """Replace a WKT column with the CRS attributes needed for mapping. Unparseable attributes are null."""
    elements = df.withColumn(
        "tokens", F.regexp_extract_all(wkt_column, F.lit(_TOKEN), 0)
    ).selectExpr(
        "*",
        "IF(get(tokens, 1) IN ('[', '('), 0, NULL) AS root",
        f"{_element_index_sql('DATUM')} AS datum",
        f"{_element_index_sql('SPHEROID')} AS spheroid",
        f"{_element_index_sql('UNIT', outermost_only=True)} AS unit",
        f"{_element_index_sql('AUTHORITY', outermost_only=True)} AS authority",
    )
    crs_type = "get(tokens, root)"
    return elements.selectExpr(
        *[f"`{column}`" for column in df.columns if column != wkt_column],
        f"{_element_name_sql('root')} AS crs_name",
        f"CASE WHEN {crs_type} RLIKE '(?i)^PROJCS$' THEN true WHEN {crs_type} RLIKE '(?i)^GEOGCS$' THEN false END AS projected",
        f"{_element_name_sql('datum')} AS datum",
        f"{_number_at_sql('spheroid + 3')} AS semi_major",
        f"{_number_at_sql('spheroid + 4')} AS inv_flattening",
        f"{_element_name_sql('unit')} AS unit_name",
        """try_cast(trim(BOTH '"' FROM get(tokens, authority + 3)) AS INT) AS srid""",
    )


def _fetch_wkt(layers: Iterator[dict]) -> Iterator[dict]:
    for layer in layers:
        if layer["prj"]:
            layer["wkt"] = (
                Folder(layer["folder"])
                .read(layer["prj"])
                .decode("utf-8-sig", "replace")
            )
        yield layer


def read_crs(files: DataFrame) -> DataFrame:
    """Return one row per ``.shp`` file in a file table, with its layer's CRS."""
    layers = (
        list_layers(files)
        .filter("shp IS NOT NULL")
        .repartition(estimate_task_count(files, F.lit(0)))
    )
    return describe_crs(
        map_rows(layers, _fetch_wkt, "source string, wkt string"), "wkt"
    )


def validate_layer_crs(features: DataFrame, layer_crs: DataFrame) -> DataFrame:
    """Return a ``status`` per ``source`` with features, plus ``crs_name``, ``datum`` and ``srid`` from :func:`read_crs`.

    The first matching status applies: ``projected`` for a projected CRS, ``not_degrees`` if the unit is not degrees
    or the coordinates are out of range, ``no_crs`` if the CRS is unknown, otherwise ``ok``.
    """
    status_sql = """CASE
        WHEN projected THEN 'projected'
        WHEN unit_name NOT RLIKE '(?i)degree' OR greatest(-x_min, x_max) > 180 OR greatest(-y_min, y_max) > 90
            THEN 'not_degrees'
        WHEN projected IS NULL THEN 'no_crs'
        ELSE 'ok'
    END AS status"""
    layers = compute_spatial_extent(
        features.select("source", "geometry"), ["source"]
    ).join(layer_crs, "source", "left")
    return layers.selectExpr("source", "crs_name", "datum", "srid", status_sql)
