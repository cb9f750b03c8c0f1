"""Shared borders and adjacency between regions.

A *border* consists of all segments shared by the same set of regions, its *owners*. There are usually two, but
thousands may share a placeholder polygon. Borders are therefore stored as one row per owner, and owner pairs are
only generated when needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreatlas.operators.vertices import SEGMENT_COLUMNS, explode_segments
from scoreatlas.storage.scratch import stage

# Approximate number of a border's owners on each side of a block in the salted self-join.
OWNERS_PER_BLOCK = 256


def get_segments_by_city(features: DataFrame, code_col: str) -> DataFrame:
    """Return the distinct segments of each ``city``, deduplicating repeated features."""
    return explode_segments(
        features.select(F.col(code_col).alias("city"), "geometry").dropna()
    ).distinct()


def _set_digest(column: str) -> Column:
    """Aggregate distinct values into an order-independent 128-bit hash."""
    return F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), column)).alias(f"half_{seed}")
            for seed in (1, 2)
        ]
    )


def _z_order(x: str, y: str) -> Column:
    """Compute a Z-order index, which mostly preserves locality. Parsing bits in base 4 spaces them for interleaving."""
    spread_bits = (
        "bigint(conv(bin(bigint((least(greatest({}, -180), 180) + 180) * 1e6)), 4, 10))"
    )
    return F.expr(f"2 * {spread_bits.format(y)} + {spread_bits.format(x)}")


def find_shared_borders(features: DataFrame, code_col: str = "geocodigo") -> DataFrame:
    """Return one row per ``border`` and ``city``, with ``n_segments``, ``border_deg`` and Z-order index ``place``."""
    segments = get_segments_by_city(features, code_col)
    shared_segments = (
        segments.groupBy(*SEGMENT_COLUMNS)
        .agg(_set_digest("city").alias("border"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    borders = shared_segments.groupBy("border").agg(
        F.count("*").alias("n_segments"),
        F.expr("sum(hypot(x2 - x1, y2 - y1)) AS border_deg"),
        F.min(F.struct(*SEGMENT_COLUMNS)).alias("sample"),
    )
    # Any one segment identifies the border's owners. Force a sort-merge join so that Spark does not broadcast
    # either side based on its size estimate for the unexploded features.
    owners = segments.join(
        borders.select("*", "sample.*").hint("merge"), list(SEGMENT_COLUMNS)
    )
    return stage(
        owners.select(
            "border",
            "city",
            "n_segments",
            "border_deg",
            _z_order("x1", "y1").alias("place"),
        )
    )


def _pair_owners(owners: DataFrame, owner_col: str) -> DataFrame:
    """Pair each row with its border's other owners, as ``neighbour``. Salting spreads skewed borders across tasks."""
    skewed_borders = (
        owners.groupBy("border")
        .agg(F.ceil(F.count("*") / OWNERS_PER_BLOCK).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    with_block_counts = owners.join(skewed_borders, "border", "left").fillna(
        1, "n_blocks"
    )
    salt = F.pmod(F.xxhash64(owner_col), "n_blocks")
    all_salts = F.expr("explode(sequence(0, n_blocks - 1))")
    left = with_block_counts.select(
        *owners.columns, salt.alias("i"), all_salts.alias("j")
    )
    right = with_block_counts.select(
        "border",
        F.col(owner_col).alias("neighbour"),
        all_salts.alias("i"),
        salt.alias("j"),
    )
    # Set the partition count explicitly, or AQE would coalesce the partitions because their input is small.
    n_partitions = int(owners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["border", "i", "j"]
    pairs = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.filter(F.col(owner_col) != F.col("neighbour")).drop("i", "j")


def build_adjacency(borders: DataFrame) -> DataFrame:
    """Return pairs ``city_a`` < ``city_b`` that share a segment, with their ``n_segments`` and ``border_deg``."""
    pairs = _pair_owners(borders, "city").filter("city < neighbour")
    return pairs.groupBy(
        F.col("city").alias("city_a"), F.col("neighbour").alias("city_b")
    ).agg(
        F.sum("n_segments").alias("n_segments"), F.sum("border_deg").alias("border_deg")
    )


def group_cities_by_borders(borders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a (``city``, ``place``, ``plot``) mapping and a (``plot``, ``neighbour``) edge list.

    A plot is a group of cities with identical borders, identified by its lowest city code. Its cities are adjacent
    to each other and to all cities in neighbouring plots, but those pairs are never materialised.
    """
    cities = borders.groupBy("city").agg(
        _set_digest("border").alias("outline"), F.min("place").alias("place")
    )
    city_groups = stage(
        cities.join(
            cities.groupBy("outline").agg(F.min("city").alias("plot")), "outline"
        ).drop("outline")
    )
    owners = borders.join(
        city_groups.filter("city = plot"), "city", "left_semi"
    ).selectExpr("border", "city AS plot")
    return (
        city_groups,
        _pair_owners(owners, "plot").select("plot", "neighbour").distinct(),
    )
