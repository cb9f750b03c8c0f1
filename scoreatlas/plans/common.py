"""Input loaders shared by the queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.exam import CITY, COMPOSITE_SCORE, HEAD_COUNT
from scoreatlas.jobs.steps import run_concurrently
from scoreatlas.operators.layers import ScoreMaps, union_layers
from scoreatlas.operators.profiles import (
    drop_unscored,
    filter_cohort,
    totals_to_profile,
    round_composite,
    aggregate_score_totals,
)
from scoreatlas.sources.folders import land_files, list_files
from scoreatlas.sources.tables import read_table, ensure_parallelism
from scoreatlas.storage.scratch import new_scratch_path, stage


def read_microdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw candidate records."""
    return read_table(spark, data_dir, "microdata")


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of non-trainees who attended all four tests, with scores cast to numbers."""
    return filter_cohort(read_microdata(spark, data_dir))


def cities(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the city boundaries. Set ``spread`` to repartition across all cores for expensive geometry work."""
    features = read_table(spark, data_dir, "city_boundaries")
    return ensure_parallelism(features, "fid") if spread else features


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state boundaries."""
    return read_table(spark, data_dir, "state_boundaries")


def read_all_boundaries(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Return the union of city and state boundaries as ``layer``, ``fid`` and ``geometry``."""
    boundaries = union_layers(
        city=cities(spark, data_dir, spread), state=states(spark, data_dir)
    )
    return boundaries.select("layer", "fid", "geometry")


def load_score_maps(
    spark: SparkSession,
    data_dir: str,
    tolerance: float | None = None,
    spread: bool = False,
) -> ScoreMaps:
    """Load the city and state score maps, simplifying the boundaries if ``tolerance`` is given."""
    layers = [
        cities(spark, data_dir, spread or tolerance is not None),
        states(spark, data_dir),
    ]
    return ScoreMaps.of(read_microdata(spark, data_dir), *layers, tolerance)


def totals_to_city_scores(totals: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return ``geocodigo``, rounded ``score`` and head count for scored cities with a boundary, regardless of state."""
    profile = round_composite(drop_unscored(totals_to_profile(totals)))
    scores = profile.select(
        F.col(CITY).alias("geocodigo"),
        F.col(COMPOSITE_SCORE).alias("score"),
        HEAD_COUNT,
    )
    return scores.join(
        boundaries.select("geocodigo").distinct(), "geocodigo", "left_semi"
    )


def load_city_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``geocodigo`` and ``score`` for scored cities, staged so the candidate records are scanned only once."""
    totals = aggregate_score_totals(read_cohort(spark, data_dir), [CITY])
    return stage(
        totals_to_city_scores(totals, cities(spark, data_dir)).drop(HEAD_COUNT)
    )


def landed_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write the source files stored in table ``name`` to a new shared scratch folder and return its path."""
    folder = new_scratch_path(spark, name)
    land_files(
        read_table(spark, data_dir, name).withColumnRenamed(
            "archive_path", "file_path"
        ),
        folder,
    )
    return folder


def landed_folders(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Run :func:`landed_folder` concurrently for several tables."""
    return run_concurrently(
        spark, *[partial(landed_folder, spark, data_dir, name) for name in names]
    )


def landed_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run :func:`landed_folder` and return the folder's file listing."""
    return list_files(spark, landed_folder(spark, data_dir, name))
