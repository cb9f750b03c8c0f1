"""Head counts and mean scores by geography, subgroup and exam edition."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreatlas.exam import (
    CITY,
    COMPOSITE_SCORE,
    HEAD_COUNT,
    INCOME,
    SCHOOL_TYPE,
    SEX,
    STATE,
)
from scoreatlas.functions.numbers import round_score
from scoreatlas.jobs.inputs import raw_records, read_archive_records
from scoreatlas.operators import profiles
from scoreatlas.operators.columns import decode_labels
from scoreatlas.operators.layers import with_region
from scoreatlas.plans.common import read_cohort, landed_folders, read_microdata, states
from scoreatlas.sources.folders import list_files
from scoreatlas.sources.tables import read_table
from scoreatlas.storage.scratch import new_scratch_path

GEOGRAPHIC_LEVELS = {
    "city": ["regiao", STATE, CITY],
    "state": ["regiao", STATE],
    "region": ["regiao"],
    "country": [],
}
CODED_DIMENSIONS = {"sex": SEX, "school_type": SCHOOL_TYPE, "income": INCOME}


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head count, five mean scores and their composite per city of residence."""
    return profiles.build_city_profile(read_microdata(spark, data_dir))


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head count, five mean scores and their composite per state of residence."""
    return profiles.build_state_profile(read_microdata(spark, data_dir))


def level_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build city, state, macro-region and country profiles in a single scan of the candidate records."""
    totals = with_region(
        profiles.aggregate_city_totals(read_microdata(spark, data_dir)),
        states(spark, data_dir),
    )
    return profiles.build_level_profiles(totals, GEOGRAPHIC_LEVELS, "geo_level")


def subgroup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles for every combination of state, sex, school type and income band.

    Records are pre-aggregated by their raw codes, so only the totals are decoded and expanded
    into the 16 grouping sets.
    """
    totals = profiles.aggregate_score_totals(
        read_cohort(spark, data_dir), [STATE, *CODED_DIMENSIONS.values()]
    )
    labelled = decode_labels(
        totals, read_table(spark, data_dir, "data_dictionary"), CODED_DIMENSIONS
    )
    dimensions = ["sg_uf", *CODED_DIMENSIONS]
    grouping_sets = [
        subset
        for size in range(len(dimensions), -1, -1)
        for subset in combinations(dimensions, size)
    ]
    levels = {",".join(subset) or "all": subset for subset in grouping_sets}
    return profiles.build_level_profiles(
        labelled.withColumnRenamed(STATE, "sg_uf"), levels, "grouped_by"
    )


def edition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's composite score and its year-over-year change across three editions.

    The 2021 edition is read from archives, 2022 from delimited files and 2023 from a table.
    """
    archive_folder, csv_folder = landed_folders(
        spark, data_dir, "zip_archives", "csv_files"
    )
    records_by_year = {
        2021: read_archive_records(
            spark, archive_folder, new_scratch_path(spark, "unreadable_archives")
        ),
        2022: raw_records(list_files(spark, csv_folder)),
        2023: read_microdata(spark, data_dir),
    }
    yearly_profiles = [
        profiles.build_city_profile(records).select(
            F.lit(year).alias("edition"), CITY, STATE, HEAD_COUNT, COMPOSITE_SCORE
        )
        for year, records in records_by_year.items()
    ]
    previous_year_window = (
        Window.partitionBy(CITY, STATE).orderBy("edition").rangeBetween(-1, -1)
    )
    return (
        profiles.round_composite(reduce(DataFrame.union, yearly_profiles))
        .withColumn(
            f"previous_{COMPOSITE_SCORE}",
            F.max(COMPOSITE_SCORE).over(previous_year_window),
        )
        .withColumn(
            "nota_change", F.expr(f"{COMPOSITE_SCORE} - previous_{COMPOSITE_SCORE}")
        )
        .withColumn("nota_change", round_score("nota_change"))
    )
