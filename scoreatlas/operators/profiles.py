"""Filter the cohort and aggregate its head count and mean scores per group.

Every profile runs as a partial and a final hash aggregate, so even a skewed key, such as a city
with a third of all candidates, shuffles only one row per task.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreatlas.exam import (
    ATTENDANCE,
    CITY,
    COMPOSITE_SCORE,
    HEAD_COUNT,
    PRESENT,
    SCORES,
    STATE,
    TRAINEE,
)
from scoreatlas.functions.numbers import round_score, row_mean
from scoreatlas.functions.parsing import flag, equals_number
from scoreatlas.operators.columns import cast_measures


def in_cohort(
    records: DataFrame,
    exclude_col: str = TRAINEE,
    attendance_cols: Sequence[str] = ATTENDANCE,
) -> Column:
    """Return a predicate: ``exclude_col`` is false and all ``attendance_cols`` are marked present.

    The columns may be raw strings or already cast.
    """
    string_cols = {name for name, dtype in records.dtypes if dtype == "string"}
    excluded = flag(exclude_col) if exclude_col in string_cols else F.col(exclude_col)
    present = [
        equals_number(name, PRESENT) if name in string_cols else F.col(name) == PRESENT
        for name in attendance_cols
    ]
    return reduce(operator.and_, present, ~excluded)


def filter_cohort(
    records: DataFrame,
    exclude_col: str = TRAINEE,
    attendance_cols: Sequence[str] = ATTENDANCE,
    measures: Sequence[str] = SCORES,
) -> DataFrame:
    """Return the non-trainees who attended all four tests, with their scores cast to numbers."""
    raw_measures = [
        name for name, dtype in records.dtypes if name in measures and dtype == "string"
    ]
    return cast_measures(
        records.filter(in_cohort(records, exclude_col, attendance_cols)), raw_measures
    )


def group_count() -> Column:
    """Return an aggregate that counts a group's rows, including those with null scores."""
    return F.expr(f"count(*) AS {HEAD_COUNT}")


def group_means(measures: Sequence[str] = SCORES) -> list[Column]:
    """Return a mean aggregate for each measure, ignoring nulls."""
    return [F.expr(f"avg(`{measure}`) AS `{measure}`") for measure in measures]


def with_composite_score(
    profile: DataFrame, measures: Sequence[str] = SCORES
) -> DataFrame:
    """Add the composite score, the mean of a group's means. It is null if any mean is null."""
    return profile.withColumn(COMPOSITE_SCORE, row_mean(measures))


def round_composite(profile: DataFrame) -> DataFrame:
    """Round the composite score to one decimal place, as shown in maps and rankings."""
    return profile.withColumn(COMPOSITE_SCORE, round_score(COMPOSITE_SCORE))


def drop_unscored(profile: DataFrame) -> DataFrame:
    """Drop rows with a null composite score."""
    return profile.filter(F.col(COMPOSITE_SCORE).isNotNull())


def build_group_profile(
    cohort: DataFrame, keys: Sequence[str], measures: Sequence[str] = SCORES
) -> DataFrame:
    """Compute the head count, means and composite score per group. Null keys form their own groups."""
    return with_composite_score(
        cohort.groupBy(*keys).agg(group_count(), *group_means(measures)), measures
    )


def build_city_profile(records: DataFrame) -> DataFrame:
    """Build the cohort's profile per (home city, home state)."""
    return build_group_profile(filter_cohort(records), [CITY, STATE])


def build_state_profile(records: DataFrame) -> DataFrame:
    """Build the cohort's profile per home state, weighting all candidates equally."""
    return build_group_profile(filter_cohort(records), [STATE])


def total_columns(measures: Sequence[str] = SCORES) -> list[str]:
    """Return the names of the additive columns produced by :func:`aggregate_score_totals`."""
    return [
        HEAD_COUNT,
        *(f"{prefix}_{measure}" for measure in measures for prefix in ("sum", "n")),
    ]


def aggregate_score_totals(
    cohort: DataFrame, keys: Sequence[str], measures: Sequence[str] = SCORES
) -> DataFrame:
    """Compute counts and sums per group. Unlike means, these are additive, so one scan serves every rollup."""
    agg_exprs = [
        F.expr(f"{agg_func}(`{measure}`) AS `{prefix}_{measure}`")
        for measure in measures
        for agg_func, prefix in (("sum", "sum"), ("count", "n"))
    ]
    return cohort.groupBy(*keys).agg(group_count(), *agg_exprs)


def aggregate_city_totals(records: DataFrame) -> DataFrame:
    """Compute the cohort's totals per (home city, home state)."""
    return aggregate_score_totals(filter_cohort(records), [CITY, STATE])


def _sum_exprs(measures: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in total_columns(measures)]


def merge_totals(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str] = SCORES
) -> DataFrame:
    """Roll up totals to one row per combination of ``keys``."""
    return totals.groupBy(*keys).agg(*_sum_exprs(measures))


def totals_to_profile(totals: DataFrame, measures: Sequence[str] = SCORES) -> DataFrame:
    """Convert each row of totals to a head count, means and composite score."""
    keys = [
        column for column in totals.columns if column not in total_columns(measures)
    ]
    means = [
        F.expr(f"try_divide(`sum_{name}`, `n_{name}`) AS `{name}`") for name in measures
    ]
    return with_composite_score(totals.select(*keys, HEAD_COUNT, *means), measures)


def build_level_profiles(
    totals: DataFrame,
    levels: Mapping[str, Sequence[str]],
    level_col: str,
    measures: Sequence[str] = SCORES,
) -> DataFrame:
    """Build profiles for several aggregation levels in one DataFrame, using grouping sets.

    ``levels`` maps each level's name, returned in ``level_col``, to its grouping keys. Keys outside a
    row's level are null.
    """
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))

    def compute_grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level
        )

    level_names = F.create_map(
        *[
            F.lit(item)
            for name, level in levels.items()
            for item in (compute_grouping_id(level), name)
        ]
    )
    grouped = totals.groupingSets([list(level) for level in levels.values()], *keys)
    merged = grouped.agg(
        level_names[F.grouping_id().cast("int")].alias(level_col), *_sum_exprs(measures)
    )
    return totals_to_profile(
        merged.select(level_col, *keys, *total_columns(measures)), measures
    )
