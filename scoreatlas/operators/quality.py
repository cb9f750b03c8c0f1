"""Data quality checks that report what casts, filters and joins would silently drop from raw candidate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scoreatlas.exam import (
    ABSENT,
    ANALYSIS_COLUMNS,
    ATTENDANCE,
    CANDIDATE_ID,
    CITY,
    EXPELLED,
    HEAD_COUNT,
    PRESENT,
    SCORES,
    STATE,
    TRAINEE,
)
from scoreatlas.functions.parsing import flag, number
from scoreatlas.operators.columns import cast_flags, cast_measures
from scoreatlas.operators.profiles import filter_cohort, group_count

# Maximum number of allowed codes per column to inline in the query plan; longer lists use a join.
MAX_INLINE_CODES = 100


def audit_cast_losses(
    records: DataFrame,
    flags: Sequence[str] = (TRAINEE,),
    measures: Sequence[str] = (*ATTENDANCE, *SCORES),
) -> DataFrame:
    """Count null, parsed and unparseable values per column, and report the most frequent unparseable value."""
    parsed = {column: flag(column) for column in flags} | {
        column: number(column) for column in measures
    }
    outcomes = [
        F.struct(
            F.isnull(column).alias("missing"),
            F.when(value.isNull(), F.col(column)).alias("lost"),
        ).alias(column)
        for column, value in parsed.items()
    ]
    unpivoted = records.select(*outcomes).unpivot(
        [], list(parsed), "column_name", "outcome"
    )
    counts = unpivoted.groupBy("column_name", "outcome.missing", "outcome.lost").count()
    audited_columns = records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(parsed)))
    )
    counts = counts.union(audited_columns.selectExpr("*", "true", "NULL", "0"))
    top_failure_sql = "min(IF(lost IS NULL, NULL, (-count AS fewest, lost)))"
    return counts.groupBy("column_name").agg(
        F.expr("sum(IF(missing, count, 0)) AS n_null"),
        F.expr("sum(IF(NOT missing AND lost IS NULL, count, 0)) AS n_parsed"),
        F.expr("sum(IF(lost IS NULL, 0, count)) AS n_lost"),
        F.expr(f"{top_failure_sql}.lost AS top_lost"),
        F.expr("max(IF(lost IS NULL, 0, count)) AS top_lost_count"),
    )


def build_cohort_funnel(
    records: DataFrame, keys: Sequence[str] = (STATE,)
) -> DataFrame:
    """Count each group's raw records by outcome: in the cohort, or the first matching exclusion reason."""
    attendance_sql = ", ".join(ATTENDANCE)
    outcome_sql = f"""CASE
        WHEN {TRAINEE} THEN 'trainee'
        WHEN {TRAINEE} IS NULL THEN 'unknown_flag'
        WHEN {EXPELLED} IN ({attendance_sql}) THEN 'expelled'
        WHEN {ABSENT} IN ({attendance_sql}) THEN 'absent'
        WHEN {" AND ".join(f"{column} = {PRESENT}" for column in ATTENDANCE)} THEN 'cohort'
        ELSE 'unknown_attendance'
    END"""
    outcomes = (
        "trainee",
        "unknown_flag",
        "expelled",
        "absent",
        "unknown_attendance",
        "cohort",
    )
    return (
        cast_measures(cast_flags(records), ATTENDANCE)
        .withColumn("fate", F.expr(outcome_sql))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.expr(f"count_if(fate = '{name}') AS n_{name}") for name in outcomes],
        )
        .withColumn("cohort_share", F.expr("n_cohort / n_rows"))
    )


def reconcile_join_keys(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Report, per city code on either side, whether joining the cohort to boundaries would drop or duplicate rows."""
    candidate_counts = filter_cohort(records).groupBy(CITY, STATE).agg(group_count())
    combined = candidate_counts.selectExpr(
        f"{CITY} AS city_code", "0L AS n_features", HEAD_COUNT, "1L AS n_states"
    ).union(cities.selectExpr("geocodigo", "1L", "0L", "0L"))
    sums = [F.sum(column).alias(column) for column in combined.columns[1:]]
    status_sql = f"""CASE
        WHEN n_features = 0 THEN 'no_boundary'
        WHEN {HEAD_COUNT} = 0 THEN 'no_candidates'
        WHEN n_states > 1 THEN 'several_states'
        WHEN n_features > 1 THEN 'several_features'
        ELSE 'ok'
    END"""
    key_counts = (
        combined.filter("city_code IS NOT NULL").groupBy("city_code").agg(*sums)
    )
    return key_counts.withColumn("status", F.expr(status_sql))


def find_duplicate_records(
    records: DataFrame,
    key: str = CANDIDATE_ID,
    compare_cols: Sequence[str] = ANALYSIS_COLUMNS,
) -> DataFrame:
    """Return duplicate keys with their record, file and version counts and their latest source file.

    ``records`` must have ``file_path`` and ``delivered_at``. Spark shuffles distinct counts by both key
    and value, so a skewed key is still distributed across all tasks.
    """
    key_counts = (
        records.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_path").alias("n_files"),
            F.count_distinct(F.struct(*compare_cols)).alias("n_versions"),
            F.expr("max((delivered_at, file_path)).file_path AS latest_file"),
        )
    )
    return key_counts.filter("n_records > 1")


def _collect_validation_rules(
    dictionary: DataFrame, columns: Sequence[str], max_inline_codes: int
) -> list[Row]:
    """Collect one rule per documented column: its first entry's ``kind`` and bounds, plus any ``codes`` to inline."""
    entries = dictionary.filter(F.col("column_name").isin(*columns))
    rules = entries.groupBy("column_name").agg(
        F.expr("min_by((kind, min_value, max_value), entry_id) AS first"),
        (F.count("code") <= max_inline_codes).alias("few"),
    )
    grouped = entries.join(rules, "column_name").groupBy("column_name", "first", "few")
    return (
        grouped.agg(F.expr("collect_set(IF(few, code, NULL)) AS codes"))
        .select("*", "first.*")
        .collect()
    )


def _build_rule_checks(
    records: DataFrame, rule: Row, dictionary: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the records with any temporary column the rule needs, and a predicate for each failure reason."""
    name = rule.column_name
    temp_col = f"_checked_{rule.column_name}"
    if rule.kind == "number":
        out_of_range = (F.col(temp_col) < F.lit(rule.min_value)) | (
            F.col(temp_col) > F.lit(rule.max_value)
        )
        return records.withColumn(temp_col, number(name)), {
            "not_a_number": F.isnull(temp_col),
            "out_of_range": out_of_range,
        }
    if rule.kind != "code":
        return records, {}
    if rule.few:
        return records, {
            "unknown_code": ~F.array_contains(
                F.lit(rule.codes).cast("array<string>"), F.col(name)
            )
        }
    codes = (
        dictionary.filter(F.col("column_name") == name)
        .select(F.col("code").alias(temp_col))
        .distinct()
    )
    return records.join(codes, F.col(name) == F.col(temp_col), "left"), {
        "unknown_code": F.isnull(temp_col)
    }


def with_validation_failures(
    records: DataFrame, dictionary: DataFrame, max_inline_codes: int = MAX_INLINE_CODES
) -> DataFrame:
    """Add ``failures``, a map from each string column that violates the data dictionary to the failure reason.

    The map is null for valid records. Null values always pass. Validation is a single projection, with
    no shuffle unless a code list is too long to inline.
    """
    string_cols = [name for name, dtype in records.dtypes if dtype == "string"]
    checked, failure_exprs = records, []
    for rule in sorted(
        _collect_validation_rules(dictionary, string_cols, max_inline_codes),
        key=lambda rule: rule.column_name,
    ):
        checked, checks = _build_rule_checks(checked, rule, dictionary)
        name = rule.column_name
        failure_exprs += [
            F.when(F.isnotnull(name) & failed, f"{name}\t{reason}")
            for reason, failed in checks.items()
        ]
    # concat_ws skips nulls and supports codegen; filtering an array would fall back to interpreted evaluation.
    with_failures = checked.select(
        *records.columns, F.concat_ws("\n", *failure_exprs).alias("failures")
    )
    return with_failures.withColumn(
        "failures", F.expr(r"str_to_map(nullif(failures, ''), '\n', '\t')")
    )
