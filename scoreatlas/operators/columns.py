"""Column casting and selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.exam import ANALYSIS_COLUMNS, ATTENDANCE, SCORES, SUBJECTS, TRAINEE
from scoreatlas.functions.parsing import flag, number


def cast_flags(records: DataFrame, columns: Sequence[str] = (TRAINEE,)) -> DataFrame:
    """Cast string columns to booleans, replacing the originals."""
    return records.withColumns({column: flag(column) for column in columns})


def cast_measures(
    records: DataFrame, columns: Sequence[str] = (*ATTENDANCE, *SCORES)
) -> DataFrame:
    """Cast string columns to doubles, replacing the originals."""
    return records.withColumns({column: number(column) for column in columns})


def cast_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast join keys to strings so that they are never compared numerically."""
    return df.withColumns({column: F.col(column).cast("string") for column in columns})


def select_columns(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in ``keep``, followed by the twelve analysis columns."""
    return records.select(*keep, *ANALYSIS_COLUMNS)


def select_positions(df: DataFrame, n_columns: int) -> DataFrame:
    """Select the first ``n_columns`` columns by position."""
    return df.select(
        *[df[position] for position in range(min(n_columns, len(df.columns)))]
    )


def select_typed_columns(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the twelve analysis columns from raw records, casting the flag and nine numeric columns."""
    return cast_measures(cast_flags(select_columns(records, keep)))


def unpivot_scores(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot to one row per non-null score, with columns ``keys``, ``subject`` and ``value_col``."""
    # Unlike unpivot, explode preserves the input partitioning in the query plan.
    scores = df.select(
        *keys, F.posexplode(F.array(*SCORES)).alias("subject", value_col)
    )
    return scores.withColumn("subject", F.lit(list(SUBJECTS))[F.col("subject")]).filter(
        F.col(value_col).isNotNull()
    )


def decode_labels(
    df: DataFrame, data_dictionary: DataFrame, label_mapping: Mapping[str, str]
) -> DataFrame:
    """Add labels for coded columns from the data dictionary, defaulting to ``unknown``.

    ``label_mapping`` maps each new label column to its code column. Duplicate entries for a code are resolved
    by the lowest ``entry_id``.
    """
    for label_col, code_col in label_mapping.items():
        entries = data_dictionary.filter(F.col("column_name") == code_col)
        lookup = entries.groupBy(F.col("code").alias(code_col)).agg(
            F.min_by("code_label", "entry_id").alias(label_col)
        )
        df = df.join(lookup, code_col, "left")
    return df.fillna("unknown", list(label_mapping))
