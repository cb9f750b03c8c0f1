"""Running totals and ranks within groups of any size.

A window partitioned by group would sort a whole country, or its largest city, in one task. To avoid
this skew, rows are range-partitioned evenly by (group, order). Windows run within each partition,
and only groups that span a partition boundary need a correction from other partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreatlas.storage.scratch import stage


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _window_sums(
    measures: Mapping[str, Column], by: Sequence[str], order: Sequence[Column | str]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    sums = {}
    for suffix, frame_end in (("before", -1), ("total", Window.unboundedFollowing)):
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        sums |= {
            f"{name}_{suffix}": F.coalesce(F.sum(value).over(frame), F.lit(0))
            for name, value in measures.items()
        }
    return sums


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each named measure's sum over the group's preceding rows and over the whole group.

    The new columns are ``<name>_before`` and ``<name>_total``. The default measure is a row count
    named ``rows``. ``order`` should uniquely identify rows within a group.
    """
    measures = measures or {"rows": F.lit(1)}
    # Range bounds are sampled, so materialise the result to give both branches the same partitioning.
    staged = stage(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    # Assign one range per task. Hash partitioning by range id would give some tasks several and others none.
    n_partitions = max(
        len(staged.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = staged.repartitionById(n_partitions, "_range")

    local_sums = _window_sums(measures, ["_range", *by], order)
    # This window spans a whole group, but processes only one subtotal row per range.
    global_sums = _window_sums(
        {name: F.col(f"_{name}") for name in measures}, by, ["_range"]
    )
    subtotals = staged.groupBy("_range", *by).agg(
        *[F.sum(value).alias(f"_{name}") for name, value in measures.items()]
    )
    corrections = subtotals.select(
        "_range",
        *by,
        F.struct(*[value.alias(name) for name, value in global_sums.items()]).alias(
            "_across"
        ),
        F.count("*").over(Window.partitionBy(*by)).alias("_n_ranges"),
    ).filter("_n_ranges > 1")

    # Only a partition's first and last groups can span a boundary, so at most two rows per partition are broadcast.
    joined = join_null_safe(
        repartitioned.withColumns(local_sums),
        F.broadcast(corrections),
        ["_range", *by],
        "left",
    )
    corrected_sums = [
        F.expr(expression)
        for name in measures
        for expression in (
            f"{name}_before + coalesce(_across.{name}_before, 0) AS {name}_before",
            f"coalesce(_across.{name}_total, {name}_total) AS {name}_total",
        )
    ]
    return joined.select(*df.columns, *corrected_sums)


def value_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Count ``rows`` per group and distinct value, adding ``rows_before`` (in ascending order) and ``rows_total``."""
    counts = df.groupBy(*by, value_col).agg(F.count("*").alias("rows"))
    return with_running_totals(counts, by, [value_col], {"rows": F.col("rows")})


def rank_within(
    df: DataFrame, value_col: str, scopes: Mapping[str, str | None]
) -> DataFrame:
    """Rank rows by descending ``value_col`` in several scopes. Ties share a rank and leave a gap.

    ``scopes`` maps a name to its grouping column, or to ``None`` for a global ranking. Each scope adds
    ``<name>_rank`` and ``<name>_share_below``, which are null where its grouping column is null. Ranks
    are computed on distinct values, which are far fewer than rows, and joined back. ``df`` is read
    twice, so stage it first if it is expensive to compute.
    """
    group_exprs = {
        scope: F.col(key).cast("string") if key else F.lit("")
        for scope, key in scopes.items()
    }
    memberships = df.select(
        value_col, *[group.alias(scope) for scope, group in group_exprs.items()]
    )
    counts = value_counts(
        memberships.unpivot(value_col, list(scopes), "_scope", "_group").dropna(),
        ["_scope", "_group"],
        value_col,
    )
    for scope, key in scopes.items():
        ranks = counts.filter(F.col("_scope") == scope).select(
            *([F.col("_group").alias(key)] if key else []),
            value_col,
            F.expr(f"rows_total - rows_before - rows + 1 AS {scope}_rank"),
            F.expr(f"rows_before / rows_total AS {scope}_share_below"),
        )
        # Staging gives Spark size statistics, so it can broadcast a coarse scope's ranks instead of shuffling df.
        df = df.join(stage(ranks), [key, value_col] if key else [value_col], "left")
    return df


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
