"""Score distributions and correlations. Inputs are cohort rows with typed scores."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from scoreatlas.exam import SCORES, STATE, SUBJECTS
from scoreatlas.operators.columns import unpivot_scores
from scoreatlas.operators.partitions import has_hot_key, get_shuffle_partitions
from scoreatlas.operators.ranking import with_running_totals
from scoreatlas.storage.scratch import stage

PERCENTILES = (10, 25, 50, 75, 90, 99)

_SCOPE_EXPR = f"IF(grouping({STATE}) = 1, 'country', 'state') AS scope"


def _group_by_state_and_country(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    return df.groupingSets([[STATE, *keys], list(keys)], STATE, *keys)


def _cumulative_counts_across_partitions(
    cohort: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``rows``, ``rows_before`` and the group totals for each distinct score, per group and subject."""
    group_cols = [*keys, "subject"]
    counts = (
        unpivot_scores(cohort, keys, "score")
        .groupBy(*group_cols, "score")
        .agg(F.count("*").alias("rows"))
    )
    return with_running_totals(
        counts,
        group_cols,
        ["score"],
        {"rows": F.col("rows"), "points": F.expr("rows * score")},
    )


def _cumulative_counts_within_partitions(
    cohort: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Compute cumulative counts for groups that fit in a partition, shuffling once before unpivoting the scores."""
    group_window = Window.partitionBy(*keys, "subject")
    score_window = group_window.orderBy("score")
    ranked = unpivot_scores(
        cohort.repartition(num_partitions, *keys), keys, "score"
    ).withColumns(
        {
            "rows_before": F.rank().over(score_window) - 1,
            "place": F.row_number().over(score_window),
            "next_score": F.lead("score").over(score_window),
        }
    )
    counts = ranked.filter("next_score IS DISTINCT FROM score").withColumn(
        "rows", F.expr("place - rows_before")
    )
    return counts.withColumns(
        {
            "rows_total": F.sum("rows").over(group_window),
            "points_total": F.expr("sum(rows * score)").over(group_window),
        }
    )


def _aggregate_score_stats(
    cumulative_counts: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    def interpolate_percentile(percent: int) -> Column:
        rank = f"{percent / 100}D * (rows_total - 1)"
        lower, upper = (
            f"max(IF(rows_before <= {func}({rank}), score, NULL))"
            for func in ("floor", "ceil")
        )
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank})) AS p{percent}"
        )

    sum_of_squares = (
        "IF(count(*) = 1, 0, sum(rows * pow(score - points_total / rows_total, 2)))"
    )
    std_dev = f"sqrt(try_divide({sum_of_squares}, sum(rows) - 1))"
    return cumulative_counts.groupBy(*group_cols).agg(
        F.expr("sum(rows) AS n_scores"),
        F.expr("max(points_total / rows_total) AS mean_score"),
        F.expr(f"{std_dev} AS std_dev"),
        F.expr(f"{std_dev} / sqrt(sum(rows)) AS std_error"),
        *map(interpolate_percentile, percentiles),
    )


def summarise_scores(
    cohort: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute the count, mean, standard deviation, standard error and exact percentiles per group and subject.

    Percentiles come from cumulative counts of the distinct scores. A group with more than one partition's share of
    the rows is never collected in one task. The cohort is scanned three times, so stage it first if it is expensive.
    """
    # Scale up the partition count because each record expands to one row per subject after the shuffle.
    num_partitions = get_shuffle_partitions(cohort.sparkSession) * len(SUBJECTS)
    is_hot = has_hot_key(cohort, keys, num_partitions)
    group_cols = [*keys, "subject"]
    hot_counts = _cumulative_counts_across_partitions(cohort.filter(is_hot), keys)
    other_counts = _cumulative_counts_within_partitions(
        cohort.filter(~is_hot), keys, num_partitions
    )
    return _aggregate_score_stats(hot_counts, group_cols, percentiles).unionByName(
        _aggregate_score_stats(other_counts, group_cols, percentiles)
    )


def compute_score_histogram(
    cohort: DataFrame, keys: Sequence[str], bin_width: float = 20.0
) -> DataFrame:
    """Return ``bin_start``, ``n_scores`` and ``cumulative_share`` per group, subject and non-empty bin."""
    nearest_edge = f"rint(score / {bin_width}D) * {bin_width}D"
    bin_start = F.expr(
        f"{nearest_edge} - IF({nearest_edge} > score, {bin_width}D, 0) + 0D AS bin_start"
    )
    bins = (
        unpivot_scores(cohort, keys, "score")
        .groupBy(*keys, "subject", bin_start)
        .agg(F.count("*").alias("n_scores"))
    )
    group_window = Window.partitionBy(*keys, "subject")
    share = F.sum("n_scores").over(group_window.orderBy("bin_start")) / F.sum(
        "n_scores"
    ).over(group_window)
    return bins.withColumn("cumulative_share", share)


def compute_subject_correlations(cohort: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each subject pair, per state and overall, using rows with both scores."""
    subject_pairs = list(combinations(SUBJECTS, 2))
    pair_structs = ", ".join(
        f"({i} AS pair, {a} AS a, {b} AS b)"
        for i, (a, b) in enumerate(combinations(SCORES, 2))
    )
    score_pairs = cohort.selectExpr(STATE, f"inline(array({pair_structs}))")
    # Merging partial moments gives a constant column a tiny nonzero variance, so compare min and max instead.
    has_variance = " AND ".join(
        f"min(nvl2({y}, {x}, NULL)) < max(nvl2({y}, {x}, NULL))"
        for x, y in ("ab", "ba")
    )
    pearson = "try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b)))"
    correlations = _group_by_state_and_country(score_pairs, ["pair"]).agg(
        F.expr(_SCOPE_EXPR),
        F.expr("count(a, b) AS n_pairs"),
        F.expr(f"IF({has_variance}, {pearson}, NULL) AS correlation"),
    )
    subject_cols = [
        F.lit(list(names))[F.col("pair")].alias(f"subject_{x}")
        for x, names in zip("ab", zip(*subject_pairs))
    ]
    return correlations.select("scope", STATE, *subject_cols, "n_pairs", "correlation")


def approx_score_quantiles(
    cohort: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Estimate each subject's percentiles per state and overall, with relative rank error at most 1 / ``accuracy``."""
    probabilities = [percent / 100 for percent in percentiles]
    sketches = [
        F.struct(
            F.count(score).alias("n"),
            F.percentile_approx(score, probabilities, accuracy).alias("scores"),
        ).alias(score)
        for score in SCORES
    ]
    summary = unpivot_scores(
        _group_by_state_and_country(cohort).agg(F.expr(_SCOPE_EXPR), *sketches),
        ["scope", STATE],
        "sketch",
    )
    return summary.select(
        "*", F.posexplode("sketch.scores").alias("i", "score")
    ).select(
        "scope",
        STATE,
        "subject",
        F.lit(list(percentiles))[F.col("i")].alias("pct"),
        F.expr("sketch.n AS n_scores"),
        "score",
    )


def approx_distinct_counts(
    records: DataFrame, columns: Mapping[str, str], precision_bits: int = 14
) -> DataFrame:
    """Return ``n_rows`` and approximate distinct counts per state and overall.

    ``columns`` maps output names to input columns. Overall counts merge the per-state HyperLogLog sketches.
    The relative standard error is about 2 ^ (-``precision_bits`` / 2).
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketches = [
        F.expr(
            f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {precision_bits}) AS {name}"
        )
        for name, column in columns.items()
    ]
    states = stage(records.groupBy(STATE).agg(F.count("*").alias("n_rows"), *sketches))
    merged_sketches = [F.hll_union_agg(name).alias(name) for name in columns]
    country = states.agg(
        F.lit("country").alias("scope"),
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *merged_sketches,
    )
    combined = states.withColumn("scope", F.lit("state")).unionByName(
        country, allowMissingColumns=True
    )
    return combined.select(
        "scope",
        STATE,
        "n_rows",
        *[F.hll_sketch_estimate(name).alias(name) for name in columns],
    )


def stratified_sample(
    population: DataFrame,
    strata: Sequence[str],
    key: str,
    sampling_interval: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly 1 / ``sampling_interval`` of each stratum, rounded up, and add ``stratum_size`` and ``weight``.

    Rows are selected in order of a seeded hash of their unique ``key``, so the sample is independent
    of the storage layout and deterministic across task retries.
    """
    ranked = with_running_totals(
        population.withColumn("_lot", F.xxhash64(F.lit(seed), key)),
        strata,
        ["_lot", key],
    )
    sample_size = f"((rows_total + {sampling_interval - 1}) DIV {sampling_interval})"
    return ranked.filter(f"rows_before < {sample_size}").select(
        *population.columns,
        F.expr("rows_total AS stratum_size"),
        F.expr(f"rows_total / {sample_size} AS weight"),
    )
