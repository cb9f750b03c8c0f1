"""Empirical Bayes means: smaller groups are shrunk more strongly towards the overall mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreatlas.storage.scratch import stage


def compute_shrunken_means(df: DataFrame, value_col: str, key: str) -> DataFrame:
    """Return ``n_rows``, ``raw_mean``, the raw mean's ``weight`` and ``shrunken_mean`` for each non-null ``key``.

    Within-group and between-group variances are estimated by the method of moments. If the between-group
    estimate is undefined or not positive, every weight is 0.
    """
    group_stats = stage(
        df.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.count(value_col).alias("n_rows"),
            F.avg(value_col).alias("raw_mean"),
            F.var_pop(value_col).alias("variance"),
        )
        .filter("n_rows > 0")
    )
    within_variance = "try_divide(sum(n_rows * variance), sum(n_rows) - count(*))"
    prior = group_stats.selectExpr(f"""struct(
            sum(n_rows * raw_mean) / sum(n_rows) AS mean,
            {within_variance} AS within,
            var_samp(raw_mean) - {within_variance} * avg(1 / n_rows) AS among)""")
    weight = "IF(prior.among > 0, prior.among / (prior.among + prior.within / n_rows), 0) AS weight"
    return group_stats.withColumn("prior", prior.scalar()).selectExpr(
        key,
        "n_rows",
        "raw_mean",
        weight,
        "prior.mean + weight * (raw_mean - prior.mean) AS shrunken_mean",
    )
