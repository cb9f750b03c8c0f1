"""URL allowlist and blocklist matching on hashed URL expressions, using only built-in Spark functions.

Each URL is expanded into *URL expressions*: combinations of a host suffix and a path prefix, limited to the host
depths and path lengths found in the rules. These are equi-joined to the rules on a short SHA-256 prefix.
Candidate matches are verified against the full digest, and the longest matching rule takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.llm.skew import join_lookup
from scoreatlas.storage.scratch import stage

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for :func:`evaluate_urls` from a small list of (verdict, host, path) tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower()).alias("host")


def _digest(host: Column | str, path: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _hash_rules(rules_df: DataFrame) -> DataFrame:
    invalid_verdict_error = F.raise_error(
        F.concat(F.lit("A rule's verdict must be allow or block, not "), "verdict")
    )
    verdict = F.when(
        F.col("verdict").isin("allow", "block"), F.col("verdict")
    ).otherwise(invalid_verdict_error)
    deduplicated_df = (
        rules_df.dropna(subset=["verdict", "host"])
        .groupBy(
            _lowercase_host(F.col("host")), F.coalesce("path", F.lit("")).alias("path")
        )
        .agg(F.max(verdict).alias("verdict"))
    )
    return stage(deduplicated_df.withColumn("rule_digest", _digest("host", "path")))


def _url_expression_digests(rules_df: DataFrame) -> Column:
    """Return the digests of a URL's expressions.

    Their count is bounded by the rules' distinct host depths and path lengths, regardless of URL length.
    """
    path_length = F.length("path")
    rule_stats = rules_df.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(path_length),
        F.collect_set(F.when(~F.col("path").endswith("/"), path_length)),
    ).first()
    host_depths, prefix_lengths, non_directory_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in rule_stats
    )

    def is_candidate_length(n: Column) -> Column:
        return (F.substring("path", n, 1) == "/") | (
            (n <= path_length) & F.array_contains(non_directory_lengths, n)
        )

    host_suffixes = F.array_distinct(
        F.transform(
            host_depths,
            lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
        )
    )
    path_prefixes = F.transform(
        F.filter(prefix_lengths, is_candidate_length), lambda n: F.left("path", n)
    )
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda host: F.transform(path_prefixes, lambda path: _digest(host, path)),
        )
    )


def evaluate_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    key: str = "page_id",
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's ``key``, the ``host`` and ``path`` of its ``url``, and the matched ``rule`` and ``verdict``.

    ``rules_df`` has ``verdict`` (allow or block), ``host`` and ``path`` columns, and may be of any size. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The rule with the longest
    combined host and path wins; ties prefer block over allow, then the last rule in code point order. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path follows,
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Rules with a null verdict or host
    are ignored, and a rule without a path matches every path. Null keys and duplicate rows are evaluated
    normally, extra columns are ignored, and empty input produces empty output.
    """
    rules_df = _hash_rules(rules_df)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    # Count duplicate rows per task and restore them at the end, so a heavily duplicated row does not cause skew.
    urls_df = pages_df.select(
        F.col(key).alias("key"),
        _lowercase_host(host),
        path.alias("path"),
        F.spark_partition_id().alias("task"),
    )
    # Append a null digest as a sentinel for the input row, whether or not any rule matches.
    probes_df = urls_df.withColumn(
        "digest",
        F.explode(
            F.array_append(
                _url_expression_digests(rules_df), F.lit(None).cast("binary")
            )
        ),
    )

    rule = F.concat("host", "path")
    lookup_df = rules_df.select(
        F.substring("rule_digest", 1, prefix_bytes).alias("prefix"),
        "rule_digest",
        F.struct(F.length(rule), "verdict", rule.alias("rule")).alias("ruling"),
    )
    probes_df = probes_df.withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    candidates_df = join_lookup(
        probes_df, lookup_df, "prefix", F.xxhash64("key", "host", "path"), "left"
    )
    verdicts_df = candidates_df.groupBy(*urls_df.columns).agg(
        F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("ruling"))).alias(
            "ruling"
        ),
        F.count_if(F.isnull("digest")).alias("n_rows"),
    )
    return verdicts_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        F.col("key").alias(key),
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", F.lit(default)).alias("verdict"),
    )
