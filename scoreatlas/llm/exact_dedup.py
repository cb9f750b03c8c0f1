"""Exact deduplication by two-pass Bloom filtering, using only Spark expressions.

The first pass builds a filter of potentially duplicated text hashes. In the second, rows that miss the filter
are unique and skip the shuffle; only the remaining candidates are shuffled and compared by SHA-256. The filter has at
most ``max_words`` words. A more saturated filter shuffles more unique rows but does not affect the result.

Texts are compared byte for byte, with null treated as an empty string. Exactly one row is retained per distinct
text: the one with the largest ``doc_id``. Null ids rank lowest, and ties are broken arbitrarily.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreatlas.llm.bloom import MAX_WORDS, build_duplicate_filter
from scoreatlas.llm.skew import join_salted
from scoreatlas.llm.tables import doc_id, row_struct
from scoreatlas.operators.ranking import top_k_per_group
from scoreatlas.storage.scratch import stage


def _hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("hash")


def _digest(text_col: str) -> Column:
    return F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("text_sha256")


def find_duplicates(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Return a duplicate report with one row per document, scanning the texts only once.

    The columns are ``doc_id``, ``keep_id`` (the retained row's id), ``group_size``, ``kept`` and ``text_sha256``.
    Identical rows count as duplicates, other input columns are ignored, and empty input gives an empty result.
    """
    # Materialize the generated row ids so that they distinguish identical rows consistently across reads.
    row_id = F.monotonically_increasing_id().alias("serial")
    fingerprints_df = stage(
        docs.select(doc_id(), _hash("text"), _digest("text"), row_id)
    )
    candidates_df, unique_df = build_duplicate_filter(fingerprints_df, max_words).split(
        fingerprints_df
    )

    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "serial")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    resolved_df = join_salted(
        candidates_df, groups_df, "text_sha256", F.xxhash64("serial")
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
        "text_sha256",
    )
    return resolved_df.union(
        unique_df.selectExpr("doc_id", "doc_id", "1L", "true", "text_sha256")
    )


def drop_duplicates(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Deduplicate documents by text, preserving all columns. Each task shuffles at most one row per distinct text."""
    hashed_df = docs.select(row_struct(), _hash("text"))
    candidates_df, unique_df = build_duplicate_filter(hashed_df, max_words).split(
        hashed_df
    )
    deduplicated_df = top_k_per_group(
        candidates_df.select("row", _digest("row.text")),
        ["text_sha256"],
        [F.desc("row.doc_id")],
        1,
    )
    return deduplicated_df.select("row").union(unique_df.select("row")).select("row.*")
