"""Blocked Bloom filters stored as DataFrames of 64-bit words, built and probed using only Spark expressions.

Each hash selects one word and one bit in each half of that word, so probing takes a single broadcast join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreatlas.storage.scratch import stage

# Only non-zero words are stored, so unused capacity takes no extra space.
BITS_PER_ROW = 256
# Broadcast size limit: 32 MiB of bits, enough for 16 million hashes at a 2% false positive rate.
MAX_WORDS = 1 << 22

_BIT_INDEX_EXPRS = (
    "CAST(hash & 31 AS int)",
    "CAST(32 + (shiftright(hash, 5) & 31) AS int)",
)


def _word_index(n_words: int) -> Column:
    return F.expr(f"shiftright(hash, 10) & {n_words - 1}").alias("word")


def _required_word_count(n_rows: int) -> int:
    return 1 << (n_rows * BITS_PER_ROW // 64).bit_length()


class BloomFilter(NamedTuple):
    """A Bloom filter stored as its non-zero words. ``n_words`` is a power of two."""

    words: DataFrame
    n_words: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``hash`` into possible matches and definite misses (including nulls), without a shuffle."""
        probed_df = df.withColumn("word", _word_index(self.n_words)).join(
            F.broadcast(self.words), "word", "left"
        )
        might_contain = F.expr(
            " AND ".join(
                f"getbit(coalesce(bits, 0), {bit}) <=> 1" for bit in _BIT_INDEX_EXPRS
            )
        )
        return probed_df.filter(might_contain).select(df.columns), probed_df.filter(
            ~might_contain
        ).select(df.columns)


def _explode_bit_positions(df: DataFrame, n_words: int) -> DataFrame:
    return df.select(
        _word_index(n_words),
        F.explode(F.array(*map(F.expr, _BIT_INDEX_EXPRS))).alias("bit"),
    )


def _fold_into_filter(bit_positions_df: DataFrame, n_words: int) -> BloomFilter:
    """Fold bit positions into a possibly smaller filter. This can add false positives but never false negatives."""
    words_df = bit_positions_df.groupBy((F.col("word") % n_words).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, bit)) AS bits")
    )
    return BloomFilter(stage(words_df), n_words)


def build_bloom_filter(df: DataFrame, max_words: int = MAX_WORDS) -> BloomFilter:
    """Build a Bloom filter of all values in the ``hash`` column."""
    n_words = min(_required_word_count(df.count()), 1 << max_words.bit_length() - 1)
    return _fold_into_filter(_explode_bit_positions(df, n_words), n_words)


def build_duplicate_filter(df: DataFrame, max_words: int = MAX_WORDS) -> BloomFilter:
    """Build a Bloom filter of the ``hash`` values that occur more than once.

    A distributed counting filter, sized to the input, finds the bits that are set at least twice.
    Only partial counts are shuffled, so a hash's shuffle cost does not depend on its frequency within a partition.
    """
    n_words = _required_word_count(df.count())
    repeated_bits_df = (
        _explode_bit_positions(df, n_words)
        .groupBy("word", "bit")
        .count()
        .filter("count > 1")
    )
    return _fold_into_filter(
        repeated_bits_df, min(n_words, 1 << max_words.bit_length() - 1)
    )
