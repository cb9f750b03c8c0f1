"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage reads the full output of the previous one and is materialized as Parquet before the next begins. All
stages except the last preserve their input columns, and all return an empty result for empty input.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.llm.exact_dedup import drop_duplicates
from scoreatlas.llm.jaccard_join import drop_similar
from scoreatlas.llm.mixing import assign_round_robin_weights, mix_sources
from scoreatlas.llm.packing import pack_documents
from scoreatlas.llm.quality import filter_quality
from scoreatlas.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from scoreatlas.llm.tables import read_table
from scoreatlas.llm.tokens import get_tokenizer_path
from scoreatlas.session import build_session
from scoreatlas.storage.scratch import stage, workspace
from scoreatlas.storage.versions import publish_table, require_version


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality filter, which also drops null and empty texts. A null language or source is its own group."""
    return filter_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id. Null text is treated as empty."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per group of near-duplicates. Texts without words are always kept."""
    return drop_similar(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and empty texts, and return the segments with token ids and checksums."""
    packed_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Publish the packed corpus, clean up scratch data and print the output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder to publish the packed pieces in")
    args = parser.parse_args()
    spark = build_session("corpus_pipeline")
    with workspace(spark):
        publish_table(run(spark, args.data_dir), args.output)
    print(require_version(args.output).path)


if __name__ == "__main__":
    main()
