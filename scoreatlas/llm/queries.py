"""Queries that run each operator with its production settings on a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreatlas.llm.exact_dedup import find_duplicates
from scoreatlas.llm.jaccard_join import find_similar
from scoreatlas.llm.language_id import fit_languages, identify_languages
from scoreatlas.llm.mixing import assign_round_robin_weights, plan_mix
from scoreatlas.llm.packing import pack_documents
from scoreatlas.llm.quality import evaluate_quality
from scoreatlas.llm.tables import read_table
from scoreatlas.llm.token_store import write_token_store
from scoreatlas.llm.tokens import get_tokenizer_path
from scoreatlas.llm.toxicity import fit_toxicity, score_toxicity
from scoreatlas.llm.url_filter import evaluate_urls, create_rule_table
from scoreatlas.storage.scratch import new_scratch_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
TOXIC_SCORE = 0.7
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0


def _is_held_out() -> Column:
    """Flag the third of documents held out from training to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return evaluate_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC32 checksum."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    return piece_checksums(
        pack_documents(
            docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "rejected"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs,
        fit_toxicity(
            docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
        ),
    )
    return scored.select(
        "doc_id",
        _is_held_out(),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read each one back through its index and shards."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = output or new_scratch_path(spark, "tokens")
    store = write_token_store(
        docs,
        store_dir,
        get_tokenizer_path(STORE_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    return store.lookup(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links within that cluster."""
    return find_similar(read_table(spark, data_dir, "documents"))
