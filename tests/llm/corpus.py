"""Small test corpora and reference implementations of the text processing rules. All text is synthetic."""

import os
import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreatlas.llm.tokens import get_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *"row hash word bits key lane draw rank cell size group counts kept copies place score length ids start".split(),
    *"node task copy shard toxic language weight origin text_sha256 n_words host path verdict digest".split(),
    "a.b",
)


def get_test_data_dir(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (id, text, language, source) tuples. Omitted trailing fields are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def collect_tuples(df, *columns):
    return [
        tuple(row.values())
        for row in (df.select(*columns) if columns else df).toArrow().to_pylist()
    ]


def random_text(seed, n_words, alphabet="abcdefghijklmnop"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, duplicates, and an id collision."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (None, random_text("nameless", 40), "en", "web"),
        (None, random_text("nameless", 40), None, "web"),
        (None, None, None, None),
        (5, random_text("twice", 60), "en", "web"),
        (5, random_text("twice", 60), "en", "web"),
        (5, random_text("other", 30), "fr", "books"),
        (-(2**63), random_text("long", 200_000), "en", "books"),
        (2**63 - 1, "x" * 30_000, "en", "web"),
        (8, "Été ÉTÉ 中文 😀 a\x00b <|endoftext|> it's\n\n  done.", "fr", "Web"),
        (9, "12 34 !!", "en", "web"),
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text, shingle_size=5):
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


@cache
def plain_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text, name, eos_id):
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
