import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoreatlas.llm import queries, queries_sql
from tests.llm.corpus import get_test_data_dir, reference_token_ids, collect_tuples
from tests.llm.test_packing import sequence_lengths
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_stored_rows,
)


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
    ],
    ids=["urls", "duplicates"],
)
def test_query_matches_reference_sql(spark, query, statement):
    assert_matches_sql(
        query(spark, get_test_data_dir()), statement, get_test_data_dir()
    )


def test_packed_chunks_have_correct_checksums_and_under_one_percent_padding(spark):
    ids = {
        row["doc_id"]: reference_token_ids(row["text"], "word_bpe_49k.json", 1)
        for row in read_stored_rows(get_test_data_dir(), "documents")
    }
    chunks = collect_rows(queries.packed_pieces(spark, get_test_data_dir()))
    for chunk in chunks:
        assert chunk["ids_crc32"] == checksum(
            ids[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
    lengths = sequence_lengths(chunks, 2048)
    assert sum(lengths) == sum(map(len, ids.values())) > 0.99 * 2048 * len(lengths)


def test_stored_tokens_have_correct_offsets_and_checksums(spark):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(get_test_data_dir("sf0.001"), "documents")
    )
    encoded = [reference_token_ids(text, "byte_bpe_50k.json", 0) for _, text in docs]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, _), offset, ids in zip(docs, offsets, encoded)
    ]
    assert (
        sorted(
            collect_tuples(queries.stored_tokens(spark, get_test_data_dir("sf0.001")))
        )
        == expected
    )


@pytest.mark.parametrize("query", [queries.document_languages, queries.toxicity_scores])
def test_no_leakage_from_held_out_labels_or_source_column(spark, tmp_path, query):
    for name, corrupted_label in (
        ("documents", {"lang": "xx"}),
        ("labels", {"toxic": 1}),
    ):
        rows = [
            row | {"source": "same"}
            for row in read_stored_rows(get_test_data_dir(), name)
        ]
        rows = [
            (
                row | corrupted_label
                if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
                else row
            )
            for row in rows
        ]
        schema = pq.read_schema(f"{get_test_data_dir()}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    assert_same_rows(
        collect_rows(query(spark, str(tmp_path))),
        collect_rows(query(spark, get_test_data_dir())),
    )
