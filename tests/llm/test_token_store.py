from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreatlas.llm import perfect_hash
from scoreatlas.llm.token_store import open_token_store, write_token_store
from scoreatlas.llm.tokens import get_tokenizer_path
from scoreatlas.storage.filesystem import get_uri_path
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
    collect_tuples,
    unpack_token_ids,
    with_conflicting_columns,
)

VOCABULARY = "byte_bpe_50k.json"


def assert_minimal_perfect_hash(keys):
    displacements = perfect_hash.build_displacements(keys)[
        perfect_hash.get_buckets(keys, len(keys))
    ]
    assert np.array_equal(
        np.sort(perfect_hash.get_slots(keys, displacements, len(keys))),
        np.arange(len(keys)),
    )


@settings(deadline=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_hash_function_is_minimal_and_perfect(keys):
    assert_minimal_perfect_hash(np.array(list(keys)))


def test_perfect_hash_handles_full_partition_of_consecutive_keys_and_rejects_duplicates():
    assert_minimal_perfect_hash(np.arange(500_000))
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.build_displacements(np.array([1, 2, 1]))


@pytest.fixture
def many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_through_shards_and_index(
    spark, tmp_path, many_shards, end_id, id_type
):
    rows = [
        *make_edge_case_rows(),
        *[(1000 - 3 * n, random_text(n, n % 30)) for n in range(200)],
        *[(500, "again")] * 100,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    write_token_store(docs_df, str(tmp_path), get_tokenizer_path(VOCABULARY), end_id)
    store = open_token_store(str(tmp_path))

    rows = collect_tuples(
        docs_df.orderBy("doc_id", F.expr("xxhash64(coalesce(text, ''))")),
        "doc_id",
        "text",
    )
    encoded = [reference_token_ids(row[1], VOCABULARY, end_id) for row in rows]
    keys = [
        (row[0], [other[0] for other in rows[:i]].count(row[0]))
        for i, row in enumerate(rows)
    ]
    shards = sorted(Path(get_uri_path(store.path), "shards").iterdir())
    assert len(shards) > 1
    stored_ids = np.concatenate([np.fromfile(shard, id_type) for shard in shards])
    assert stored_ids.tolist() == [token_id for ids in encoded for token_id in ids]

    actual = sorted(
        collect_tuples(
            store.lookup(store.keys(spark)),
            "start",
            "doc_id",
            "copy",
            "n_tokens",
            "ids",
        )
    )
    offsets = accumulate(map(len, encoded), initial=0)
    assert [(*row[:4], unpack_token_ids(row[4])) for row in actual] == [
        (offset, *key, len(ids), ids)
        for offset, key, ids in zip(offsets, keys, encoded)
    ]
    assert [store.get(*key).tolist() for key in keys] == encoded

    assert (
        all(store.get(doc_id) is None for doc_id in (0, 4, *range(2000, 2200)))
        and store.get(9, copy=1) is None
    )
    lookup_keys_df = spark.createDataFrame(
        [(997,), (997,), (998,), (403,)], "doc_id bigint"
    )
    ids_by_doc = {
        doc_id: unpack_token_ids(packed_ids)
        for doc_id, packed_ids in collect_tuples(
            store.lookup(lookup_keys_df), "doc_id", "ids"
        )
    }
    assert ids_by_doc == {
        doc_id: encoded[keys.index((doc_id, 0))] for doc_id in (997, 403)
    }


def test_empty_store_overwrites_existing_store(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, [(1, "a")]),
        str(tmp_path),
        get_tokenizer_path(VOCABULARY),
        0,
    )
    store = write_token_store(
        make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(VOCABULARY), 0
    )
    assert store.get(1) is None and collect_tuples(store.keys(spark)) == []
    assert collect_tuples(store.lookup(make_documents_df(spark, [(1, "a")]))) == []
