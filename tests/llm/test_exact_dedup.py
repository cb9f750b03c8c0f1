import hashlib
import re
from collections import Counter

import pytest

from scoreatlas.llm.bloom import MAX_WORDS, build_duplicate_filter
from scoreatlas.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    get_query_plan,
    collect_tuples,
    with_conflicting_columns,
)

ROWS = [
    *make_edge_case_rows(),
    *[(100 + n, "hot" if n % 3 == 0 else f"text {n // 2}") for n in range(300)],
    (7, "Hot"),
    (6, "hot "),
]


def reference_exact_dedup(rows):
    ids_by_text = {}
    for doc_id, text, *_ in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield text, (
                doc_id,
                ids[0],
                len(ids),
                rank == 0,
                hashlib.sha256(text.encode()).hexdigest(),
            )


@pytest.mark.parametrize("max_words", [1, MAX_WORDS])
def test_dedup_is_exact_regardless_of_bloom_filter_saturation(spark, max_words, capsys):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    result_df = find_duplicates(docs_df, max_words)
    deduped_df = drop_duplicates(docs_df, max_words)
    assert Counter(collect_tuples(result_df)) == Counter(
        row for _, row in reference_exact_dedup(ROWS)
    )
    assert deduped_df.schema == docs_df.schema
    expected = Counter(
        (row[0], text, CONFLICTING_COLUMNS)
        for text, row in reference_exact_dedup(ROWS)
        if row[3]
    )
    assert (
        Counter((row[0], row[1] or "", row[5:]) for row in collect_tuples(deduped_df))
        == expected
    )
    assert not re.search(
        "Python|Arrow",
        get_query_plan(result_df, capsys) + get_query_plan(deduped_df, capsys),
    )


def test_bloom_filter_flags_all_duplicates_and_most_unique_rows_skip_shuffle(
    spark, capsys
):
    hashes_df = spark.range(20_000).selectExpr(
        "id", "xxhash64(IF(id < 1000, id div 2, id)) AS hash"
    )
    candidates_df, unique_df = build_duplicate_filter(hashes_df).split(hashes_df)
    assert candidates_df.filter("id < 1000").count() == 1000
    assert candidates_df.count() == 20_000 - unique_df.count() < 1020
    assert "Exchange hashpartitioning" not in get_query_plan(unique_df, capsys)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_duplicates(make_documents_df(spark, []))) == []
