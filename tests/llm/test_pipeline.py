from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_every_id_is_packed_once, sequence_lengths
from tests.support.compare import collect_rows


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch, capsys):
    clean_rows = [
        (n, random_text(n, 100), "en", "large" if n < 50 else "small")
        for n in range(60)
    ]
    low_quality_rows = [
        (100, "too short", "en", "small"),
        (101, random_text(101, 100).replace(" ", "### "), "en", "small"),
    ]
    duplicate_rows = [
        (200, clean_rows[50][1], "en", "small"),
        (201, apply_random_edits(clean_rows[51][1], 0, 1), "en", "small"),
    ]
    rows = [
        dict(zip(DOCUMENT_SCHEMA.names, row))
        for row in clean_rows + low_quality_rows + duplicate_rows
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )

    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "packed")]
    )
    corpus_pipeline.main()
    chunks = collect_rows(spark.read.parquet(capsys.readouterr().out.splitlines()[-1]))
    copy_counts = Counter(chunk["doc_id"] for chunk in chunks if chunk["start"] == 0)
    # The small source would get two thirds of the 6,000 words, but is capped at three times its 1,000 words.
    assert {
        doc_id: n for doc_id, n in copy_counts.items() if doc_id >= 50
    } == dict.fromkeys([*range(51, 60), 200], 3)
    assert [n for doc_id, n in copy_counts.items() if doc_id < 50] == [1] * 30
    texts = {row["doc_id"]: row["text"] for row in rows}
    assert_every_id_is_packed_once(
        chunks, [(doc_id, texts[doc_id]) for doc_id in copy_counts.elements()]
    )
    assert min(sequence_lengths(chunks, 2048)[:-1]) >= 0.98 * 2048


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, step):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    result_df = step(spark, docs_df, "")
    empty_result_df = step(
        spark, with_conflicting_columns(make_documents_df(spark, [])), ""
    )
    assert (
        collect_rows(result_df)
        and not collect_rows(empty_result_df)
        and result_df.dtypes == empty_result_df.dtypes
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
