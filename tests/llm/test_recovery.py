"""Check that operators that assign row numbers or write files are safe under task retries."""

import pyarrow.parquet as pq
import pytest

from scoreatlas.llm import queries
from tests.llm.corpus import get_test_data_dir
from tests.support.failures import assert_survives_executor_loss

N_FILES = 8


@pytest.fixture(scope="module")
def dealt_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dealt")
    for name in ("documents.parquet", "pages.parquet"):
        table = pq.read_table(f"{get_test_data_dir('sf0.001')}/{name}")
        (data_dir / name).mkdir()
        for file_index in range(N_FILES):
            pq.write_table(
                table[file_index::N_FILES], data_dir / name / f"{file_index}.parquet"
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.exact_duplicates,
        queries.similar_documents,
        queries.source_mix,
        queries.packed_pieces,
        queries.stored_tokens,
    ],
)
def test_executor_loss_does_not_change_results(spark, dealt_tables, query):
    assert_survives_executor_loss(spark, query, dealt_tables)
