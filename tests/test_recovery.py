"""Tests that jobs which number rows or write files are safe under task retries."""

import os

import pytest

from scoreatlas.plans import files, maps, rankings
from tests.support.failures import assert_survives_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        rankings.candidate_ranks,
        files.extract_archives,
        files.ingest_microdata,
        maps.vector_tiles,
    ],
)
def test_executor_loss_does_not_change_results(spark, query):
    assert_survives_executor_loss(
        spark, query, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    )
