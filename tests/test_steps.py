"""Tests for running job steps concurrently."""

from pathlib import Path
from threading import Barrier

import pytest

from scoreatlas.jobs.steps import run_concurrently
from scoreatlas.storage.scratch import new_scratch_path, workspace


def test_steps_run_concurrently_and_inherit_workspace_and_local_properties(spark):
    start_barrier = Barrier(2, timeout=30)

    def get_thread_context():
        return Path(
            new_scratch_path(spark, "table")
        ).parent, spark.sparkContext.getLocalProperty("owner")

    def step():
        start_barrier.wait()
        return get_thread_context()

    spark.sparkContext.setLocalProperty("owner", "nightly")
    with workspace(spark):
        assert run_concurrently(spark, step, step) == [get_thread_context()] * 2


def test_step_error_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
