"""Fault injection helpers that simulate executor loss in a local Spark session."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from tests.support.compare import assert_same_rows, collect_rows


def _simulate_executor_loss(sc):
    """Unregister all shuffle outputs and kill the running tasks, forcing Spark to recompute both."""
    scala_sc = sc._jsc.sc()
    scala_sc.dagScheduler().workerRemoved(
        "worker", scala_sc.env().blockManager().blockManagerId().host(), "lost"
    )
    next_task_id = scala_sc.taskScheduler().nextTaskId()
    for task_id in range(max(next_task_id - sc.defaultParallelism, 0), next_task_id):
        scala_sc.killTaskAttempt(task_id, False, "lost")


@contextmanager
def losing_machines(spark):
    """Simulate executor loss once per job, when a stage has both completed and active tasks. Yield the affected job IDs."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_failures():
        while not stop_event.wait(0.005):
            stages = filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            )
            unaffected_jobs = set(tracker.getActiveJobsIds()) - affected_jobs
            if unaffected_jobs and any(
                stage.numCompletedTasks and stage.numActiveTasks for stage in stages
            ):
                affected_jobs.update(unaffected_jobs)
                _simulate_executor_loss(spark.sparkContext)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


def assert_survives_executor_loss(spark, query, data_dir):
    """Assert that executor loss does not change a query's rows. AQE coalescing is off so small stages keep multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    baseline_rows = collect_rows(query(session, data_dir))
    with losing_machines(session) as affected_jobs:
        recovered_rows = collect_rows(query(session, data_dir))
    assert affected_jobs and baseline_rows
    assert_same_rows(recovered_rows, baseline_rows)
