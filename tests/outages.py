"""Simulate worker loss to verify that recomputation does not change a job's result."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from tests.support import settings

_POLL_SECONDS = 0.005


@contextmanager
def losing_workers(spark: SparkSession) -> Iterator[None]:
    """Simulate losing the worker that holds all shuffle output whenever polling finds a partially complete job.

    Output written by the job's completed tasks is kept, while the remaining tasks must read recomputed input. Each
    job is disrupted at most once, because Spark aborts a stage after four consecutive failures. Raises
    AssertionError if no job was disrupted.
    """
    sc = spark.sparkContext
    disrupted_jobs = set()
    stop_event = Event()
    tracker = sc.statusTracker()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def is_partially_complete(job_id: int) -> bool:
        stages = filter(
            None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        return any(0 < stage.numCompletedTasks < stage.numTasks for stage in stages)

    def inject_worker_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            active_jobs = tracker.getActiveJobsIds()
            if disrupted_jobs.isdisjoint(active_jobs) and any(
                map(is_partially_complete, active_jobs)
            ):
                disrupted_jobs.update(active_jobs)
                scheduler.workerRemoved("worker", host, "lost on purpose")

    # Use more tasks than cores so that some start reading only after the worker is lost.
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(2 * sc.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_wave_conf), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert disrupted_jobs, "no job ran long enough to lose a worker"
