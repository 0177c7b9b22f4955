"""Test helper that collects shuffle, task and broadcast metrics for the Spark jobs in a code block."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with `shuffled` bytes and the counts of `tasks` and `broadcasts`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()
    jobs = tracker.getJobIdsForGroup(job_group)
    assert jobs
    metrics["broadcasts"] = sum(
        "broadcast exchange" in status_store.job(job).jobTags().toString()
        for job in jobs
    )
    stages = {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    metrics["tasks"] = sum(
        tracker.getStageInfo(stage).numCompletedTasks for stage in stages
    )
    metrics["shuffled"] = sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )
