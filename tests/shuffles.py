"""Measure the shuffle writes of a block of code using the session's in-memory metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def track_shuffle_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    shuffle_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    shuffle_bytes += [
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]
