"""Collect per-stage shuffle write metrics from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[ShuffleMetrics]]:
    """Yield a list that is populated on exit with the shuffle rows and bytes written by each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffles = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffles
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]
    stage_metrics = [
        ShuffleMetrics(stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in stages
    ]
    shuffles += [shuffle for shuffle in stage_metrics if shuffle.rows]
