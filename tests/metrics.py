"""Collect input and shuffle task metrics for Spark jobs."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_METRICS = ("inputRecords", "shuffleWriteRecords", "shuffleWriteBytes")


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with metric totals for all jobs in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    # Spark evicts skipped stages from the status store first. They ran no tasks, so ignore them.
    for stage in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        attempt = jvm_sc.statusStore().lastStageAttempt(stage)
        totals.update({name: getattr(attempt, name)() for name in _METRICS})
