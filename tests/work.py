"""Collect Spark I/O metrics for a block of code, including its eager actions and writes."""

import uuid
from collections import Counter
from collections.abc import Callable


def collect_io_metrics(spark, action: Callable[[], object]) -> Counter:
    """Run `action` and return I/O metrics summed over the stages it triggers.

    `scanned`, `sent` and `fetched` count input, shuffle write and shuffle read records.
    `sent_bytes` is the compressed shuffle write size.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, metrics = sc.statusTracker(), Counter()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            scanned=stage.inputRecords(),
            sent=stage.shuffleWriteRecords(),
            sent_bytes=stage.shuffleWriteBytes(),
            fetched=stage.shuffleReadRecords(),
        )
    return metrics
