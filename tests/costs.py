"""Helpers for measuring shuffle writes."""

import uuid


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the total shuffle bytes written by its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_rows(spark, action):
    """Run `action` and return the total shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )
