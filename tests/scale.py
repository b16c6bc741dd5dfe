"""Helpers for forcing large-scale code paths on small data and inspecting plans and metrics."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from gatebook.session import session_settings
from tests.comparison import get_physical_plan


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force shuffled, salted joins and disable partition coalescing within the context."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr("gatebook.operators.joins.ROWS_PER_LANE", 3)
        patch.setattr("gatebook.operators.overlap.SELF_JOIN_LANE", 3)
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context, in order."""
    plans = []
    original_write = ClassicDataFrame.write.fget

    def capture_write(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "write", property(capture_write))
        yield plans


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the local session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of file rows plus cached batches it reads."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions quickly evict skipped stages. They read nothing, so ignore them.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )
