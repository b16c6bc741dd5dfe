"""Test that results stay correct when shuffle output is lost during a job."""

import threading
from contextlib import contextmanager

import pytest

from gatebook.plans.catalog import all_plans
from tests.comparison import assert_matches_sql, collect_rows, get_reference_sql


@contextmanager
def losing_shuffle_output(spark, every_seconds):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        delay = every_seconds
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay *= 1.2

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    "name", ["sort_by_count", "amendment_history", "double_booked_visitors"]
)
def test_row_numbering_and_salting_are_correct_after_recomputation(
    spark, data_root, name
):
    plan = all_plans()[name]
    data_dir = data_root / "sf0.01"
    with losing_shuffle_output(spark, every_seconds=0.5):
        result = plan(spark, str(data_dir))
        rows = collect_rows(result)
    assert_matches_sql(result.dtypes, rows, get_reference_sql(plan), data_dir)
