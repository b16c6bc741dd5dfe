"""Streaming plans that replay the stored feed in batches, restarting the job after each batch."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.sources.tables import read_visits_with_arrival, visit_feed
from gatebook.streaming.backfill import backfill_rows
from gatebook.streaming.feed import (
    ArrivalWaves,
    FeedJob,
    FirstTimeVisitors,
    HourlyArrivals,
    LatenessHistogram,
    TopPairs,
)
from gatebook.workspace import new_scratch_path


def stream_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitor-visitee pairs in the feed."""
    return _run_stream_job(TopPairs, spark, data_dir)


def stream_lateness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lateness histogram of the feed."""
    return _run_stream_job(LatenessHistogram, spark, data_dir)


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed arrivals per gate and hour, updating past hours with late-arriving messages."""
    return _run_stream_job(HourlyArrivals, spark, data_dir)


def stream_party_arrival_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each party's arrivals, starting a new session after a gap of over 15 minutes."""
    return _run_stream_job(ArrivalWaves, spark, data_dir)


def stream_first_time_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors with an arrival in the feed but none in the released log."""
    return _run_stream_job(
        FirstTimeVisitors,
        spark,
        data_dir,
        released=read_visits_with_arrival(spark, data_dir),
    )


def _run_stream_job(
    kind: type[FeedJob], spark: SparkSession, data_dir: str, **inputs: DataFrame
) -> DataFrame:
    work_dir = new_scratch_path(spark, "feed")
    job = kind(spark, work_dir, **inputs)
    backfill_rows(
        visit_feed(spark, data_dir).select("message_id", *job.reads),
        work_dir,
        job.start,
    )
    return job.result()
