"""Row-level views of the released visit log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import records
from gatebook.operators.rows import replicate_checked
from gatebook.sources.tables import (
    read_visits_with_arrival,
    visit_feed,
    visit_log,
    visits,
)


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return up to ``rows`` arbitrary rows, to inspect loaded data before analysis."""
    return visit_log(spark, data_dir).limit(rows)


def replicate_rows(
    spark: SparkSession, data_dir: str, multiplier: int = 5
) -> DataFrame:
    """Replicate each row ``multiplier`` times to build a larger input for load tests."""
    return replicate_checked(visit_log(spark, data_dir), multiplier)


def union_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the released log and the unreleased feed into one typed table."""
    return records.union_tables(
        log=visits(spark, data_dir), feed=visit_feed(spark, data_dir)
    )


def visits_of_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits to POTUS that have an arrival time."""
    return records.get_visitee_arrivals(read_visits_with_arrival(spark, data_dir))


def time_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's lateness and scheduled duration, both signed and modulo one day."""
    return records.compute_time_deltas(visits(spark, data_dir))


def latest_visit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each visitor and appointment."""
    return records.get_latest_records(visits(spark, data_dir))


def appointment_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each appointment's declared party size with its listed and arrived visitor counts."""
    return records.appointment_roster(visits(spark, data_dir))
