"""Simple extracts of the released visit log for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gatebook.analyses import distributions, quality, rankings, records
from gatebook.analyses.reports import REPORT_COLUMNS
from gatebook.conventions import LENIENT, Convention
from gatebook.functions import measures, times
from gatebook.schema import (
    CALLER,
    RECORD_COLUMNS,
    TIME_COLUMNS,
    UPPER_HEADERS,
    VISITEE,
    VISITOR,
)
from gatebook.sources.tables import read_visits_with_arrival, visit_log, visits
from gatebook.workspace import cached, materialize


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the log, including duplicates."""
    return visit_log(spark, data_dir).agg(count("*").alias("row_count"))


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine typed columns used by the reports."""
    return visits(spark, data_dir).select(*REPORT_COLUMNS)


def report_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the report columns and count the non-null values in each."""
    with cached(report_columns(spark, data_dir)) as report_df:
        total_rows = lit(report_df.count()).cast("long")
        non_null_counts = report_df.agg(
            *(count(name).alias(name) for name in REPORT_COLUMNS)
        )
        return materialize(
            non_null_counts.withColumn("row_count", total_rows), "filled"
        )


def visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``outcome`` column (arrived, cancelled or no-show) to the typed log."""
    return visits(spark, data_dir).withColumn("outcome", measures.outcome())


def log_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop visitor names, caller names and badge numbers from the log."""
    return visit_log(spark, data_dir).drop(*VISITOR, *CALLER, "badge_number")


def log_under_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the record columns to the published file headers for CSV export."""
    return (
        visit_log(spark, data_dir).select(*RECORD_COLUMNS).toDF(*UPPER_HEADERS.values())
    )


def arrived_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that have an arrival time."""
    return records.arrivals(read_visits_with_arrival(spark, data_dir))


def bookings_of_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings to see POTUS, whether or not the visitor arrived."""
    return rankings.filter_by_visitee(visit_log(spark, data_dir))


def visitee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a non-null visitor last name for each visitee."""
    return rankings.count_visits(visit_log(spark, data_dir), VISITEE)


def visitee_counts_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each visitee with both a first and a last name."""
    return rankings.count_visits(visits(spark, data_dir, LENIENT), VISITEE, LENIENT)


def top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten callers by number of visitors booked."""
    return rankings.get_top_k(visit_log(spark, data_dir), CALLER)


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, max and min of lateness, duration and party size, one row per measure."""
    return distributions.summarize_measures(visits(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lateness, duration and party size histograms, with bin edges for plotting."""
    return distributions.compute_measure_histograms(visits(spark, data_dir))


def measure_histograms_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three measure histograms with right-closed bins, leaving the values unchanged."""
    return distributions.compute_measure_histograms(
        visits(spark, data_dir), Convention(closed="right")
    )


def auto_range_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50 evenly spaced bin edges over each measure's p1-p99 range, for reuse on other tables."""
    return distributions.compute_auto_range_edges(visits(spark, data_dir))


def times_in_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the six timestamp columns to epoch seconds, for tools without a timestamp type."""
    epoch_cols = (times.epoch_seconds(col(name)).alias(name) for name in TIME_COLUMNS)
    return visits(spark, data_dir).select("uin", "last_name", *epoch_cols)


def loose_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw arrival time with only its leniently parsed timestamp."""
    return quality.compare_arrival_time_parsing(visit_log(spark, data_dir)).drop("toa")


def wrapped_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lateness and duration in minutes modulo one day, as used by the lenient histograms."""
    deltas = records.compute_time_deltas(
        visits(spark, data_dir, Convention(ignore_meridiem=True))
    )
    return deltas.select("uin", "last_name", "lateness_wrapped", "duration_wrapped")
