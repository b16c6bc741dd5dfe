"""Plans for summary statistics, histograms and percentiles of the released visit log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import distributions
from gatebook.analyses.distributions import (
    DURATION_BINS,
    LATENESS_BINS,
    PARTY_SIZE_BINS,
    with_closed_side,
)
from gatebook.conventions import LENIENT
from gatebook.sources.tables import read_visits_with_arrival, visit_log, visits


def lateness_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum lateness in seconds."""
    return distributions.lateness_stats(read_visits_with_arrival(spark, data_dir))


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum scheduled duration in seconds."""
    return distributions.duration_stats(visits(spark, data_dir))


def party_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum declared party size."""
    return distributions.party_size_stats(visit_log(spark, data_dir))


def lateness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of lateness, from 80 minutes early to 120 minutes late."""
    return distributions.lateness_histogram(read_visits_with_arrival(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scheduled duration, up to 20 hours."""
    return distributions.duration_histogram(visits(spark, data_dir))


def party_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of declared party size, up to 200 people."""
    return distributions.party_size_histogram(visit_log(spark, data_dir))


def lateness_histogram_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of lateness modulo one day, ignoring AM/PM, with right-closed bins."""
    arrivals_df = read_visits_with_arrival(spark, data_dir, LENIENT)
    return distributions.lateness_histogram(arrivals_df, convention=LENIENT)


def duration_histogram_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scheduled duration modulo one day, with right-closed bins."""
    return distributions.duration_histogram(visits(spark, data_dir), convention=LENIENT)


def duration_histogram_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scheduled duration modulo one day.

    Uses the lateness bins for finer resolution on short appointments.
    """
    return distributions.duration_histogram(
        visits(spark, data_dir), LATENESS_BINS, LENIENT
    )


def party_size_histogram_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of declared party size with right-closed bins, which exclude size zero."""
    return distributions.party_size_histogram(
        visit_log(spark, data_dir), convention=LENIENT
    )


def party_size_per_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of declared party size, counting each appointment once."""
    return distributions.appointment_party_size_histogram(visit_log(spark, data_dir))


def booking_lead_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of booking lead time for each access type."""
    return distributions.booking_lead_time_histogram(visits(spark, data_dir))


def histogram_auto_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lateness, duration and party size histograms, each from its 1st to 99th percentile."""
    return distributions.compute_auto_range_histograms(visits(spark, data_dir))


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its right-closed duration and party size bins."""
    bins = (
        with_closed_side(bins, LENIENT) for bins in (DURATION_BINS, PARTY_SIZE_BINS)
    )
    return distributions.add_bin_columns(visits(spark, data_dir), *bins).select(
        "uin",
        "last_name",
        "duration_minutes",
        "duration_bin",
        "total_people",
        "party_bin",
    )


def measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of lateness, duration and party size."""
    return distributions.measure_percentiles(visits(spark, data_dir))


def lateness_by_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitee's lateness statistics, median and share of late visitors."""
    return distributions.lateness_by_visitee(visits(spark, data_dir))


def stay_length_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual, rather than scheduled, stay durations for each building."""
    return distributions.summarize_stay_durations(visits(spark, data_dir))
