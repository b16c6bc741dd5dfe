"""Time-series analyses of visitor traffic in the released visit log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import traffic
from gatebook.sources.tables import read_visits_with_arrival, visits


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals, cancellations and no-shows by month and building, with all subtotals."""
    return traffic.attendance_rollup(visits(spark, data_dir))


def arrivals_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per gate by hour and weekday, for staff planning."""
    return traffic.arrivals_by_weekday_hour(read_visits_with_arrival(spark, data_dir))


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bookings and arrivals, with a 7-day moving average and 28-day distinct visitors."""
    return traffic.compute_daily_trend(visits(spark, data_dir))


def peak_booked_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently booked visitors per building and day."""
    return traffic.compute_peak_occupancy(visits(spark, data_dir))
