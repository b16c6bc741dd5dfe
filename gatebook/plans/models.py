"""Plans that train and apply models using the released visit log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.models import bookings, forecast, outliers, segments
from gatebook.models.bookings import BOOKING_COLUMNS
from gatebook.sources.tables import visit_feed, visits


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the no-show probability and actual outcome of each non-cancelled booking in the feed."""
    model = bookings.fit_no_shows(visits(spark, data_dir))
    labeled_df = _deduplicate_messages(
        bookings.label_no_shows(visit_feed(spark, data_dir)), "no_show"
    )
    return bookings.predict_no_shows(model, labeled_df).drop(*BOOKING_COLUMNS)


def lateness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted lateness of each arrival in the feed."""
    model = bookings.fit_lateness(visits(spark, data_dir))
    labeled_df = _deduplicate_messages(
        bookings.label_lateness(visit_feed(spark, data_dir)), "actual_minutes"
    )
    return bookings.predict_lateness(model, labeled_df).drop(*BOOKING_COLUMNS)


def daily_arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily arrivals forecast, holding out the last four weeks."""
    return forecast.backtest_daily_arrivals(visits(spark, data_dir))


def daily_arrivals_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily arrivals for the four weeks after the log ends."""
    return forecast.forecast_daily_arrivals(visits(spark, data_dir))


def visitee_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitees into five segments by visitor traffic profile."""
    return segments.visitee_segments(visits(spark, data_dir))


def unusual_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments whose hour, party size, duration or lead time is an outlier for their visitee."""
    return outliers.find_unusual_appointments(visits(spark, data_dir))


def _deduplicate_messages(messages: DataFrame, label_col: str) -> DataFrame:
    return messages.select("message_id", label_col, *BOOKING_COLUMNS).distinct()
