"""Derived columns and predicates for typed visit records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, isnull, to_date, when

from gatebook.functions.times import minutes_between, truncate_to_month, seconds_between


def lateness_seconds() -> Column:
    """Return the seconds from appointment start to arrival; negative for early arrivals."""
    return seconds_between(col("appt_start"), col("toa"))


def lateness_minutes(wrap_day: bool = False) -> Column:
    return minutes_between(col("appt_start"), col("toa"), wrap_day)


def duration_seconds() -> Column:
    """Return the scheduled duration of the appointment in seconds."""
    return seconds_between(col("appt_start"), col("appt_end"))


def duration_minutes(wrap_day: bool = False) -> Column:
    return minutes_between(col("appt_start"), col("appt_end"), wrap_day)


def lead_hours() -> Column:
    """Return the lead time in hours from booking to appointment start."""
    return seconds_between(col("appt_made"), col("appt_start")) / 3600


def appt_day() -> Column:
    return to_date("appt_start").alias("appt_day")


def appt_month() -> Column:
    return truncate_to_month("appt_start").alias("appt_month")


def has_visitor() -> Column:
    """Check that the visitor has a last name; the other name columns may be null."""
    return isnotnull("last_name")


def has_visitee() -> Column:
    return isnotnull("visitee_last_name")


def is_active_booking() -> Column:
    """Check that the appointment has a positive duration and was not cancelled."""
    return (col("appt_start") < col("appt_end")) & isnull("appt_cancel")


def outcome() -> Column:
    """Classify a visit as ``arrived``, ``cancelled`` or ``no_show``, in that order of precedence."""
    return (
        when(isnotnull("toa"), "arrived")
        .when(isnotnull("appt_cancel"), "cancelled")
        .otherwise("no_show")
    )
