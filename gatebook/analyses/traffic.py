"""Site traffic over time: attendance, peak hours, trends and occupancy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    grouping_id,
    hour,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    weekday,
    when,
)

from gatebook.analyses.records import arrivals
from gatebook.functions.measures import (
    appt_day,
    appt_month,
    has_visitor,
    is_active_booking,
    outcome,
)
from gatebook.operators.intervals import build_date_spine, sweep_intervals
from gatebook.operators.rows import values_df, union_by_name, filter_without_pushdown
from gatebook.schema import VISITOR
from gatebook.workspace import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
# Aggregation levels of a cube over (month, location), indexed by grouping ID.
_GROUPING_LEVELS = ("both", "month", "location", "total")
_MOVING_AVERAGE_DAYS = 7
_VISITOR_WINDOW_DAYS = 28


def attendance_rollup(visits: DataFrame) -> DataFrame:
    """Count arrivals, cancellations and no-shows by month and building, with all subtotals.

    ``no_show_rate`` is ``no_shows / (arrived + no_shows)``, so it excludes cancellations.
    """
    group_cols = ("appt_month", "meeting_location")
    counts = {
        "booked": F.count("*"),
        "arrived": count_if(col("outcome") == "arrived"),
        "cancelled": count_if(col("outcome") == "cancelled"),
        "no_shows": count_if(col("outcome") == "no_show"),
    }
    level = get(lit(list(_GROUPING_LEVELS)), grouping_id().cast("int"))
    cube = (
        visits.select(appt_month(), "meeting_location", outcome().alias("outcome"))
        .cube(*group_cols)
        .agg(
            level.alias("level"), *(count.alias(name) for name, count in counts.items())
        )
    )
    # A cube over empty input has no grand total row, so union in a placeholder.
    return (
        union_by_name([cube, values_df(visits.sparkSession, "level", ["total"])])
        .groupBy("level", *group_cols)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in counts))
        .withColumn("no_show_rate", expr("try_divide(no_shows, arrived + no_shows)"))
    )


def arrivals_by_weekday_hour(visits: DataFrame) -> DataFrame:
    """Pivot arrival counts into 24 hourly rows per gate, with one column per weekday."""
    hourly_counts = (
        arrivals(visits)
        .groupBy("poa", hour("toa").alias("hour"), weekday("toa").alias("weekday"))
        .count()
        .withColumn("arrival_hour", explode(sequence(lit(0), lit(23))))
    )
    return hourly_counts.groupBy("poa", "arrival_hour").agg(
        *(
            expr(
                f"sum(if(hour = arrival_hour AND weekday = {index}, count, 0)) AS {name}"
            )
            for index, name in enumerate(WEEKDAYS)
        )
    )


def count_daily_arrivals(visits: DataFrame) -> DataFrame:
    """Return a gap-filled ``arrived`` count per ``appt_day``, with ``first_day`` and ``last_day``.

    ``recorded`` is true if the log has at least one row for that day.
    """
    daily_counts = (
        _filter_with_start_time(visits)
        .groupBy(appt_day())
        .agg(F.count("toa").alias("arrived"))
    )
    daily_counts = materialize(daily_counts, "days")
    series = build_date_spine(daily_counts, "appt_day").join(
        daily_counts, "appt_day", "left"
    )
    return series.withColumn("recorded", isnotnull("arrived")).fillna({"arrived": 0})


def compute_daily_trend(visits: DataFrame) -> DataFrame:
    """Compute daily bookings and arrivals, a 7-day booking average and 28-day distinct visitors.

    The rolling distinct count is exact without collecting sets: each visitor-day counts for 28 days
    or until that visitor's next booked day, whichever comes first. That duration is its ``reach``.
    Only the totals per day and reach, at most 29 rows a day, are then exploded across the window.
    """
    day = col("appt_day")
    days_until_next = datediff(
        lead(day).over(Window.partitionBy(*VISITOR).orderBy(day)), day
    )
    days_counted = when(
        has_visitor(), least(days_until_next, lit(_VISITOR_WINDOW_DAYS))
    ).otherwise(0)
    totals = materialize(
        _filter_with_start_time(visits)
        .groupBy(*VISITOR, appt_day())
        .agg(F.count("*").alias("booked"), F.count("toa").alias("arrived"))
        .withColumn("reach", days_counted)
        .groupBy(day, "reach")
        .agg(
            F.sum("booked").alias("booked"),
            F.sum("arrived").alias("arrived"),
            F.count("*").alias("visitors"),
        ),
        "days",
    )
    exploded = totals.withColumn(
        "age", explode(sequence(lit(0), lit(_VISITOR_WINDOW_DAYS - 1)))
    )
    exploded = exploded.withColumn("appt_day", date_add(day, "age"))
    window_days_sql = (
        f"least({_MOVING_AVERAGE_DAYS}, datediff(appt_day, max(first_day)) + 1)"
    )
    return (
        build_date_spine(totals, "appt_day")
        .join(exploded, "appt_day", "left")
        .groupBy(day)
        .agg(
            expr("sum(if(age = 0, booked, 0)) AS booked"),
            expr("sum(if(age = 0, arrived, 0)) AS arrived"),
            expr(
                f"sum(if(age < {_MOVING_AVERAGE_DAYS}, booked, 0)) / {window_days_sql} AS booked_avg_7d"
            ),
            expr("sum(if(age < reach, visitors, 0)) AS visitors_28d"),
        )
    )


def compute_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Return the peak number of concurrent bookings per building and day, and when it occurred.

    Days on which no booking starts are omitted.
    """
    bookings = filter_without_pushdown(visits, is_active_booking())
    earliest_peak = F.min(struct(-col("in_force"), "instant"))
    return (
        sweep_intervals(bookings, ["meeting_location"], "appt_start", "appt_end")
        .groupBy("meeting_location", col("day").alias("appt_day"))
        .agg(
            F.sum("starts").alias("starts"),
            F.max("in_force").alias("peak"),
            earliest_peak["instant"].alias("peak_at"),
        )
        .filter(col("starts") > 0)
    )


def _filter_with_start_time(visits: DataFrame) -> DataFrame:
    return filter_without_pushdown(visits, isnotnull("appt_start"))
