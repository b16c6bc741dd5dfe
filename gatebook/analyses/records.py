"""Record-level views: unions, derived measures, deduplication and rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, isnotnull, lit, struct

from gatebook.analyses.rankings import DEFAULT_VISITEE, filter_by_visitee
from gatebook.functions import measures
from gatebook.functions.measures import has_visitor
from gatebook.functions.times import epoch_seconds
from gatebook.operators.rows import union_by_position, filter_without_pushdown
from gatebook.schema import RECORD_COLUMNS, RECORD_KEY, VISITOR

# Sort columns that determine the latest version of a record, in order of precedence.
VERSION_ORDER = ("last_entry", "toa", "appt_start", "appt_end", "total_people")


def union_tables(**tables: DataFrame) -> DataFrame:
    """Union the typed tables, keeping duplicates. ``origin`` holds each table's keyword name."""
    return union_by_position(
        [
            table.select(lit(origin), *RECORD_COLUMNS)
            for origin, table in tables.items()
        ],
        ["origin", *RECORD_COLUMNS],
    )


def arrivals(visits: DataFrame) -> DataFrame:
    """Return the rows with a non-null arrival time."""
    return filter_without_pushdown(visits, isnotnull("toa"))


def get_visitee_arrivals(
    visits: DataFrame, visitee: str = DEFAULT_VISITEE
) -> DataFrame:
    """Return the visitor, location and times of arrivals for visitees with the given last name."""
    return arrivals(filter_by_visitee(visits, visitee)).select(
        *VISITOR, "uin", "meeting_location", "appt_start", "toa"
    )


def compute_time_deltas(visits: DataFrame) -> DataFrame:
    """Compute each row's lateness and duration in seconds, minutes, and minutes modulo one day."""
    return visits.select(
        "uin",
        "last_name",
        epoch_seconds(col("appt_start")).alias("start_epoch"),
        measures.lateness_seconds().alias("lateness_seconds"),
        measures.lateness_minutes().alias("lateness_minutes"),
        measures.lateness_minutes(wrap_day=True).alias("lateness_wrapped"),
        measures.duration_seconds().alias("duration_seconds"),
        measures.duration_minutes().alias("duration_minutes"),
        measures.duration_minutes(wrap_day=True).alias("duration_wrapped"),
    )


def get_latest_records(visits: DataFrame) -> DataFrame:
    """Return the latest record version and the row count for each visitor and appointment.

    Uses a max aggregate rather than a window so that duplicates are combined before the shuffle.
    Rows with a null appointment number cannot be matched and are dropped.
    """
    return (
        visits.filter(isnotnull("uin"))
        .groupBy(*RECORD_KEY)
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("latest"), count("*").alias("row_count")
        )
        .select(*RECORD_KEY, "latest.*", "row_count")
    )


def appointment_roster(visits: DataFrame) -> DataFrame:
    """Return one row per appointment with ``declared``, ``listed`` and ``arrived`` headcounts."""
    visitor_stats = (
        visits.filter(isnotnull("uin"))
        .groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("row_count"),
            F.max("total_people").alias("declared"),
            F.min("appt_start").alias("appt_start"),
            F.min("toa").alias("first_arrival"),
            F.max("toa").alias("last_arrival"),
            every(isnotnull("appt_cancel")).alias("cancelled"),
        )
    )
    return visitor_stats.groupBy("uin").agg(
        F.sum("row_count").alias("row_count"),
        count("last_name").alias("listed"),
        count_if(has_visitor() & isnotnull("first_arrival")).alias("arrived"),
        F.max("declared").alias("declared"),
        (F.max("declared") - count("last_name")).alias("unlisted"),
        F.min("appt_start").alias("appt_start"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        every("cancelled").alias("cancelled"),
    )
