"""Visitor-level analyses: profiles, cohort retention, double bookings and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    months_between,
    struct,
)

from gatebook.analyses.rankings import count_normalized_visitors
from gatebook.analyses.records import arrivals
from gatebook.functions.measures import (
    appt_day,
    has_visitee,
    has_visitor,
    is_active_booking,
)
from gatebook.functions.times import truncate_to_month
from gatebook.operators.graph.components import connected_components
from gatebook.operators.intervals import count_new_overlaps, sweep_intervals
from gatebook.operators.joins import find_frequent_keys, skew_join
from gatebook.operators.rows import union_by_name, filter_without_pushdown
from gatebook.operators.spellings import find_one_edit_edges
from gatebook.schema import VISITEE, VISITOR
from gatebook.workspace import materialize


def visitor_profiles(visits: DataFrame) -> DataFrame:
    """Return each visitor's booking counts, date range, longest gap and most frequent visitee.

    Rows are pre-aggregated by visitor and day, which bounds each partition of the gap window by
    the number of calendar days.
    """
    named_visits = visits.filter(has_visitor())
    daily_stats = named_visits.groupBy(*VISITOR, appt_day()).agg(
        count("*").alias("bookings"),
        count("toa").alias("arrivals"),
        F.min("appt_start").alias("first_start"),
        F.max("appt_start").alias("last_start"),
    )
    top_visitee = F.min(struct(-col("count"), isnull("visitee_first_name"), *VISITEE))
    visitee_stats = (
        named_visits.filter(has_visitee())
        .groupBy(*VISITOR, *VISITEE)
        .count()
        .groupBy(*VISITOR)
        .agg(count("*").alias("visitees"), top_visitee.alias("usual"))
    )
    prev_appt_day = lag("appt_day").over(
        Window.partitionBy(*VISITOR).orderBy("appt_day")
    )
    return (
        union_by_name([daily_stats, visitee_stats])
        .withColumn("gap", datediff("appt_day", prev_appt_day))
        .groupBy(*VISITOR)
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("arrivals").alias("arrivals"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.max("gap").alias("longest_gap_days"),
            coalesce(F.max("visitees"), lit(0)).alias("visitees"),
            F.max("usual.visitee_first_name").alias("usual_first_name"),
            F.max("usual.visitee_last_name").alias("usual_last_name"),
        )
    )


def visitor_retention(visits: DataFrame) -> DataFrame:
    """Return the count and ``share`` of each first-arrival-month cohort retained in each month."""
    visitor_months = arrivals(visits.filter(has_visitor())).select(
        *VISITOR, truncate_to_month("toa").alias("month")
    )
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_month"))
    months_later = months_between("month", "cohort_month").cast("int")
    return (
        visitor_months.distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(*VISITOR)))
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("share", col("visitors") / col("cohort_size"))
    )


def double_booked_visitors(visits: DataFrame) -> DataFrame:
    """Find visitors with overlapping bookings on different appointments and count the conflicts.

    Pairs are counted without a self-join: a sweep line over each visitor's bookings counts all
    overlaps, and a second sweep counts those within the same appointment, which are subtracted.
    """
    identified_visits = visits.filter(has_visitor() & isnotnull("uin"))
    active_bookings = filter_without_pushdown(identified_visits, is_active_booking())
    bookings = active_bookings.select(
        *VISITOR, "uin", "appt_start", "appt_end"
    ).distinct()
    bookings = materialize(bookings, "bookings")
    repeat_visitors, bookings = find_frequent_keys(
        bookings, VISITOR, "visitor", "bookings"
    )
    bookings = materialize(bookings.drop(*VISITOR, "bookings"), "bookings")
    _, revised_bookings = find_frequent_keys(
        bookings, ["visitor", "uin"], "record", "versions"
    )

    def count_overlaps(
        intervals: DataFrame, group_cols: list[str], sign: int
    ) -> DataFrame:
        overlap_events = sweep_intervals(
            intervals, group_cols, "appt_start", "appt_end"
        ).filter("in_force > 1")
        return overlap_events.select(
            "visitor", "instant", (count_new_overlaps() * sign).alias("pairs")
        )

    conflicts = (
        count_overlaps(bookings, ["visitor"], 1)
        .union(count_overlaps(revised_bookings, ["record", "visitor"], -1))
        .groupBy("visitor", "instant")
        .agg(F.sum("pairs").alias("pairs"))
        .filter("pairs > 0")
        .groupBy("visitor")
        .agg(F.sum("pairs").alias("clashes"), F.min("instant").alias("first_clash"))
    )
    return repeat_visitors.join(conflicts, "visitor").drop("visitor")


def cluster_visitor_identities(visits: DataFrame) -> DataFrame:
    """Cluster normalized name variants that likely refer to the same visitor.

    Two variants share an edge if they differ only in last name, with an edit distance of one. Each
    connected component is a cluster, labelled with its most frequent last name.
    """
    name_variants = filter_without_pushdown(
        count_normalized_visitors(visits), isnotnull("first_name")
    ).select(
        *VISITOR,
        col("count").alias("row_count"),
        monotonically_increasing_id().alias("node")
    )
    name_variants = materialize(name_variants, "spellings")
    edges = find_one_edit_edges(
        name_variants, "node", "last_name", block=["first_name", "middle_initial"]
    )
    matched_variants = materialize(
        name_variants.join(connected_components(edges), "node"), "linked"
    )
    most_frequent = F.min(struct(-col("row_count"), "last_name"))
    clusters = matched_variants.groupBy("component").agg(
        most_frequent["last_name"].alias("cluster_last_name"),
        count("*").alias("cluster_size"),
        F.sum("row_count").alias("cluster_rows"),
    )
    singletons = name_variants.join(matched_variants, "node", "left_anti").selectExpr(
        "*",
        "last_name AS cluster_last_name",
        "1L AS cluster_size",
        "row_count AS cluster_rows",
    )
    clustered = union_by_name(
        [singletons, skew_join(matched_variants, clusters, ["component"])]
    )
    return clustered.drop("node", "component")
