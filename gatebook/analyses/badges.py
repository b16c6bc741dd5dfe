"""Badge assignment intervals and conflict detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnotnull, to_date, when

from gatebook.functions.measures import has_visitor
from gatebook.functions.times import gate_time
from gatebook.operators.intervals import count_overlapping
from gatebook.operators.rows import union_by_name, filter_without_pushdown
from gatebook.schema import VISITOR
from gatebook.workspace import materialize


def get_badge_assignments(*raw_tables: DataFrame) -> DataFrame:
    """Return the assignment interval for each distinct badge, visitor and arrival time.

    Badge numbers without a digit are ignored. An assignment ends at the latest departure time, or
    at midnight if no departure follows the arrival.
    """
    key_columns = ["badge_number", *VISITOR]
    rows = union_by_name(
        table.select(*key_columns, "toa", "tod") for table in raw_tables
    )
    rows = rows.filter(
        has_visitor() & isnotnull("toa") & col("badge_number").rlike("[0-9]")
    )
    parsed_rows = rows.withColumns(
        {"held_from": gate_time("toa"), "left": gate_time("tod")}
    )
    midnight = date_add(to_date("held_from"), 1).cast("timestamp_ntz")
    held_until = when(F.max("left") > col("held_from"), F.max("left")).otherwise(
        midnight
    )
    assignments = filter_without_pushdown(parsed_rows, isnotnull("held_from")).groupBy(
        *key_columns, "held_from"
    )
    return assignments.agg(held_until.alias("held_until"))


def badge_conflicts(*raw_tables: DataFrame) -> DataFrame:
    """Return assignments that overlap another visitor's assignment of the same badge.

    ``conflicts`` is the badge's overlap count minus the visitor's own, which avoids a self-join.
    """
    assignments = materialize(get_badge_assignments(*raw_tables), "holdings")
    interval_columns = ("held_from", "held_until")
    overlaps = count_overlapping(
        assignments, ["badge_number"], *interval_columns, "all"
    ).filter("`all` > 1")
    overlaps = materialize(overlaps, "shared")
    overlap_counts = count_overlapping(
        overlaps, ["badge_number", *VISITOR], *interval_columns, "own"
    )
    conflicts = (col("all") - col("own")).alias("conflicts")
    return overlap_counts.select(*assignments.columns, conflicts).filter(
        "conflicts > 0"
    )
