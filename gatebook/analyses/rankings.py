"""Rankings of visitors and visitees by visit count.

All bookings are counted, including duplicates, cancellations and no-shows, and names are matched
exactly. Under the standard convention, null names are valid grouping keys and ``count`` is the
number of rows with a non-null visitor last name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, isnotnull

from gatebook.conventions import STANDARD, Convention
from gatebook.functions.measures import appt_month, has_visitor
from gatebook.functions.text import normalize_name
from gatebook.operators.joins import join_null_safe
from gatebook.operators.numbering import number_rows
from gatebook.operators.ranking import (
    count_complete_keys,
    count_non_null,
    rank_order,
    top_k,
    top_k_per_group,
)
from gatebook.operators.rows import filter_without_pushdown
from gatebook.schema import VISITEE, VISITOR

DEFAULT_TOP_K = 10
DEFAULT_VISITEE = "POTUS"

# Name columns for each ranking, in output and tie-breaking order.
VISITOR_NAME_COLUMNS = ("first_name", "last_name", "middle_initial")
PAIR_NAME_COLUMNS = (*VISITOR, *VISITEE)


def count_visits(
    visits: DataFrame, key_columns: Sequence[str], convention: Convention = STANDARD
) -> DataFrame:
    """Count visits per key, returning ``(*key_columns, count)``."""
    if convention.complete_names:
        return count_complete_keys(visits, key_columns)
    return count_non_null(visits, key_columns, "last_name")


def get_top_k(
    visits: DataFrame,
    key_columns: Sequence[str],
    k: int = DEFAULT_TOP_K,
    convention: Convention = STANDARD,
) -> DataFrame:
    """Return the ``k`` most frequent value combinations of ``key_columns``."""
    return top_k(count_visits(visits, key_columns, convention), key_columns, k)


def top_visitors(
    visits: DataFrame, k: int = DEFAULT_TOP_K, convention: Convention = STANDARD
) -> DataFrame:
    """The most frequent visitors."""
    return get_top_k(visits, VISITOR_NAME_COLUMNS, k, convention)


def top_visitees(
    visits: DataFrame, k: int = DEFAULT_TOP_K, convention: Convention = STANDARD
) -> DataFrame:
    """Return the ``k`` most visited people."""
    return get_top_k(visits, VISITEE, k, convention)


def top_pairs(
    visits: DataFrame, k: int = DEFAULT_TOP_K, convention: Convention = STANDARD
) -> DataFrame:
    """Return the ``k`` most frequent visitor-visitee pairs."""
    return get_top_k(visits, PAIR_NAME_COLUMNS, k, convention)


def filter_by_visitee(visits: DataFrame, visitee: str = DEFAULT_VISITEE) -> DataFrame:
    """Return the rows whose visitee last name exactly matches ``visitee``."""
    return visits.filter(col("visitee_last_name") == visitee)


def top_visitors_of(
    visits: DataFrame,
    visitee: str = DEFAULT_VISITEE,
    k: int = DEFAULT_TOP_K,
    convention: Convention = STANDARD,
) -> DataFrame:
    """Return the ``k`` most frequent visitors of visitees with the given last name."""
    return get_top_k(filter_by_visitee(visits, visitee), VISITOR, k, convention)


def top_visitors_per_visitee(visits: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` visitors for each visitee, with their rank in ``place``."""
    top_rows = top_k_per_group(
        count_visits(visits, PAIR_NAME_COLUMNS), VISITEE, rank_order(VISITOR), k
    )
    return top_rows.select(*VISITEE, "place", *VISITOR, "count")


def count_normalized_visitors(visits: DataFrame) -> DataFrame:
    """Count rows and distinct ``spellings`` per visitor after normalizing case and whitespace.

    Rows are pre-aggregated by spelling, so each distinct spelling is normalized only once.
    """
    spelling_counts = (
        visits.filter(has_visitor()).groupBy(*VISITOR_NAME_COLUMNS).count()
    )
    normalized_counts = spelling_counts.withColumns(
        {name: normalize_name(name) for name in VISITOR_NAME_COLUMNS}
    )
    return (
        filter_without_pushdown(normalized_counts, has_visitor())
        .groupBy(*VISITOR_NAME_COLUMNS)
        .agg(F.sum("count").alias("count"), count("*").alias("spellings"))
    )


def top_visitors_normalized(visits: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most frequent visitors after normalizing case and whitespace in names."""
    return top_k(count_normalized_visitors(visits), VISITOR_NAME_COLUMNS, k)


def rank_visitors(visits: DataFrame) -> DataFrame:
    """Return each visitor's rank in ``place``. ``row_count`` includes rows with no last name."""
    counts = visits.groupBy(*VISITOR_NAME_COLUMNS).agg(
        count("last_name").alias("count"), count("*").alias("row_count")
    )
    return number_rows(counts, rank_order(VISITOR_NAME_COLUMNS), "place").select(
        "place", *counts.columns
    )


def monthly_top_visitees(visits: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each month's top ``k`` visitees with their ``share`` of visits and ``previous_place``.

    The previous month's rank may fall outside the top ``k``, so every month is ranked in full.
    """
    monthly_visits = visits.filter(has_visitor()).select(appt_month(), *VISITEE)
    counts = (
        filter_without_pushdown(monthly_visits, isnotnull("appt_month"))
        .groupBy(*monthly_visits.columns)
        .count()
    )
    ranks = number_rows(counts, rank_order(VISITEE), "place", group=["appt_month"])
    ranks = ranks.withColumn("place", col("place").cast("int"))
    monthly_totals = ranks.groupBy("appt_month").agg(F.sum("count").alias("total"))
    previous_ranks = ranks.select(
        add_months("appt_month", 1).alias("appt_month"),
        *VISITEE,
        col("place").alias("previous_place"),
    )
    top_rows = ranks.filter(col("place") <= k).join(monthly_totals, "appt_month")
    return join_null_safe(
        top_rows, previous_ranks, monthly_visits.columns, "left"
    ).select(
        "appt_month",
        "place",
        *VISITEE,
        "count",
        (col("count") / col("total")).alias("share"),
        "previous_place",
    )
