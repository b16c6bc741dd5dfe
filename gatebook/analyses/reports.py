"""Reports that combine several statistics of a visits table into one DataFrame.

Each row is keyed by ``statistic`` and ``item``, where the item is a rank, a histogram bin index or
a summary metric name. Columns that do not apply to a statistic are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    try_element_at,
    when,
)

from gatebook.analyses import distributions, rankings
from gatebook.analyses.distributions import BinOverrides
from gatebook.analyses.rankings import (
    DEFAULT_VISITEE,
    PAIR_NAME_COLUMNS,
    DEFAULT_TOP_K,
    VISITOR_NAME_COLUMNS,
)
from gatebook.conventions import STANDARD, Convention
from gatebook.functions.measures import has_visitor
from gatebook.operators.histogram import BinnedMeasures, bin_edges_by_measure, with_bins
from gatebook.operators.ranking import (
    aggregate_grouping_sets,
    rank_order,
    top_k_per_group,
)
from gatebook.operators.rows import (
    check_row_count,
    values_df,
    single_row_df,
    replicate,
    union_by_name,
    filter_without_pushdown,
)
from gatebook.schema import VISITEE, VISITOR
from gatebook.workspace import cached, materialize

# The nine columns that the reports read. Select them before caching or writing a table.
REPORT_COLUMNS = (*PAIR_NAME_COLUMNS, "toa", "appt_start", "appt_end", "total_people")
MULTIPLIERS = (1, 2, 5, 10, 20)

_RANKINGS = {
    "top_visitors": VISITOR_NAME_COLUMNS,
    "top_visitees": VISITEE,
    "top_pairs": PAIR_NAME_COLUMNS,
}
_NO_BIN = -1


def build_summary_report(
    visits: DataFrame,
    convention: Convention = STANDARD,
    k: int = DEFAULT_TOP_K,
    bins: BinOverrides = None,
    groups: DataFrame | None = None,
    unbinned: Sequence[str] = (),
) -> DataFrame:
    """Compute three top-k rankings and three histograms in a single pass over the visits.

    All six are grouping sets of one aggregation, so the table is read and parsed once. To get one
    report per group, pass ``groups`` with the non-null values of the grouping columns of ``visits``.
    Histograms listed in ``unbinned`` get an extra item -1 that counts the rows outside every bin.
    """
    groups = single_row_df(visits.sparkSession) if groups is None else groups
    group_cols = groups.columns
    histograms = _get_histogram_specs(convention, bins)
    grouping_sets = _RANKINGS | {statistic: (statistic,) for statistic in histograms}
    counts = aggregate_grouping_sets(
        with_bins(visits, histograms).withColumn("named", has_visitor()),
        {
            statistic: (*group_cols, *key_cols)
            for statistic, key_cols in grouping_sets.items()
        },
        "statistic",
        count("*").alias("rows"),
        count_if("named").alias("visitors"),
    )
    keep_nulls = col("statistic").isin(
        [] if convention.complete_names else list(_RANKINGS)
    )
    keep_unbinned = col("statistic").isin(list(unbinned))
    counts = filter_without_pushdown(
        counts, col("complete") | keep_nulls | keep_unbinned
    ).select(
        *group_cols,
        "statistic",
        coalesce(*histograms, when(keep_unbinned, _NO_BIN)).alias("bin"),
        *PAIR_NAME_COLUMNS,
        when(keep_nulls, col("visitors")).otherwise(col("rows")).alias("count"),
    )

    # Rank each bin against a zero-count placeholder row, which is kept only if the bin is empty.
    first_bin = when(keep_unbinned, _NO_BIN).otherwise(0)
    candidates = union_by_name(
        [counts, _build_empty_bins(groups, histograms, first_bin)]
    )
    # Only the visitor ranking breaks ties on last name before middle initial.
    visitor_last_name = when(col("statistic") == "top_visitors", col("last_name"))
    tiebreakers = [PAIR_NAME_COLUMNS[0], visitor_last_name, *PAIR_NAME_COLUMNS[1:]]
    return (
        top_k_per_group(
            candidates, [*group_cols, "statistic", "bin"], rank_order(tiebreakers), k
        )
        .filter("bin IS NULL OR place = 1")
        .selectExpr(
            *group_cols,
            "statistic",
            "coalesce(bin, place) AS item",
            *PAIR_NAME_COLUMNS,
            "count",
        )
    )


def build_full_report(
    visits: DataFrame,
    convention: Convention = STANDARD,
    k: int = DEFAULT_TOP_K,
    visitee: str = DEFAULT_VISITEE,
    bins: BinOverrides = None,
) -> DataFrame:
    """Extend the summary report with one visitee's top visitors, summary stats and the row count.

    ``item`` is a string column here, and the avg/max/min of the three measures are in ``figure``.
    """
    visitee_key = ["visitee_last_name"]
    visitee_visits = rankings.filter_by_visitee(visits, visitee)
    top_visitors = top_k_per_group(
        rankings.count_visits(visitee_visits, [*visitee_key, *VISITOR], convention),
        visitee_key,
        rank_order(VISITOR),
        k,
    ).selectExpr("'top_visitors_of' AS statistic", "place AS item", *VISITOR, "count")
    counts = union_by_name(
        [build_summary_report(visits, convention, k, bins), top_visitors]
    )
    summary_stats = (
        distributions.summarize_measures(visits)
        .withColumn("statistic", concat("measure", lit("_stats")))
        .unpivot("statistic", ["avg", "max", "min"], "item", "figure")
    )
    row_count_df = visits.selectExpr(
        "'row_count' AS statistic", "'all' AS item", "count(*) AS count"
    )
    return union_by_name(
        [
            counts.withColumn("item", col("item").cast("string")),
            summary_stats,
            row_count_df,
        ]
    )


def scaled_suite(
    visits: DataFrame,
    multipliers: Sequence[int] = MULTIPLIERS,
    convention: Convention = STANDARD,
) -> DataFrame:
    """Compute the summary report and row count on the visits replicated by each ``multiplier``.

    This shows how the statistics scale with data volume. The visits are loaded once and cached. The
    replicated tables are generated once from the cache and their row counts validated, but they are
    never persisted. They are aggregated together, so five sizes need no more shuffles than one.
    """
    multipliers = list(dict.fromkeys(multipliers))
    multipliers_df = values_df(visits.sparkSession, "multiplier", multipliers)
    with cached(visits.select(*REPORT_COLUMNS)) as cached_visits:
        base_count = cached_visits.count()
        replicated = union_by_name(
            replicate(cached_visits, factor).withColumn("multiplier", lit(factor))
            for factor in multipliers
        )
        result = build_summary_report(
            replicated,
            convention,
            groups=multipliers_df,
            unbinned=["party_size_histogram"],
        )
        result = materialize(_with_row_counts(result), "scaled-suite")
    row_counts = result.filter(col("statistic") == "row_count").select(
        "multiplier", "count"
    )
    for factor, actual_count in row_counts.collect():
        check_row_count(f"replication by {factor}", actual_count, factor * base_count)
    return result


def with_bin_edges(report: DataFrame, bins: BinOverrides = None) -> DataFrame:
    """Add ``lo`` and ``hi`` edges to the histogram rows of a report built with the same ``bins``."""
    edges = try_element_at(
        bin_edges_by_measure(_get_histogram_specs(STANDARD, bins)), "statistic"
    )
    bin_index = col("item").try_cast("int")
    return report.withColumns(
        {"lo": get(edges, bin_index), "hi": get(edges, bin_index + 1)}
    )


def _get_histogram_specs(convention: Convention, bins: BinOverrides) -> BinnedMeasures:
    measures = distributions.get_binned_measures(convention, bins)
    return {f"{name}_histogram": measure for name, measure in measures.items()}


def _build_empty_bins(
    groups: DataFrame, histograms: BinnedMeasures, first_bin: Column
) -> DataFrame:
    bin_counts_sql = ", ".join(
        f"'{statistic}', {bins.count}" for statistic, (_, bins) in histograms.items()
    )
    return (
        groups.selectExpr("*", f"explode(map({bin_counts_sql})) AS (statistic, size)")
        .withColumn("bin", explode(sequence(first_bin, col("size") - 1)))
        .selectExpr(*groups.columns, "statistic", "bin", "0L AS count")
    )


def _with_row_counts(report: DataFrame) -> DataFrame:
    """Replace each unbinned item with a ``row_count`` row that sums all items of its histogram."""
    is_unbinned = col("item") == _NO_BIN
    total = F.sum("count").over(Window.partitionBy("multiplier", "statistic"))
    replacements = {"statistic": "row_count", "item": 0, "count": total}
    return report.withColumns(
        {
            name: when(is_unbinned, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )
