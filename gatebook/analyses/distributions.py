"""Distributions of visitor lateness, appointment duration and party size.

Measures are computed per row unless stated otherwise, so a party is counted once per member.
Outliers are not removed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from gatebook.conventions import STANDARD, Convention
from gatebook.functions.bins import Bins, EdgeBins, EqualWidthBins
from gatebook.functions.measures import (
    duration_minutes,
    duration_seconds,
    lateness_minutes,
    lateness_seconds,
    lead_hours,
)
from gatebook.functions.times import gate_time, minutes_between
from gatebook.operators.histogram import (
    BinnedMeasures,
    fill_empty_bins,
    histogram,
    histograms,
    summaries,
    summary,
    with_bins,
)
from gatebook.operators.quantiles import (
    add_cumulative_counts,
    median,
    percentile,
    value_counts,
)
from gatebook.operators.rows import values_df, stack_measures, union_by_name
from gatebook.schema import VISITEE

# Default bins: lateness and duration in minutes, party size in people, booking lead time in hours.
LATENESS_BINS = EqualWidthBins(-80, 120, 49)
DURATION_BINS = EqualWidthBins(0, 1200, 99)
PARTY_SIZE_BINS = EqualWidthBins(0, 200, 49)
LEAD_TIME_BINS = EdgeBins((0, 1, 6, 24, 72, 168, 336, 720, 2160))
DEFAULT_BINS = {
    "lateness": LATENESS_BINS,
    "duration": DURATION_BINS,
    "party_size": PARTY_SIZE_BINS,
}
# Optional overrides of the default bins, keyed by measure name.
BinOverrides = Mapping[str, Bins] | None

PERCENTILES = (1, 25, 50, 75, 90, 99)


def lateness_stats(visits: DataFrame) -> DataFrame:
    """Return the mean, max and min lateness in seconds for visitors who arrived."""
    return summary(visits, lateness_seconds())


def duration_stats(visits: DataFrame) -> DataFrame:
    """Return the mean, max and min scheduled duration in seconds."""
    return summary(visits, duration_seconds())


def party_size_stats(visits: DataFrame) -> DataFrame:
    """Return the mean, max and min declared party size."""
    return summary(visits, col("total_people"))


def summarize_measures(visits: DataFrame) -> DataFrame:
    """Summarize lateness, duration and party size in a single pass, one row per ``measure``."""
    measures = {
        "lateness": lateness_seconds(),
        "duration": duration_seconds(),
        "party_size": col("total_people"),
    }
    return summaries(visits, measures)


def get_measure_columns(convention: Convention = STANDARD) -> dict[str, Column]:
    """Return the lateness, duration and party size expressions in their histogram units."""
    return {
        "lateness": lateness_minutes(convention.wrap_day),
        "duration": duration_minutes(convention.wrap_day),
        "party_size": col("total_people"),
    }


def with_closed_side(bins: Bins, convention: Convention) -> Bins:
    """Return a copy of ``bins`` with intervals closed on the side set by ``convention``."""
    return replace(bins, closed=convention.closed)


def lateness_histogram(
    visits: DataFrame, bins: Bins = LATENESS_BINS, convention: Convention = STANDARD
) -> DataFrame:
    return histogram(
        visits,
        lateness_minutes(convention.wrap_day),
        with_closed_side(bins, convention),
    )


def duration_histogram(
    visits: DataFrame, bins: Bins = DURATION_BINS, convention: Convention = STANDARD
) -> DataFrame:
    return histogram(
        visits,
        duration_minutes(convention.wrap_day),
        with_closed_side(bins, convention),
    )


def party_size_histogram(
    visits: DataFrame, bins: Bins = PARTY_SIZE_BINS, convention: Convention = STANDARD
) -> DataFrame:
    return histogram(visits, col("total_people"), with_closed_side(bins, convention))


def get_binned_measures(
    convention: Convention = STANDARD, bins: BinOverrides = None
) -> BinnedMeasures:
    """Return the value expression and bins for each measure, applying any bin overrides."""
    if unknown_measures := set(bins or ()) - set(DEFAULT_BINS):
        raise ValueError(f"no such measures: {sorted(unknown_measures)}")
    bins = DEFAULT_BINS | dict(bins or {})
    measures = get_measure_columns(convention)
    return {
        name: (value, with_closed_side(bins[name], convention))
        for name, value in measures.items()
    }


def compute_distribution_drift(
    visits: DataFrame, period_column: str, bins: BinOverrides = None
) -> DataFrame:
    """Compare each period's histograms with the combined histograms of all earlier periods.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint
    ones, and null if either is empty. Window functions run only on the aggregated histogram rows.
    """
    counts = histograms(visits, get_binned_measures(bins=bins), [period_column])
    cumulative_window = Window.partitionBy("measure", "bin").orderBy(period_column)
    histogram_window = Window.partitionBy(period_column, "measure")

    def normalize(count_column: str) -> Column:
        return try_divide(count_column, F.sum(count_column).over(histogram_window))

    return (
        counts.withColumn(
            "earlier_count", F.sum("count").over(cumulative_window) - col("count")
        )
        .withColumn("distance", F.abs(normalize("count") - normalize("earlier_count")))
        .withColumn("distance", F.sum("distance").over(histogram_window) / 2)
    )


def compute_measure_histograms(
    visits: DataFrame, convention: Convention = STANDARD
) -> DataFrame:
    """Compute all three histograms in a single pass, keyed by ``measure``."""
    return histograms(visits, get_binned_measures(convention))


def appointment_party_size_histogram(
    visits: DataFrame, bins: Bins = PARTY_SIZE_BINS
) -> DataFrame:
    """Compute the party size histogram, counting each appointment once at its maximum size."""
    appointments = visits.filter(isnotnull("uin")).groupBy("uin")
    return histogram(
        appointments.agg(F.max("total_people").alias("size")), col("size"), bins
    )


def booking_lead_time_histogram(
    visits: DataFrame, bins: Bins = LEAD_TIME_BINS
) -> DataFrame:
    """Compute a histogram of hours from booking to appointment start for each ``access_type``."""
    return histogram(visits, lead_hours(), bins, by=["access_type"])


def add_bin_columns(
    visits: DataFrame,
    duration_bins: Bins = DURATION_BINS,
    party_bins: Bins = PARTY_SIZE_BINS,
) -> DataFrame:
    """Add ``duration_bin`` and ``party_bin`` to support drill-down from a histogram to its rows."""
    visits_with_duration = visits.withColumn(
        "duration_minutes", duration_minutes().cast("long")
    )
    bin_specs = {
        "duration_bin": (col("duration_minutes"), duration_bins),
        "party_bin": (col("total_people"), party_bins),
    }
    return with_bins(visits_with_duration, bin_specs)


def measure_percentiles(
    visits: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of lateness and duration (in whole minutes) and of party size."""
    all_measures = values_df(visits.sparkSession, "measure", get_measure_columns())
    cumulative_counts = union_by_name(
        [
            add_cumulative_counts(_count_measure_values(visits), ["measure"]),
            all_measures,
        ]
    )
    percentile_structs = (
        struct(lit(pct).alias("pct"), percentile(pct).alias("value"))
        for pct in percentiles
    )
    return (
        cumulative_counts.groupBy("measure")
        .agg(
            array(*percentile_structs).alias("picks"),
            coalesce(F.max("total"), lit(0)).alias("value_count"),
        )
        .select("measure", inline("picks"), "value_count")
    )


def compute_auto_range_edges(
    visits: DataFrame, bin_count: int = 49, tail_pct: int = 1
) -> DataFrame:
    """Compute equal-width bin edges per measure, trimming ``tail_pct`` percent from each tail."""
    edges = EqualWidthBins(col("least"), col("greatest"), bin_count).edge_array()
    ranges = _compute_trimmed_ranges(_count_measure_values(visits), tail_pct)
    return ranges.select("measure", posexplode(edges).alias("position", "edge"))


def compute_auto_range_histograms(
    visits: DataFrame, bin_count: int = 49, tail_pct: int = 1
) -> DataFrame:
    """Compute a histogram of each measure using the edges from ``compute_auto_range_edges``.

    Ranges and bin counts are derived from the same value counts, so the log is scanned once.
    """
    counts = _count_measure_values(visits)
    ranges = _compute_trimmed_ranges(counts, tail_pct)
    bins = EqualWidthBins(col("least"), col("greatest"), bin_count)
    group_columns = ranges.columns
    binned_counts = (
        counts.join(broadcast(ranges), "measure")
        .groupBy(*group_columns, bins.index(col("value")).alias("bin"))
        .agg(F.sum("frequency").alias("count"))
    )
    return fill_empty_bins(binned_counts, bins.edge_array(), group_columns).drop(
        "least", "greatest"
    )


def lateness_by_visitee(visits: DataFrame) -> DataFrame:
    """Summarize lateness in seconds per visitee, including the exact median and ``late_share``."""
    counts = value_counts(visits, VISITEE, lateness_seconds())
    seconds = col("value")
    frequency = col("frequency")
    arrival_count = F.sum("frequency")
    return (
        add_cumulative_counts(counts, VISITEE)
        .groupBy(*VISITEE)
        .agg(
            arrival_count.alias("arrivals"),
            (F.sum(seconds.cast("double") * frequency) / arrival_count).alias(
                "avg_seconds"
            ),
            median().alias("median_seconds"),
            F.min(seconds).alias("min_seconds"),
            F.max(seconds).alias("max_seconds"),
            (F.sum(when(seconds > 0, frequency).otherwise(0)) / arrival_count).alias(
                "late_share"
            ),
        )
    )


def summarize_stay_durations(visits: DataFrame) -> DataFrame:
    """Summarize actual stay duration per building, in minutes from arrival to departure.

    Scheduled duration is a poor proxy because many appointments are booked until midnight. Only
    visitors with a departure scan are included.
    """
    departures = visits.filter(isnotnull("tod")).withColumn("tod", gate_time("tod"))
    stay_minutes = when(
        col("tod") >= col("toa"), minutes_between(col("toa"), col("tod"))
    )
    group_columns = ["meeting_location"]
    return (
        add_cumulative_counts(
            value_counts(departures, group_columns, stay_minutes), group_columns
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("frequency").alias("stays"),
            median().alias("median_minutes"),
            percentile(90).alias("p90_minutes"),
            F.max("value").alias("max_minutes"),
        )
    )


def _count_measure_values(visits: DataFrame) -> DataFrame:
    return value_counts(
        stack_measures(visits, get_measure_columns()), ["measure"], col("value")
    )


def _compute_trimmed_ranges(counts: DataFrame, tail_pct: int) -> DataFrame:
    return (
        add_cumulative_counts(counts, ["measure"])
        .groupBy("measure")
        .agg(
            percentile(tail_pct).alias("least"),
            percentile(100 - tail_pct).alias("greatest"),
        )
    )
