"""Single-pass summary statistics and histograms. Each task emits at most one row per bin."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from gatebook.functions.bins import Bins
from gatebook.operators.rows import values_df, union_by_name

BinnedMeasures = Mapping[str, tuple[Column, Bins]]


def summary(df: DataFrame, value: Column) -> DataFrame:
    """Return a single row ``(avg, max, min)``, all null if there are no non-null values."""
    return df.select(value.alias("value")).agg(
        avg("value").alias("avg"),
        F.max("value").alias("max"),
        F.min("value").alias("min"),
    )


def summaries(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Compute ``(measure, avg, max, min)`` as doubles for each measure in a single pass."""
    measures_df = df.select(
        *(value.cast("double").alias(name) for name, value in measures.items())
    )
    stats = (
        struct(
            lit(name).alias("measure"),
            avg(name).alias("avg"),
            F.max(name).alias("max"),
            F.min(name).alias("min"),
        )
        for name in measures
    )
    return measures_df.agg(array(*stats).alias("figures")).select(inline("figures"))


def histogram(
    df: DataFrame, value: Column, bins: Bins, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, bin, lo, hi, count)`` for each non-empty group, including empty bins."""
    return fill_empty_bins(count_bins(df, value, bins, by), bins.edge_array(), by)


def histograms(
    df: DataFrame, measures: BinnedMeasures, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(*by, measure, bin, lo, hi, count)`` for multiple measures in a single pass."""
    binned_df = with_bins(df, measures).unpivot(
        list(by), list(measures), "measure", "bin"
    )
    if not by:
        binned_df = union_by_name(
            [binned_df, values_df(df.sparkSession, "measure", measures)]
        )
    counts_df = binned_df.groupBy(*by, "measure", "bin").count()
    return fill_empty_bins(
        counts_df, bin_edges_by_measure(measures)[col("measure")], [*by, "measure"]
    )


def bin_edges_by_measure(measures: BinnedMeasures) -> Column:
    """Build a map column from measure name to bin edges."""
    edges = array(*(bins.edge_array() for _, bins in measures.values()))
    return map_from_arrays(lit(list(measures)), edges)


def with_bins(df: DataFrame, measures: BinnedMeasures) -> DataFrame:
    """Add a bin index column for each measure, named after the measure."""
    measures_df = df.withColumns({name: value for name, (value, _) in measures.items()})
    bin_indexes = {name: bins.index(col(name)) for name, (_, bins) in measures.items()}
    return measures_df.withColumns(bin_indexes)


def count_bins(
    df: DataFrame, value: Column, bins: Bins, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, bin, count)`` for non-empty bins, including the null bin.

    Also supports streaming DataFrames.
    """
    return with_bins(df, {"bin": (value, bins)}).groupBy(*by, "bin").count()


def fill_empty_bins(
    counts_df: DataFrame, edges: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill the missing bins in ``(*by, bin, count)``, add bin edges and drop the null bin."""
    bin_counts = collect_list(when(isnotnull("bin"), struct("bin", "count")))
    grouped_df = counts_df.groupBy(*by).agg(
        map_from_entries(bin_counts).alias("_counts")
    )
    bin_indexes = explode(sequence(lit(0), size("_edges") - 2))
    bin_index = col("bin")
    return (
        grouped_df.withColumn("_edges", edges)
        .withColumn("bin", bin_indexes)
        .select(
            *by,
            bin_index,
            get("_edges", bin_index).alias("lo"),
            get("_edges", bin_index + 1).alias("hi"),
            coalesce(try_element_at("_counts", bin_index), lit(0)).alias("count"),
        )
    )
