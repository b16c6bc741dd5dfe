"""Exact percentiles of integers, for groups of any size.

Spark's ``percentile`` collects a group's values in one task. Here they are first aggregated to a
count per value. Cumulative sums run within blocks of adjacent values, so the group-wide window only
processes one total per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from gatebook.operators.joins import join_null_safe

_BLOCK_BITS = 16


def value_counts(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Return ``(*group_cols, value, frequency)`` for each distinct non-null value."""
    values_df = df.select(*group_cols, value.cast("long").alias("value"))
    counts_df = values_df.groupBy(*group_cols, "value").agg(
        count("value").alias("frequency")
    )
    return counts_df.filter(col("frequency") > 0)


def add_cumulative_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the group ``total`` and the cumulative count ``at_most`` to ``value_counts`` output."""
    counts_df = counts_df.withColumn("_block", shiftright("value", _BLOCK_BITS))
    group_window = Window.partitionBy(*group_cols)
    blocks_df = (
        counts_df.groupBy(*group_cols, "_block")
        .agg(F.sum("frequency").alias("size"))
        .select(
            *group_cols,
            "_block",
            (F.sum("size").over(group_window.orderBy("_block")) - col("size")).alias(
                "_below"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy("value")
    cumulative_df = counts_df.withColumn(
        "at_most", F.sum("frequency").over(block_window)
    )
    return (
        join_null_safe(cumulative_df, blocks_df, [*group_cols, "_block"])
        .withColumn("at_most", col("_below") + col("at_most"))
        .drop("_block", "_below")
    )


def percentile(pct: int) -> Column:
    """Aggregate ``add_cumulative_counts`` rows to the value at rank ``ceil(pct * total / 100)``."""
    return F.min(when(col("at_most") * 100 >= col("total") * pct, col("value")))


def median() -> Column:
    """Aggregate ``add_cumulative_counts`` rows to the middle value, or the mean of the middle two."""
    upper_median = F.min(when(col("at_most") * 2 > col("total"), col("value")))
    return (percentile(50) + upper_median) / 2
