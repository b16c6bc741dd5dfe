"""Interval operators: concurrency counts, overlap counts and date spines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    to_date,
)

from gatebook.operators.joins import HotKeys, skew_join
from gatebook.workspace import materialize


def sweep_intervals(
    df: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count the active ``[start_col, end_col)`` intervals in each group with a sweep line.

    Returns ``(*group_cols, day, instant, starts, in_force)`` for each timestamp at which intervals
    start or end, and for the preceding midnight if intervals carry over into that day.

    Intervals are aggregated to a net change per timestamp and are never self-joined or exploded by
    day, so neither their number nor their length matters. The running sum is partitioned by group
    and day, starting from the opening balance of the previous days.
    """
    endpoints = array(
        struct(
            col(start_col).alias("instant"),
            lit(1).alias("starts"),
            lit(0).alias("ends"),
        ),
        struct(
            col(end_col).alias("instant"), lit(0).alias("starts"), lit(1).alias("ends")
        ),
    )
    deltas_df = (
        df.select(*group_cols, inline(endpoints))
        .groupBy(*group_cols, "instant")
        .agg(
            F.sum("starts").alias("starts"),
            (F.sum("starts") - F.sum("ends")).alias("change"),
        )
        .withColumn("day", to_date("instant"))
    )
    opening_balance = F.sum("change").over(
        Window.partitionBy(*group_cols).orderBy("day")
    ) - col("change")
    carryover_df = (
        deltas_df.groupBy(*group_cols, "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("change", opening_balance)
        .filter(col("change") > 0)
        .withColumns({"instant": col("day").cast("timestamp_ntz"), "starts": lit(0)})
    )
    active_count = F.sum("change").over(
        Window.partitionBy(*group_cols, "day").orderBy("instant")
    )
    return deltas_df.unionByName(carryover_df).select(
        *group_cols, "day", "instant", "starts", active_count.alias("in_force")
    )


def count_new_overlaps() -> Column:
    """Count the interval pairs that begin to overlap at a ``sweep_intervals`` row's timestamp."""
    return expr("starts * (in_force - starts) + starts * (starts - 1) DIV 2")


def count_overlapping(
    df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the number of intervals in the group that each overlaps, itself included.

    For an interval ``[start_col, end_col)``, this is the number that start before its end minus the
    number that have ended by its start. Both are running sums over a group's distinct timestamps,
    whose number is bounded by the time range and resolution regardless of row count. Intervals must
    be non-empty, and ``df`` is scanned several times.
    """
    endpoints_df = df.selectExpr(
        *group_cols,
        f"stack(2, {start_col}, true, {end_col}, false) AS (instant, opens)",
    )
    running_window = Window.partitionBy(*group_cols).orderBy("instant")
    start_count = count_if("opens")
    end_count = count_if(~col("opens"))
    timestamps_df = endpoints_df.groupBy(*group_cols, "instant").agg(
        count("*").alias("rows"),
        (F.sum(start_count).over(running_window) - start_count).alias("_started"),
        F.sum(end_count).over(running_window).alias("_ended"),
    )
    timestamps_df = materialize(timestamps_df, "instants")
    hot_keys = HotKeys(timestamps_df, [*group_cols, "instant"], weight="rows")
    joined_df = df
    for time_col, total_col in ((end_col, "_started"), (start_col, "_ended")):
        totals_df = timestamps_df.select(
            *group_cols, col("instant").alias(time_col), total_col
        )
        joined_df = skew_join(
            joined_df, totals_df, [*group_cols, time_col], hot=hot_keys, null_safe=True
        )
    return joined_df.select(
        *df.columns, (col("_started") - col("_ended")).alias(output_col)
    )


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return ``(first_day, last_day, date_col)`` for every date in the range of ``date_col``."""
    bounds_df = df.agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    return bounds_df.withColumn(date_col, explode(sequence("first_day", "last_day")))
