"""Approximate aggregations using bounded-size sketches, for when exact ones shuffle too much data."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from gatebook.functions.measures import (
    appt_month,
    has_visitee,
    has_visitor,
    lateness_minutes,
)
from gatebook.operators.rows import filter_without_pushdown
from gatebook.schema import VISITEE, VISITOR

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
LATENESS_PERCENTILES = (5, 25, 50, 75, 95, 99)
# Global sketches are first merged into this many buckets, which a single task then combines.
_MERGE_BUCKETS = 256


def estimate_visitors_per_visitee(visits: DataFrame) -> DataFrame:
    """Return each visitee's exact ``row_count`` and approximate distinct count of ``visitors``."""
    return (
        visits.filter(has_visitor() & has_visitee())
        .select(*VISITEE, _visitor_hash())
        .groupBy(*VISITEE)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(hll_sketch_agg("visitor", HLL_PRECISION)).alias(
                "visitors"
            ),
        )
    )


def build_monthly_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Return ``(appt_month, row_count, sketch)``; persist it to count visitors without a rescan."""
    return (
        filter_without_pushdown(visits.filter(has_visitor()), isnotnull("appt_start"))
        .select(appt_month(), _visitor_hash())
        .groupBy("appt_month")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("visitor", HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Merge any set of monthly sketches into one row with the estimated distinct ``visitors``."""
    return sketches.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))


def estimate_cumulative_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate monthly ``visitors`` and cumulative ``visitors_to_date``. Expects one row per month."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("appt_month"))
    return sketches.select(
        "appt_month",
        "row_count",
        hll_sketch_estimate("sketch").alias("visitors"),
        hll_sketch_estimate(cumulative_sketch).alias("visitors_to_date"),
    )


def estimate_lateness_quantiles(
    visits: DataFrame,
    percentiles: Sequence[int] = LATENESS_PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate lateness percentiles per building, each within ``rank_error`` of its true rank."""
    lateness = visits.select(
        "meeting_location", lateness_minutes().cast("long").alias("minutes")
    )
    estimates = percentile_approx(
        "minutes", [pct / 100 for pct in percentiles], ceil(1 / rank_error)
    )
    return (
        lateness.groupBy("meeting_location")
        .agg(count("minutes").alias("arrivals"), estimates.alias("lateness_minutes"))
        .withColumn("pct", lit(list(percentiles)))
        .select(
            "meeting_location",
            "arrivals",
            inline(arrays_zip("pct", "lateness_minutes")),
        )
        .select("meeting_location", "pct", "arrivals", "lateness_minutes")
    )


def find_frequent_visitees(
    visits: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find, in one pass, the visitees with at least ``min_share`` of the rows that have a visitor.

    Each ``estimate`` is within ``error * total_rows`` of the true count. To avoid false negatives,
    the result may include visitees up to twice that margin below the threshold. Only frequent-items
    sketches are shuffled.
    """
    # The sketch's relative error is below 3.5 / (4/3 * max_tracked).
    max_tracked = ceil(3 / error)
    max_reported = min(max_tracked, ceil(1 / (min_share - 2 * error)))
    visitee_keys = visits.filter(has_visitor()).select(
        to_json(struct(*VISITEE)).alias("visitee"),
        (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
    )
    partial_sketches = visitee_keys.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(visitee, {max_tracked}) AS sketch"),
        count("*").alias("rows"),
    )
    # Combining zero sketches fails, so group by a constant to get no rows for empty input.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    visitee_names = from_json("item", visits.select(*VISITEE).schema)
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_reported}))", "total_rows"
        )
        .filter(col("count") >= col("total_rows") * (min_share - error))
        .withColumn("names", visitee_names)
        .selectExpr("names.*", "count AS estimate", "total_rows")
    )


def _visitor_hash() -> Column:
    """Hash the visitor's name columns.

    ``xxhash64`` skips nulls, so null flags distinguish (ANN, null, LEE) from (null, ANN, LEE).
    """
    return xxhash64(*VISITOR, *(isnull(name) for name in VISITOR)).alias("visitor")
