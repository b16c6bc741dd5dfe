"""Approximate aggregations over the released visit log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import sketches
from gatebook.sources.tables import visit_log, visits
from gatebook.workspace import materialize


def approx_visitors_per_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct visitors per visitee."""
    return sketches.estimate_visitors_per_visitee(visit_log(spark, data_dir))


def approx_cumulative_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly visitor sketches and use them to estimate cumulative distinct visitors."""
    sketch_df = materialize(
        sketches.build_monthly_visitor_sketches(visits(spark, data_dir)), "sketches"
    )
    return sketches.estimate_cumulative_visitors(sketch_df)


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lateness percentiles per building, with a bounded rank error."""
    return sketches.estimate_lateness_quantiles(visits(spark, data_dir))


def approx_frequent_visitees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitees who account for at least 0.5% of the log, with estimated counts."""
    return sketches.find_frequent_visitees(visit_log(spark, data_dir))
