"""End-to-end report jobs over a folder of published CSV files.

Each job reads and parses the files once, selects only the columns it needs, and runs all of its
queries against that table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import reports
from gatebook.analyses.distributions import (
    LATENESS_BINS,
    BinOverrides,
    compute_distribution_drift,
)
from gatebook.analyses.rankings import DEFAULT_VISITEE, DEFAULT_TOP_K
from gatebook.conventions import LENIENT, STANDARD, Convention
from gatebook.sources.exports import load_typed_exports, read_raw_fields
from gatebook.sources.records import to_raw_records, to_typed_records
from gatebook.workspace import materialize


def report(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_TOP_K,
    visitee: str = DEFAULT_VISITEE,
    preview: int = 20,
    bins: BinOverrides = None,
    convention: Convention = STANDARD,
) -> DataFrame:
    """Build the full report, printing ``preview`` records before and after timestamp parsing."""
    raw_df = read_raw_fields(spark, folder).drop("file_name")
    visits_df = to_typed_records(raw_df, convention)
    if preview:
        to_raw_records(raw_df, convention).show(preview)
        visits_df.show(preview)
    materialized_df = materialize(visits_df.select(*reports.REPORT_COLUMNS), "visits")
    return reports.build_full_report(materialized_df, convention, k, visitee, bins)


def lenient_report(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K, preview: int = 5
) -> DataFrame:
    """Build the summary report with the lenient convention and fine duration bins up to two hours."""
    visits_df = load_typed_exports(spark, folder, LENIENT)
    if preview:
        visits_df.show(preview)
    return reports.build_summary_report(
        visits_df, LENIENT, k, bins={"duration": LATENESS_BINS}
    )


def run_scaling_experiment(
    spark: SparkSession,
    folder: str,
    multipliers: Sequence[int] = reports.MULTIPLIERS,
    convention: Convention = STANDARD,
) -> DataFrame:
    """Run the report suite with the records replicated by each factor in ``multipliers``."""
    return reports.scaled_suite(
        load_typed_exports(spark, folder, convention), multipliers, convention
    )


def compute_release_drift(
    spark: SparkSession, folder: str, bins: BinOverrides = None
) -> DataFrame:
    """Compare each month's histograms with earlier months. The month is the file name prefix."""
    visits_df = to_typed_records(read_raw_fields(spark, folder))
    with_month_df = visits_df.selectExpr("*", "left(file_name, 7) AS release_month")
    return compute_distribution_drift(with_month_df, "release_month", bins)
