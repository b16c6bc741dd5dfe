"""Report plans that combine several analyses into one result."""

from pyspark.sql import DataFrame, SparkSession

from gatebook import jobs
from gatebook.analyses import reports
from gatebook.conventions import LENIENT
from gatebook.sources import tables


def visitor_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count, four rankings, three summaries and three histograms from the CSV files."""
    return jobs.report(spark, tables.restore_export_archive(spark, data_dir))


def complete_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three rankings and three histograms from the CSV files using the lenient convention."""
    return jobs.lenient_report(spark, tables.restore_export_archive(spark, data_dir))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three rankings and three histograms from the released log."""
    return reports.build_summary_report(tables.visits(spark, data_dir))


def scaled_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report suite on the CSV records replicated 1, 2, 5, 10 and 20 times."""
    return jobs.run_scaling_experiment(
        spark, tables.restore_export_archive(spark, data_dir)
    )


def scaled_complete_key_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report suite on the replicated CSV records using the lenient convention."""
    return jobs.run_scaling_experiment(
        spark, tables.restore_export_archive(spark, data_dir), convention=LENIENT
    )


def release_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's three histograms and their drift from those of all earlier months."""
    return jobs.compute_release_drift(
        spark, tables.restore_export_archive(spark, data_dir)
    )
