"""Data quality audits of the published files and the released visit log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import quality
from gatebook.sources.tables import export_lines, monthly_releases, visit_log


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's header layout and ragged line count, to check before loading by position."""
    return quality.audit_headers(export_lines(spark, data_dir))


def parse_appointment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's five appointment timestamps and count its parse failures."""
    return quality.appointment_time_readings(visit_log(spark, data_dir))


def parse_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw arrival time with its strictly and leniently parsed timestamps."""
    return quality.compare_arrival_time_parsing(visit_log(spark, data_dir))


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed and unparseable timestamps per release to detect format drift."""
    return quality.audit_time_parsing(visit_log(spark, data_dir))


def lateness_convention_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows where the two conventions disagree on lateness, grouped by cause."""
    return quality.classify_convention_mismatches(visit_log(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: null, null token and distinct counts, maximum length and mode."""
    return quality.column_profile(visit_log(spark, data_dir))


def log_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and distinct records, visitors, visitees and appointments."""
    return quality.count_distinct_entities(visit_log(spark, data_dir))


def release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each release's records, including how many belong to other months and how many are new."""
    return quality.release_coverage(
        visit_log(spark, data_dir), monthly_releases(spark, data_dir)
    )
