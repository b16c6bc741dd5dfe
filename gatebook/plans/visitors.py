"""Visitor-level analyses of the released visit log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import badges, visitors
from gatebook.sources.tables import (
    badge_loans,
    read_visits_with_arrival,
    visit_log,
    visits,
)


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's booking count, date range, longest gap and most frequent visitee."""
    return visitors.visitor_profiles(visits(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for visitor cohorts, grouped by month of first arrival."""
    return visitors.visitor_retention(read_visits_with_arrival(spark, data_dir))


def double_booked_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with overlapping appointments, which suggests data errors or shared names."""
    return visitors.double_booked_visitors(visits(spark, data_dir))


def visitor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster name variants that probably refer to the same visitor."""
    return visitors.cluster_visitor_identities(visit_log(spark, data_dir))


def badge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badges held by two different visitors at once, which suggests scanning errors."""
    return badges.badge_conflicts(
        visit_log(spark, data_dir), badge_loans(spark, data_dir)
    )
