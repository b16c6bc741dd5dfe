"""Ranking plans for the released visit log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import rankings
from gatebook.conventions import LENIENT
from gatebook.sources.tables import visit_log, visits


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent visitors."""
    return rankings.top_visitors(visit_log(spark, data_dir))


def top_visitees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten visitees by visit count."""
    return rankings.top_visitees(visit_log(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitor-visitee pairs."""
    return rankings.top_pairs(visit_log(spark, data_dir))


def top_visitors_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitors of POTUS."""
    return rankings.top_visitors_of(visit_log(spark, data_dir))


def top_visitors_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitors with all three name columns populated."""
    return rankings.top_visitors(visits(spark, data_dir, LENIENT), convention=LENIENT)


def top_visitees_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten visitees with both name columns populated."""
    return rankings.top_visitees(visits(spark, data_dir, LENIENT), convention=LENIENT)


def top_pairs_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitor-visitee pairs with all five name columns populated."""
    return rankings.top_pairs(visits(spark, data_dir, LENIENT), convention=LENIENT)


def top_visitors_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitors after normalizing name case and whitespace."""
    return rankings.top_visitors_normalized(visit_log(spark, data_dir))


def top_visitors_per_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent visitors for each visitee."""
    return rankings.top_visitors_per_visitee(visit_log(spark, data_dir))


def monthly_top_visitees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten visitees with their share of visits and previous month's rank."""
    return rankings.monthly_top_visitees(visits(spark, data_dir))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all visitors by visit count."""
    return rankings.rank_visitors(visit_log(spark, data_dir))
