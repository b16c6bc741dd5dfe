"""Graph analyses of the visitors and visitees in the released log."""

from pyspark.sql import DataFrame, SparkSession

from gatebook.analyses import network
from gatebook.analyses.network import VisitNetwork
from gatebook.sources.tables import visit_log


def frequent_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of visitors who share at least three appointments."""
    return network.find_frequent_co_visitors(visit_log(spark, data_dir))


def visitee_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of visitees who share at least three visitors, with their Jaccard similarity."""
    return network.compute_visitor_overlap(visit_log(spark, data_dir))


def visit_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the visitor-visitee graph."""
    return VisitNetwork(visit_log(spark, data_dir)).components()


def visit_network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities, including those within the giant component."""
    return VisitNetwork(visit_log(spark, data_dir)).communities()


def visit_network_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank centrality of each visitor and visitee."""
    return VisitNetwork(visit_log(spark, data_dir)).influence()


def degrees_from_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's degrees of separation from POTUS through shared visitees."""
    return VisitNetwork(visit_log(spark, data_dir)).degrees_from()
