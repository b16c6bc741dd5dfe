"""Analyses of the bipartite graph in which each booking connects a visitor to a visitee.

Most visitors have a single visitee. These visitors are collapsed into one node per visitee, which
gives the iterative algorithms a much smaller graph without changing their results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from gatebook.analyses.rankings import DEFAULT_VISITEE
from gatebook.functions.measures import has_visitee, has_visitor
from gatebook.operators.graph.bipartite import (
    LEFT,
    RIGHT,
    BipartiteGraph,
    shortest_distances,
    pagerank_gains,
)
from gatebook.operators.graph.communities import find_communities
from gatebook.operators.graph.components import connected_components
from gatebook.operators.joins import HotKeys, skew_join
from gatebook.operators.numbering import number_rows
from gatebook.operators.overlap import find_overlapping_sets
from gatebook.operators.rows import union_by_position
from gatebook.schema import VISITEE, VISITOR
from gatebook.workspace import materialize

PERSON_KEY = ("role", *VISITOR)


def find_frequent_co_visitors(visits: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find visitor pairs that share at least ``min_shared`` appointments of any party size."""
    bookings = visits.filter(has_visitor() & isnotnull("uin"))
    return find_overlapping_sets(bookings, VISITOR, ["uin"], min_shared).selectExpr(
        *(f"{side}.{name} AS {side}_{name}" for side in "ab" for name in VISITOR),
        "shared",
        "a_size AS a_appointments",
        "b_size AS b_appointments",
    )


def compute_visitor_overlap(visits: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Jaccard ``similarity`` for visitee pairs sharing at least ``min_shared`` visitors."""
    valid_visits = visits.filter(has_visitor() & has_visitee())
    name_columns = ("first_name", "last_name")
    return find_overlapping_sets(valid_visits, VISITEE, VISITOR, min_shared).selectExpr(
        *(
            f"{side}.visitee_{name} AS {side}_{name}"
            for side in "ab"
            for name in name_columns
        ),
        "shared",
        "shared / (a_size + b_size - shared) AS similarity",
    )


class VisitNetwork:
    """Visitor-visitee graph, built once from a visit table and reused across analyses.

    Edges are weighted by row count. Results identify a person by ``role`` (``visitor`` or
    ``visitee``) and three name columns, so a visitor and a visitee with the same name are distinct.
    """

    def __init__(self, visits: DataFrame) -> None:
        valid_visits = visits.filter(has_visitor() & has_visitee())
        edges = valid_visits.groupBy(*VISITOR, *VISITEE).agg(count("*").alias("weight"))
        edges = materialize(edges, "links")
        visitees = _build_visitee_nodes(edges)
        edges = _replace_names_with_ids(edges, visitees, VISITEE, RIGHT)
        visitors = _build_visitor_nodes(edges)
        self.graph = BipartiteGraph(_build_collapsed_edges(edges, visitors))

        first_name, last_name = VISITEE
        self.people = union_by_position(
            [
                visitors.selectExpr("'visitor'", *VISITOR, "strength", LEFT),
                visitees.selectExpr(
                    "'visitee'", first_name, "NULL", last_name, "strength", RIGHT
                ),
            ],
            [*PERSON_KEY, "strength", "node"],
        )

    def components(self) -> DataFrame:
        """Return the size and alphabetically first visitee of each person's connected component."""
        labels = connected_components(
            self.graph.links.selectExpr(f"{LEFT} AS a", f"{RIGHT} AS b")
        )
        return self._groups(labels, "component", lead_order=[])

    def communities(self) -> DataFrame:
        """Assign each person to a community of densely connected people.

        Each community is described by its size and its most visited visitee. ``inside_share`` is
        the fraction of the person's bookings that are with members of the same community.
        """
        return self._groups(
            find_communities(self.graph), "community", [-col("strength")]
        )

    def influence(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Return each person's ``strength`` (row count) and weighted PageRank ``score``."""
        rank = 1 - damping + col("gain") * col("strength") if iterations else lit(1.0)
        gains = skew_join(
            self.people, pagerank_gains(self.graph, iterations, damping), ["node"]
        )
        return gains.select(
            *PERSON_KEY, "strength", (rank / self.people.count()).alias("score")
        )

    def degrees_from(self, visitee: str = DEFAULT_VISITEE) -> DataFrame:
        """Return each visitor's degrees of separation from any visitee with the given last name.

        ``degree`` is the number of visitees on the shortest path.
        """
        sources = self.people.filter(
            (col("role") == "visitee") & (col("last_name") == visitee)
        )
        visitors = self.people.filter(col("role") == "visitor")
        distances = skew_join(
            visitors, shortest_distances(self.graph, sources), ["node"], "left"
        )
        return distances.select(*VISITOR, col("distance").alias("degree"))

    def _groups(
        self, labels: DataFrame, label_column: str, lead_order: list[Column]
    ) -> DataFrame:
        members = materialize(skew_join(self.people, labels, ["node"]), "members")
        is_visitee = col("role") == "visitee"
        name_order = ["last_name", isnull("first_name"), "first_name"]
        lead_visitee = F.min(when(is_visitee, struct(*lead_order, *name_order)))
        group_stats = members.groupBy(label_column).agg(
            lead_visitee["first_name"].alias("lead_first_name"),
            lead_visitee["last_name"].alias("lead_last_name"),
            count_if(~is_visitee).alias("visitors"),
            count_if(is_visitee).alias("visitees"),
        )
        return skew_join(members, group_stats, [label_column]).select(
            *PERSON_KEY,
            *group_stats.columns[1:],
            *labels.drop("node", label_column).columns,
        )


def _build_visitee_nodes(edges: DataFrame) -> DataFrame:
    """Assign visitees node ids of the form 3n in name order, for deterministic tie-breaking."""
    visitees = number_rows(_aggregate_node_stats(edges, VISITEE), VISITEE, RIGHT)
    return materialize(visitees.withColumn(RIGHT, col(RIGHT) * 3), "visitees")


def _build_visitor_nodes(edges: DataFrame) -> DataFrame:
    """Assign node ids to visitors.

    Visitors connected only to visitee 3n share the id 3n + 1. All others get a unique id 3m + 2.
    """
    visitors = _aggregate_node_stats(edges, VISITOR, F.min(RIGHT).alias(RIGHT))
    unique_id = monotonically_increasing_id() * 3 + 2
    node_id = when(col("degree") == 1, col(RIGHT) + 1).otherwise(unique_id)
    return materialize(visitors.withColumn(LEFT, node_id), "visitors")


def _build_collapsed_edges(edges: DataFrame, visitors: DataFrame) -> DataFrame:
    collapsed_edges = (
        visitors.filter("degree = 1")
        .groupBy(LEFT, RIGHT)
        .agg(F.sum("strength").alias("weight"), count("*").alias("members"))
    )
    remaining_edges = _replace_names_with_ids(
        edges, visitors.filter("degree > 1"), VISITOR, LEFT
    )
    return collapsed_edges.unionByName(remaining_edges.withColumn("members", lit(1)))


def _aggregate_node_stats(
    edges: DataFrame, name_columns: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    return edges.groupBy(*name_columns).agg(
        F.sum("weight").alias("strength"), count("*").alias("degree"), *extra_aggs
    )


def _replace_names_with_ids(
    edges: DataFrame, nodes: DataFrame, name_columns: tuple[str, ...], id_column: str
) -> DataFrame:
    """Return the edges incident to ``nodes``, with the name columns replaced by the node id."""
    hot_keys = HotKeys(nodes, name_columns, weight="degree")
    node_ids = nodes.select(*name_columns, id_column)
    return skew_join(edges, node_ids, name_columns, hot=hot_keys, null_safe=True).drop(
        *name_columns
    )
