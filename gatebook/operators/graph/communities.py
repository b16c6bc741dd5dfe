"""Community detection by greedy optimization of bipartite modularity (Barber, 2007).

Modularity is the intra-community edge weight minus the weight expected from the nodes' weighted
degrees alone. This penalty stops a hub from absorbing the graph, as it would in label propagation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from gatebook.operators.graph.bipartite import LEFT, RIGHT, BipartiteGraph
from gatebook.operators.graph.components import relabel, relabel_endpoints
from gatebook.operators.joins import HotKeys, skew_join
from gatebook.workspace import materialize


def find_communities(graph: BipartiteGraph) -> DataFrame:
    """Return ``(node, community, inside_share)`` for every node.

    Each right node starts in its own community, and each left node is assigned to the one with the
    highest modularity gain. Communities are then merged iteratively until no merge improves
    modularity, and the left nodes are reassigned. ``community`` is the ID of a right node, and
    ``inside_share`` is the fraction of a node's edge weight that lies within its community.
    """
    total_weight = graph.links.agg(F.sum("weight")).first()[0] or 1
    right_labels = graph.links.selectExpr(
        f"{RIGHT} AS node", f"{RIGHT} AS community"
    ).distinct()
    community_edges = _label_edges(
        graph, _assign_communities(graph, right_labels, total_weight), right_labels
    ).selectExpr(
        "stack(2, a, b, weight, 0L, b, a, 0L, weight) AS (a, b, sent, received)"
    )
    while True:
        community_edges = materialize(
            community_edges.groupBy("a", "b").agg(*_sum_columns("sent", "received")),
            "flows",
        )
        hot_keys = HotKeys(community_edges, ["a"])
        merges = materialize(
            _find_merges(community_edges, hot_keys, total_weight), "merges"
        )
        if merges.isEmpty():
            break
        right_labels = materialize(
            relabel(right_labels, "community", merges), "communities"
        )
        community_edges = relabel_endpoints(community_edges, merges, hot_keys)

    endpoints = _label_edges(
        graph, _assign_communities(graph, right_labels, total_weight), right_labels
    ).selectExpr(
        f"stack(2, {LEFT}, a, {RIGHT}, b) AS (node, community)",
        "weight",
        "if(a = b, weight, 0) AS inside",
    )
    inside_share = F.sum("inside") / F.sum("weight")
    return endpoints.groupBy("node", "community").agg(
        inside_share.alias("inside_share")
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _label_edges(
    graph: BipartiteGraph, left_labels: DataFrame, right_labels: DataFrame
) -> DataFrame:
    """Label each edge with the communities of its left node (``a``) and right node (``b``)."""
    edges = graph.attach(left_labels.toDF("node", "a"), LEFT)
    return graph.attach(right_labels.toDF("node", "b"), RIGHT, edges)


def _assign_communities(
    graph: BipartiteGraph, right_labels: DataFrame, total_weight: int
) -> DataFrame:
    """Return ``(node, community)``, maximizing each left node's observed minus expected weight."""
    weights = (
        graph.attach(right_labels, RIGHT)
        .groupBy(LEFT, "community")
        .agg(*_sum_columns("weight"))
    )
    weights = materialize(weights, "pulls")
    shares = weights.groupBy("community").agg(
        (F.sum("weight") / total_weight).alias("share")
    )
    degrees = weights.groupBy(LEFT).agg(F.sum("weight").alias("strength"))
    candidates = skew_join(
        skew_join(weights, shares, ["community"]), degrees, [LEFT], hot=graph.hubs
    )
    best_community = expr("max(struct(weight - strength * share, community)).community")
    return candidates.groupBy(LEFT).agg(best_community).toDF("node", "community")


def _find_merges(
    community_edges: DataFrame, hot_keys: HotKeys, total_weight: int
) -> DataFrame:
    """Return ``(node, leader, gain)`` for each community that merges in this iteration.

    In ``community_edges``, ``sent`` is the edge weight from the left nodes of ``a`` to the right
    nodes of ``b``, and ``received`` is the reverse. A community merges into its best candidate only
    if that one is larger and is not itself merging into another, which prevents merge chains. The
    pair with the highest modularity gain always merges.
    """
    degrees = community_edges.groupBy("a").agg(*_sum_columns("sent", "received"))
    pairs = community_edges.filter("a != b")
    for endpoint in ("a", "b"):
        pairs = skew_join(
            pairs,
            degrees.toDF(endpoint, f"{endpoint}_left", f"{endpoint}_right"),
            [endpoint],
            hot=hot_keys,
        )
    candidates = pairs.selectExpr(
        "a",
        "b",
        f"sent + received - (a_left / {total_weight} * b_right + b_left / {total_weight} * a_right) AS gain",
        "xxhash64(least(a, b), greatest(a, b)) AS tie",
        "(a_left + a_right, xxhash64(a)) < (b_left + b_right, xxhash64(b)) AS smaller",
    )
    proposals = (
        candidates.filter("gain > 0")
        .groupBy("a")
        .agg(F.max(struct("gain", "tie", "b", "smaller")).alias("best"))
        .filter("best.smaller")
        .selectExpr("a AS node", "best.b AS leader", "best.gain")
    )
    proposals = materialize(proposals, "wishes")
    return skew_join(
        proposals,
        proposals.selectExpr("node AS leader"),
        ["leader"],
        "left_anti",
        hot=hot_keys,
    )
