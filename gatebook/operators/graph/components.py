"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from gatebook.operators.joins import HotKeys, skew_join
from gatebook.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges (a, b)``, ignoring self-loops.

    Each round contracts every node into a nearby leader. Leaders are selected by a hash that is
    reseeded each round, so the graph shrinks by a constant factor regardless of topology: a path
    graph takes a logarithmic number of rounds, and each round is cheaper than the previous one.
    A component's ID is the ID of one of its nodes.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    active_edges = _simplify_edges(symmetric_edges)
    leaders_by_round = []
    while not active_edges.isEmpty():
        hot_keys = HotKeys(active_edges, ["a"])
        leaders = materialize(
            _select_leaders(active_edges, hot_keys, seed=len(leaders_by_round)),
            "leaders",
        )
        active_edges = _simplify_edges(
            relabel_endpoints(active_edges, leaders, hot_keys)
        )
        leaders_by_round.append(leaders)

    labels = (
        leaders_by_round.pop()
        if leaders_by_round
        else active_edges.toDF("node", "leader")
    )
    for leaders in reversed(leaders_by_round):
        labels = relabel(leaders, "leader", labels)
    return labels.select("node", col("leader").alias("component"))


def relabel(
    df: DataFrame, column: str, leaders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Map the nodes in ``column`` through ``leaders (node, leader)``, keeping unmatched nodes."""
    mapping = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined_df = skew_join(df, mapping, [column], "left", hot=hot_keys)
    return joined_df.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def relabel_endpoints(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Relabel both endpoints of ``edges (a, b)``, which must hold each edge in both directions."""
    return relabel(relabel(edges, "a", leaders, hot_keys), "b", leaders, hot_keys)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("a != b").distinct(), "arcs")


def _select_leaders(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Select each node's min-hash neighbour, or that node's min-hash neighbour if it hashes lower.

    The second hop contracts an entire star graph in one round.
    """

    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(seed))

    one_hop = edges.groupBy("a").agg(min_by("b", hash_node("b")).alias("near"))
    two_hop = skew_join(
        one_hop, one_hop.toDF("near", "far"), ["near"], hot=hot_keys, spread_by="a"
    )
    leader = when(hash_node("far") < hash_node("near"), col("far")).otherwise(
        col("near")
    )
    return two_hop.select(col("a").alias("node"), leader.alias("leader"))
