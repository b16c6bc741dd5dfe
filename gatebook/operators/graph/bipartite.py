"""Weighted bipartite graphs, with shortest-path distances and PageRank."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, array, col, explode, expr

from gatebook.operators.bucketed import BucketedTable
from gatebook.operators.joins import HotKeys, fits_broadcast, skew_join
from gatebook.operators.rows import union_by_position
from gatebook.workspace import materialize, new_scratch_path

LEFT, RIGHT = "left_node", "right_node"
OPPOSITE_SIDE = {LEFT: RIGHT, RIGHT: LEFT}

_STEPS_PER_CHECKPOINT = 5


class BipartiteGraph:
    """A graph of edges ``(left_node, right_node, weight, members)``, unique per node pair.

    Left and right node IDs must be disjoint. A left node may represent several ``members`` whose
    only edge goes to the same right node; its edge weight is then the sum of theirs.
    """

    def __init__(self, links: DataFrame) -> None:
        self.links = materialize(links, "links")
        endpoints = self.links.select(explode(array(LEFT, RIGHT)).alias("node"))
        self.hubs = HotKeys(endpoints, ["node"])
        self._sides: dict[str, BucketedEdges] = {}

    def by(self, side: str) -> BucketedEdges:
        """Return the edges bucketed by ``side``, building and caching them on first use."""
        if side not in self._sides:
            links = self.links
            if not fits_broadcast(links):
                spark = links.sparkSession
                path = new_scratch_path(links.sparkSession, "links")
                BucketedTable.write(links, path, [side], self.hubs)
                links = BucketedTable(spark, path, links.schema, [side])
            self._sides[side] = BucketedEdges(self, side, links)
        return self._sides[side]

    def attach(
        self, node_attrs: DataFrame, side: str, links: DataFrame | None = None
    ) -> DataFrame:
        """Inner-join the edges to ``node_attrs``, matching ``side`` to its ``node`` column.

        Pass ``links`` to join a DataFrame derived from the graph's edges instead. It is not
        bucketed, so the join shuffles it.
        """
        if links is None:
            return self.by(side).attach(node_attrs)
        node_attrs = node_attrs.withColumnRenamed("node", side)
        return skew_join(
            links, node_attrs, [side], hot=self.hubs, spread_by=OPPOSITE_SIDE[side]
        )


@dataclass(frozen=True)
class BucketedEdges:
    """Edges bucketed by one endpoint, with hot keys salted, so that joins shuffle only node data.

    Edge sets small enough to broadcast are kept as a plain DataFrame.
    """

    graph: BipartiteGraph
    side: str
    links: BucketedTable | DataFrame

    def attach(self, node_attrs: DataFrame) -> DataFrame:
        if isinstance(self.links, DataFrame):
            return self.graph.attach(node_attrs, self.side, self.links)
        return self.links.join(node_attrs.withColumnRenamed("node", self.side))

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Return each distinct ``node`` adjacent to any of ``nodes``."""
        return (
            self.attach(nodes)
            .selectExpr(f"{OPPOSITE_SIDE[self.side]} AS node")
            .distinct()
        )

    def without(self, nodes: DataFrame) -> BucketedEdges:
        """Prune the edges of ``nodes``, which later steps must not start from.

        This is a no-op if the edges are not bucketed.
        """
        if isinstance(self.links, DataFrame):
            return self
        path = new_scratch_path(nodes.sparkSession, "links")
        return replace(self, links=self.links.without(nodes.toDF(self.side), path))


def shortest_distances(graph: BipartiteGraph, sources: DataFrame) -> DataFrame:
    """Return ``(node, distance)`` for each left node reachable from the right nodes ``sources``.

    Distance is the number of right nodes on the shortest path, found by breadth-first search with
    no depth limit. A frontier cannot be adjacent to levels older than the previous one, so new
    nodes are anti-joined against only the last two levels. Each time half of the remaining nodes
    have been visited, their edges are pruned.
    """
    spark = sources.sparkSession
    levels_dir = new_scratch_path(spark, "layers")
    reader = spark.read.schema("node BIGINT, distance INT")
    left_edges = graph.by(LEFT)
    right_edges = graph.by(RIGHT)
    num_remaining = graph.links.agg(approx_count_distinct(LEFT)).first()[0]
    num_visited = 0
    next_frontier = right_edges.neighbours(sources.select("node"))
    recent_levels = []
    for distance in count(1):
        path = f"{levels_dir}/distance={distance}"
        next_frontier.write.parquet(path)
        frontier = spark.read.schema("node BIGINT").parquet(path)
        if not (frontier_size := frontier.count()):
            return reader.parquet(levels_dir)
        if 2 * num_visited >= num_remaining > 0:
            visited = (
                reader.parquet(levels_dir)
                .filter(col("distance") < distance)
                .select("node")
            )
            left_edges, right_edges = left_edges.without(visited), right_edges.without(
                left_edges.neighbours(visited)
            )
            num_remaining = num_remaining - num_visited
            num_visited = 0
        num_visited = num_visited + frontier_size
        recent_levels = [*recent_levels[-1:], frontier]
        candidates = right_edges.neighbours(left_edges.neighbours(frontier))
        next_frontier = candidates.join(
            union_by_position(recent_levels), "node", "left_anti"
        )


def pagerank_gains(graph: BipartiteGraph, iterations: int, damping: float) -> DataFrame:
    """Return ``(node, gain)`` after ``iterations`` of weighted PageRank with initial ranks of 1.

    After one or more iterations, the rank of a node's member is ``1 - damping + gain * strength``,
    where strength is that member's weighted degree.

    Each side's new ranks depend only on the other side's previous ranks. Each step therefore sends
    messages in one direction only, carrying two consecutive iterations, ``newer`` and ``older``.
    This halves the join cost.
    """
    state = _aggregate_messages(graph.links, LEFT, damping, newer=None)
    for step, side in zip(range(1, iterations + 2), cycle([RIGHT, LEFT])):
        prev_state = state
        messages = graph.attach(state, OPPOSITE_SIDE[side])
        state = _aggregate_messages(
            messages, side, damping, newer="newer", older="older" if step > 1 else None
        )
        if step == iterations or step % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state, "ranks")
    side_gains = [prev_state.select("node", "newer"), state.select("node", "older")]
    return union_by_position(side_gains, ["node", "gain"])


def _aggregate_messages(
    links: DataFrame, side: str, damping: float, **source_cols: str | None
) -> DataFrame:
    """Compute the next gains of the nodes on ``side`` from their neighbours' gains.

    ``source_cols`` maps each output column to the neighbour gain column it is computed from. A
    node sends ``base + gain`` per unit of edge weight. A source of ``None`` initializes the gain
    so that each of the node's members has a rank of 1.
    """
    member_count = "max(members)" if side == LEFT else "1"
    rank_exprs = {"base": f"{1 - damping}D * {member_count}"}
    for name, source_col in source_cols.items():
        incoming_rank = (
            f"sum((base + {source_col}) * weight)" if source_col else member_count
        )
        rank_exprs[name] = f"{damping}D * {incoming_rank}"
    normalized_ranks = (
        expr(f"{rank} / sum(weight) AS {name}") for name, rank in rank_exprs.items()
    )
    return links.groupBy(expr(f"{side} AS node")).agg(*normalized_ranks)
