"""Distributed connected components for graphs that do not fit on one machine.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). No step increases the edge count, and each needs only a per-node minimum,
so the neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from sunledger.operators.rows import join_skewed_to_aggregate
from sunledger.runtime import MAX_BROADCAST_KEYS, materialize

EDGES_PER_TASK = 100_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each connected `node` with the smallest node reachable from it, as `component`.

    The two columns of `edges_df` are the edge endpoints. The smallest node of each component is
    omitted, so the result is meant for a left join. Edges with a null endpoint are ignored.
    """
    src, dst = (edges_df[name] for name in edges_df.columns)
    directed_df = edges_df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("to")
    )
    graph_df = materialize(directed_df.distinct(), "edges")
    graph_ops = _GraphOperations(graph_df.count())
    while not graph_ops.is_stars(graph_df):
        graph_df = materialize(
            graph_ops.small_star(graph_ops.large_star(graph_df)), "edges"
        )
    return graph_df.withColumnRenamed("to", "component")


def with_component(
    df: DataFrame, node_column: str, components_df: DataFrame
) -> DataFrame:
    """Add the `component` of the node in `node_column`. An isolated node is its own component."""
    labelled_df = df.join(
        components_df.withColumnRenamed("node", node_column), node_column, "left"
    )
    return labelled_df.withColumn("component", coalesce("component", node_column))


class _GraphOperations:
    """Star operations on a graph of at most `n_edges` edges, each directed from `node` to a smaller node `to`.

    The algorithm runs many short steps, so partition counts and join strategies are based on the edge
    count rather than the session defaults.
    """

    def __init__(self, n_edges: int) -> None:
        self._tasks = n_edges // EDGES_PER_TASK + 1
        self._is_broadcastable = n_edges <= MAX_BROADCAST_KEYS

    def large_star(self, edges_df: DataFrame) -> DataFrame:
        """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
        rewired_df = self._with_lowest(edges_df, "to").select(
            "node", coalesce("lowest", "to").alias("to")
        )
        return rewired_df.distinct().coalesce(self._tasks)

    def small_star(self, edges_df: DataFrame) -> DataFrame:
        """Connect each node and its smaller neighbours to the smallest of them."""
        node = when(col("to") == col("lowest"), col("node")).otherwise(col("to"))
        rewired_df = self._with_lowest(edges_df, "node").select(
            node.alias("node"), col("lowest").alias("to")
        )
        return rewired_df.distinct().coalesce(self._tasks)

    def is_stars(self, edges_df: DataFrame) -> bool:
        """Check for convergence: every node with an outgoing edge has degree 1."""
        endpoints_df = edges_df.select(
            posexplode(array("to", "node")).alias("is_upper", "end")
        )
        degrees_df = endpoints_df.groupBy("end").agg(
            F.max("is_upper").alias("is_upper"), count("*").alias("degree")
        )
        return (
            degrees_df.coalesce(self._tasks)
            .filter((col("is_upper") == 1) & (col("degree") > 1))
            .isEmpty()
        )

    def _with_lowest(self, edges_df: DataFrame, end: str) -> DataFrame:
        """Add `lowest`, the smallest out-neighbour of the endpoint in the column named by `end`."""
        min_neighbours_df = (
            edges_df.groupBy("node")
            .agg(F.min("to"))
            .coalesce(self._tasks)
            .toDF(end, "lowest")
        )
        if self._is_broadcastable:
            return edges_df.join(broadcast(min_neighbours_df), end, "left")
        return join_skewed_to_aggregate(edges_df, min_neighbours_df, end, "left")
