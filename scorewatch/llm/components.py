"""Distributed connected components for large graphs, including those with high-degree nodes.

Alternates large-star and small-star steps (Kiveris et al., 2014). Neither step increases the edge
count, and after a logarithmic number of iterations every node points to its component's minimum id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from scorewatch.llm.frames import checkpoint_and_clean_shuffles, with_group_summary


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for every node except each component's minimum.

    ``edge_list`` has two id columns. Edge direction, duplicates and self-loops are ignored.
    """
    pairs = edge_list.toDF("a", "b").filter(col("a") != col("b"))
    edges = checkpoint_and_clean_shuffles(
        pairs.select(greatest("a", "b").alias("node"), least("a", "b").alias("to"))
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_clean_shuffles(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("to", "component_id")


def with_components(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag marking the minimum ``key`` of each component.

    A row with no edges uses its own ``key`` as its component id.
    """
    component_id = coalesce("component_id", key)
    return df.join(components.withColumnRenamed("node", key), key, "left").withColumns(
        {"component_id": component_id, "kept": component_id == col(key)}
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, to, to, node) AS (node, to)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    is_unconverged = (count("*") > 1) & (F.min("to") < col("node"))
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("tangled"))
    )
    return nodes.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_summary(
        _symmetrize_edges(edges), "node", "to", least=F.min("to")
    )
    return neighbours.filter(col("to") > col("node")).select(
        col("to").alias("node"), least("node", "least").alias("to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_summary(edges, "node", "to", least=F.min("to"))
    source = when(col("to") == col("least"), col("node")).otherwise(col("to"))
    return smaller_neighbours.select(
        source.alias("node"), col("least").alias("to")
    ).distinct()
