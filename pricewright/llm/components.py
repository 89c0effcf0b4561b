"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the undirected edges (`a`, `b`) to its `root`, the smallest node in its component.

    Nodes are non-null values of any orderable type. Each iteration links a node to its smallest neighbour, applies
    pointer jumping, and rewrites its other edges to connect the endpoints' parents (Liu and Tarjan, 2019).
    Tree depth halves with each iteration and the edge count never grows. Both sides of each join are
    plain shuffles, so adaptive query execution splits the skewed root key of a huge component across tasks.
    """
    edges = _orient_edges(edges)
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("lower").alias("root")))
        joined = edges.join(parents, "node").selectExpr(
            "node AS child", "root AS parent", "lower AS node"
        )
        updated_edges = joined.join(parents, "node", "left").selectExpr(
            "if(node = parent, child, parent) AS a",
            "coalesce(root, node) AS b",
            "node != parent OR root IS NOT NULL AS changed",
        )
        updated_edges = checkpoint(updated_edges.distinct())
        if not updated_edges.filter("changed").count():
            return parents
        edges = _orient_edges(_reset_size_estimate(updated_edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    """Drop the size estimate, which survives checkpoints and multiplies with each join until it exhausts memory."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )
