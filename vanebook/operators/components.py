"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from vanebook.operators.joins import join_aggregate
from vanebook.sources.files import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that is linked to another with its ``component``, identified by its minimum node."""
    edges = links.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("peer")
    )
    edges = materialize(edges.where(col("node") != col("peer")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("peer").distinct()
    return edges.union(roots.select("peer", "peer")).toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("peer").alias("node"), col("node").alias("peer"))
    return edges.select(inline(array(struct("node", "peer"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_aggregate(
        edges, edges.groupBy("node").agg(F.min("peer").alias("least")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("peer") > col("node")
    )
    return larger_neighbours.select(
        col("peer").alias("node"), least("node", "least").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src_node = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    return (
        _with_min_neighbour(edges)
        .select(src_node.alias("node"), col("least").alias("peer"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("peer").alias("least"), count("*").alias("degree"))
    )
    return nodes.where((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
