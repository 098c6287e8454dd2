"""Connected components using only joins and aggregations.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It never increases the edge count, and reduces each component to a star around its
smallest node in a number of iterations logarithmic in the component's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.groups import with_group_aggregates
from tablemill.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``edges`` must have two columns of the same orderable type. Edges are undirected; duplicates,
    self-loops and edges with a null endpoint are ignored. The output omits isolated nodes and each
    component's smallest node. Every iteration is materialized to shared storage, so losing an
    executor means recomputing at most one iteration.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    current_edges = valid_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    current_edges = materialize(current_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges).distinct()).distinct()
        )
    return current_edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = _with_min_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return neighbours_df.selectExpr("other AS node", "least(node, smallest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours_df = _with_min_neighbour(edges)
    return neighbours_df.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        F.min("other").alias("smallest"), F.count("*").alias("neighbours")
    )
    return node_stats.filter("smallest < node AND neighbours > 1").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", ["other"], F.min("other").alias("smallest")
    )
