"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration runs two aggregations and two joins over the edges, and a path converges in a
logarithmic number of iterations. A node's neighbours are never collected into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    The input has the same columns and is treated as undirected. Root nodes have no output row.
    """
    edges = staged(
        edges.filter("node != parent").select(*_orient_edge("node", "parent"))
    )
    while not _is_star_forest(edges):
        edges = staged(_small_star(staged(_large_star(edges))))
    return edges


def _orient_edge(src_col: str, dst_col: str) -> tuple:
    return F.greatest(src_col, dst_col).alias("node"), F.least(src_col, dst_col).alias(
        "parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    vertices = edges.selectExpr("posexplode(array(parent, node)) AS (is_child, vertex)")
    flags = vertices.groupBy("vertex").agg(
        F.expr("max(is_child) = 1 AND count(*) > 1 AS is_inner")
    )
    return not flags.filter("is_inner").count()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = edges.join(min_parents, "parent", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined_df = edges.join(_get_min_parents(edges), "node")
    node_expr = "if(parent = lowest, node, parent) AS node"
    return joined_df.selectExpr(node_expr, "lowest AS parent").distinct()
