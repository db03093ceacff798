"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with the longest path, and the number of edges never
increases. Every edge is directed from the larger `node` to the smaller `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.joins import join_lookup
from tickerlake.session import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = join_lookup(edges, grandparents_df, "parent", "left")
    return joined_df.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = join_lookup(edges, _get_min_parents(edges), "node")
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, has_parent)"
    )
    flagged_df = endpoints_df.groupBy("member").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS tangled")
    )
    return flagged_df.filter("tangled").count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    directed_df = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = materialize(directed_df.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")
