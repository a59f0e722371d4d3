"""Connected components by star contraction.

Follows Kiveris et al., "Connected components in MapReduce and beyond" (2014). The number of iterations grows
with the logarithm of a component's size rather than with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from claimtally.operators.joins import skew_aware_join
from claimtally.workspace import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to its parent's smallest neighbour, if that is smaller than the parent."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = skew_aware_join(edges, grandparents, "parent", "left", split_left=["node"])
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its parents to the smallest of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    other_parents = skew_aware_join(
        edges, min_parents, "node", split_left=["parent"]
    ).filter("parent != least")
    return (
        min_parents.union(other_parents.select("parent", "least"))
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, to its parent."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter("is_child = 1 AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by its smallest node.

    The smallest node of each component is omitted from the result.
    """
    directed_edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    edges = materialize(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")
