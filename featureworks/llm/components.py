"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.lookups import adaptive_skew_join
from featureworks.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with ``component``, the smallest id in its connected component.

    The smallest id of each component has no output row. The iteration count is logarithmic even for a chain. Neighbours
    of high-degree nodes are never collected: they only pass through a min aggregation and joins that Spark can split.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("id"),
        F.least(*edge_list.columns).alias("component"),
    )
    edges = edges.filter("id != component")
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("component").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour, if that is smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("id", "component")
    joined = adaptive_skew_join(edges, min_neighbours, ["component"], "left")
    return joined.select("id", F.coalesce("smallest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_id = F.when(F.col("component") == F.col("smallest"), F.col("id")).otherwise(
        F.col("component")
    )
    joined = adaptive_skew_join(edges, _smallest_neighbours(edges), ["id"])
    return joined.select(
        source_id.alias("id"), F.col("smallest").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr("id", "true AS points").union(
        edges.selectExpr("component", "false")
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(points) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
