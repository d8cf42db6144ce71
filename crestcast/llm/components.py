"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from crestcast.operators.lookups import skew_safe_join
from crestcast.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest ``root`` in its component.

    Expects ``(node, root)`` edges with ``root < node``. The smallest node of each component has no
    output row. Alternates large-star and small-star steps (Kiveris et al., SoCC 2014), so the edge
    count never grows and long chains converge in few iterations. Each node's neighbours are
    aggregated with ``min`` and joined back, so no task collects an entire component.
    """
    edges = materialize(edges.select("node", "root").distinct(), "links")
    while not _is_star_forest(edges):
        parent_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
        root = coalesce("lowest", "root").alias("root")
        large_star = skew_safe_join(edges, parent_roots, ["root"], "left").select(
            "node", root
        )
        node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
        small_star = skew_safe_join(
            large_star, _min_root_per_node(large_star), ["node"]
        ).select(node, "lowest")
        edges = materialize(small_star.toDF("node", "root").distinct(), "links")
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root is itself a child."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("n_roots"), count("*").alias("n")
    )
    return degrees.filter("n_roots > 0 AND n > 1").isEmpty()
