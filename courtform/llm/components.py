"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from courtform.operators.lookup import LookupTable
from courtform.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Edges are (``node``, ``root``) pairs with node > root. A component's smallest node gets no row.
    Each iteration hooks a node's other roots to its smallest root and does one pointer jump, so
    chains collapse in a logarithmic number of iterations (Liu and Tarjan, 2019). Roots can be hot
    keys, so joins on them use `LookupTable`.
    """
    while True:
        min_roots = materialize(
            edges.groupBy("node").agg(F.min("root").alias("pointer"))
        )
        parents = LookupTable(min_roots, ["node"])
        with_parent = parents.join(edges, pointer="least")
        with_grandparent = parents.join(with_parent, node="least", pointer="beyond")
        is_min_root = col("root") == col("least")
        next_edges = materialize(
            with_grandparent.groupBy(
                when(is_min_root, col("node")).otherwise(col("root")).alias("hooked"),
                coalesce("beyond", "least").alias("target"),
            ).agg(bool_or(~is_min_root | col("beyond").isNotNull()).alias("moved"))
        )
        edges = next_edges.select(
            col("hooked").alias("node"), col("target").alias("root")
        )
        if next_edges.filter("moved").isEmpty():
            return edges
