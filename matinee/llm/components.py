"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.stages import store
from matinee.operators.lookups import attach


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, given edges from `node` to a smaller id `lower`.

    The root is the smallest id and has no row of its own. In each iteration every node takes its
    smallest neighbour as parent, shortcuts to its grandparent, and moves its other edges to the
    parents (Liu and Tarjan, 2019). Path lengths halve, so the number of iterations is logarithmic
    in the component size.
    """
    edges = store(edges.filter(F.col("lower") < F.col("node")).distinct(), "edges")
    while True:
        parents = store(
            edges.groupBy("node").agg(F.min("lower").alias("root")), "parents"
        )
        lower_parents = parents.select(
            F.col("node").alias("lower"), F.col("root").alias("beyond")
        )
        is_parent_edge = F.col("lower") == F.col("root")
        endpoints = [
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("root")),
            F.coalesce("beyond", "lower"),
        ]
        rewired = attach(edges, "left", node=parents, lower=lower_parents).select(
            F.greatest(*endpoints).alias("node"),
            F.least(*endpoints).alias("lower"),
            (~is_parent_edge | F.col("beyond").isNotNull()).alias("moved"),
        )
        next_edges = store(
            rewired.groupBy("node", "lower").agg(F.max("moved").alias("moved")), "edges"
        )
        if next_edges.filter("moved").isEmpty():
            return parents
        edges = next_edges.filter(F.col("lower") < F.col("node")).drop("moved")
