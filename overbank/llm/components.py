"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from overbank.operators.relational import join_skewed
from overbank.sources.workspace import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two integer columns. Large-star and small-star steps alternate until the graph
    is a star forest (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). This takes
    a logarithmic number of steps, even on long chains, and never increases the edge count.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = scratch.stage(edges.where(col("node") != col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(scratch.stage(_large_star(edges)))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_skewed(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(child_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("end", "hangs")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), bool_or("hangs").alias("hangs")
    )
    return degrees.where(col("hangs") & (col("degree") > 1)).count() == 0
