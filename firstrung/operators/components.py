"""Find connected components by alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size rather than with its diameter, the edge count never
increases, and no task needs all the neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import passing_stages, stage


def with_component(
    nodes: DataFrame, node_col: str, raw_edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the smallest node ID in each node's connected component.

    ``raw_edges`` has two endpoint columns, in either order; self-loops and duplicates are allowed.
    """
    src, dst = raw_edges.columns
    oriented_edges = raw_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    with passing_stages(raw_edges.sparkSession) as materialize:
        edges = materialize(oriented_edges.filter(col("high") != col("low")).distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)).distinct())
        roots = stage(
            edges.select(col("high").alias(node_col), col("low").alias(output_col))
        )
    return lookup_join(nodes, roots, [node_col], "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "left")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
