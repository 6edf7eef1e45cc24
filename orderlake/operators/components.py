"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with the longest path, and the number of edges never increases.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from orderlake.functions.reshape import stack_named_rows
from orderlake.operators.joins import lookup
from orderlake.sources.scratch import IterationCheckpointer


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return the `component` (its minimum node ID) and `component_size` for each `node` with an edge to another."""
    edge_checkpointer = IterationCheckpointer("edges")
    node_checkpointer = IterationCheckpointer("nodes")
    contractions = cycle((_large_star, _small_star))
    edges = _canonicalize_edges(edges, col(source_col), col(target_col))
    while True:
        edges = edge_checkpointer.advance(edges)
        nodes = node_checkpointer.advance(_nodes(edges))
        if nodes.filter("NOT settled").isEmpty():
            break
        edges = next(contractions)(edges, nodes)
    sizes = nodes.filter("node = least").select(
        "least", (col("degree") + 1).alias("component_size")
    )
    members = lookup(nodes, sizes, ["least"], weight="component_size")
    return members.select("node", col("least").alias("component"), "component_size")


def _canonicalize_edges(df: DataFrame, source: Column, target: Column) -> DataFrame:
    endpoints = greatest(source, target).alias("high"), least(source, target).alias(
        "low"
    )
    return df.filter(source != target).select(*endpoints).distinct()


def _nodes(edges: DataFrame) -> DataFrame:
    """Return each node's degree, the minimum ID among it and its neighbours, and whether it is a star root or leaf."""
    endpoints = {"high": {"node": col("high")}, "low": {"node": col("low")}}
    smaller_neighbours = count_if(col("side") == "high")
    degree = count("*")
    converged = (smaller_neighbours == 0) | (degree == 1)
    per_node = edges.select(stack_named_rows("side", endpoints), "low").groupBy("node")
    return per_node.agg(
        F.min("low").alias("least"), degree.alias("degree"), converged.alias("settled")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    joined = lookup(
        edges, nodes.withColumnRenamed("node", "low"), ["low"], weight="degree"
    )
    return _canonicalize_edges(joined, col("high"), col("least"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    joined = lookup(
        edges, nodes.withColumnRenamed("node", "high"), ["high"], weight="degree"
    )
    source = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(joined, source, col("least"))
