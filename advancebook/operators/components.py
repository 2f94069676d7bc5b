"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations is roughly logarithmic in the longest path length.
"""

from pyspark.sql import Column, DataFrame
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

from advancebook.operators.joins import spread_join
from advancebook.operators.sizing import materialize_if_large
from advancebook.sources.scratch import materialize


def build_edges_by_shared_keys(
    memberships: DataFrame, node_col: str, key_cols: list[str]
) -> DataFrame:
    """Build edges connecting nodes with equal values in the non-null columns ``key_cols``.

    Each node is linked to the smallest in its group, so connecting n nodes takes n - 1 edges.
    """
    members = memberships.select(node_col, *key_cols).distinct()
    anchors = (
        members.groupBy(key_cols)
        .agg(F.min(node_col).alias("anchor"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return spread_join(members, anchors, key_cols, keys_like=memberships).select(
        node_col, "anchor"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its smallest connected node.

    Isolated nodes and the smallest node of each component have no row in the result.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = materialize(oriented.filter(col("high") != col("low")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges), keys_like=edges))
    return edges.toDF("node", "component")


def with_component(
    nodes: DataFrame, node_col: str, components: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add ``component`` and per-component aggregates to a DataFrame with one row per node."""
    labelled = nodes.join(
        components.withColumnRenamed("node", node_col), node_col, "left"
    )
    members = materialize_if_large(
        labelled.withColumn("component", coalesce("component", node_col))
    )
    return spread_join(
        members, members.groupBy("component").agg(*aggregates), "component", "left"
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's smallest lower neighbour, if any."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return spread_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined = spread_join(edges, _get_min_neighbours(edges), "high", "left", keys_like)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), count("*").alias("neighbours"))
        .filter((col("is_high") == 1) & (col("neighbours") > 1))
        .isEmpty()
    )
