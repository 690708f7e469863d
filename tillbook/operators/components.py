"""Distributed connected components for grouping transitively linked records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    when,
)

from tillbook.operators.joins import lookup
from tillbook.session import materialize


def build_edges_by_key(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Build an edge from each ``node`` to its ``parent``, the minimum node with the same key.

    A key with n nodes produces n - 1 edges rather than all pairs.
    """
    bounds = df.groupBy(keys).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("greatest")
    )
    shared_keys = bounds.filter(col("parent") != col("greatest"))
    edges = lookup(df, shared_keys, keys, "inner").select(
        col(node_col).alias("node"), "parent"
    )
    return edges.filter(col("node") != col("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node as ``parent``. Root nodes have no row.

    Every edge must point from a ``node`` to a smaller ``parent``. Alternating large-star and
    small-star steps (Kiveris et al., 2014) flatten the graph. The iteration count is logarithmic in
    path length, and each step uses only aggregations and joins, so a high-degree node does not
    overload a single task.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, "parent")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    parent = col("parent")
    min_parent = col("least")
    child = when(parent == min_parent, col("node")).otherwise(parent)
    joined = lookup(edges, _get_min_parents(edges), "node", "inner")
    return joined.select(child.alias("node"), min_parent.alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    return (
        endpoints.groupBy("node")
        .agg(count_if(col("end") == 0).alias("parents"), count("*").alias("links"))
        .filter((col("parents") > 0) & (col("links") > 1))
        .isEmpty()
    )
