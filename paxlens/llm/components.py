"""Task-local and distributed connected components for the duplicate graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from paxlens.llm.skew import with_group_aggregates
from paxlens.session import checkpoint
from paxlens.sources.scratch import ScratchDirectory


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the ``left``/``right`` index pairs and return the updated roots.

    In both input and output, a root is the smallest index in its component. Tasks emit roots
    instead of edges, so the output is one row per node regardless of edge density.
    """
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def merge_block(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Like ``merge_roots``, but for a boolean adjacency matrix between ``left`` and ``right``.

    Merging one edge per row and per column first connects most of a dense component, which avoids
    materializing its redundant edges.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    i = np.append(rows, adjacency.argmax(axis=0)[columns])
    j = np.append(adjacency.argmax(axis=1)[rows], columns)
    roots = merge_roots(roots, left[i], right[j])
    i, j = np.nonzero(adjacency & (roots[left, None] != roots[right]))
    return merge_roots(roots, left[i], right[j])


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    Each edge points from a ``node`` to a smaller ``parent``. Alternating large-star and small-star
    steps (Kiveris et al., 2014) turn every component into a star rooted at its smallest node in
    roughly O(log n) iterations. No step collects adjacency lists: neighbours are reduced with
    ``min`` before the shuffle, and adaptive execution splits skewed joins on high-degree nodes.
    """
    with ScratchDirectory(nodes.sparkSession) as scratch:
        edges = scratch.advance(edges.select("node", "parent").distinct())
        while not _is_star_forest(edges):
            edges = scratch.advance(_small_star(_large_star(edges)))
        roots_df = edges.select(col("parent").alias("node"), "parent").distinct()
        members_df = edges.unionByName(roots_df).join(
            nodes.select("node", "first_id"), "node"
        )
        component_id = F.min("first_id").alias("component_id")
        labelled_df = with_group_aggregates(
            members_df, "parent", component_id, spread_by="node"
        )
        components_df = checkpoint(labelled_df.select("node", "component_id"))
    joined_df = nodes.join(components_df, "node", "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "first_id"))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
    new_parent = coalesce("lowest", "parent").alias("parent")
    return edges.join(grandparents_df, "parent", "left").select("node", new_parent)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to that node's minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = edges.join(_get_min_parents(edges), "node")
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    violates_star = bool_or("is_child") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
