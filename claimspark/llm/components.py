"""Connected components for distributed edge tables and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.joins import join_summary
from claimspark.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star, which takes about log(n) rounds and never increases
    the edge count. Each step is a min aggregation with a map-side combine and a join that Spark
    can split on skew, so high-degree nodes do not overload a single task.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]``, updating ``labels`` in place.

    ``labels`` maps each element to the smallest member of its set.
    """
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((roots := labels[labels]) != labels).any():
            labels[:] = roots


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_summary(edges, minima, ["root"], "left").selectExpr(
        "node", "nvl(least, root) root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_summary(edges, _min_root_per_node(edges), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_larger) AND count(*) > 1 AS is_inner")
    )
    return degrees.filter("is_inner").count() == 0
