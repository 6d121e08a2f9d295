"""Connected components of a graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.lookup import LookupTable
from tickmart.sources.workspace import materialize_with_metrics


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges must satisfy ``node > parent``. Each pass links a node's other parents to its smallest
    parent, then shortcuts every edge to the grandparent (Liu and Tarjan, 2019). Long chains halve
    in each pass, and the number of edges never grows.
    """
    edges_df, metrics = materialize_with_metrics(
        edges_df.distinct(), moved=F.count("*")
    )
    while metrics["moved"]:
        min_parents = LookupTable(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")), ["node"]
        )
        linked_df = min_parents.attach(edges_df.select("node", "parent")).selectExpr(
            "if(parent = least, node, parent) AS child",
            "least AS node",
            "parent != least AS hooked",
        )
        shortcut_df = min_parents.attach(linked_df, "left").selectExpr(
            "child",
            "coalesce(least, node) AS parent",
            "hooked OR least IS NOT NULL AS moved",
        )
        edges_df, metrics = materialize_with_metrics(
            shortcut_df.groupBy(F.col("child").alias("node"), "parent").agg(
                F.bool_or("moved").alias("moved")
            ),
            moved=F.count_if("moved"),
        )
    return edges_df.selectExpr("node", "parent AS root")


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` pair under their smallest label (local union-find)."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels
