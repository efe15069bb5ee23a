"""Connected components of a graph held in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneloop.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable, for all nodes of the edges (a, b).

    Each round points every node at the smallest label around it, then at that
    label's own label, so chains shorten by half or more. Nodes may not be null.
    """
    both = staged(edges.filter("a <> b").distinct(), "graph_edges")
    both = both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "graph_labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        step = staged(step.join(jump, "via", "left").select("node", "old", F.least("via", "far").alias("label")), "graph_labels")
        labels = step.select("node", "label")
        if step.filter("label <> old").isEmpty():
            return labels


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable number of each of the nodes 0 to n - 1, in memory."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = np.minimum(new, new[new])
        new = new[new]
        if (new == label).all():
            return label
        label = new
