"""Gradient-boosted trees: trained by Spark ML, scored in batches inside Python tasks."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BoostedTrees:
    """A trained model as one table of nodes: feature, threshold, left, right, value."""

    def __init__(self, nodes: np.ndarray, roots: list[int], depth: int):
        self.nodes, self.roots, self.depth = nodes, roots, depth

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The chance of the positive class for each row of ``features``."""
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for root in self.roots:
            at = np.full(len(features), root)
            for _ in range(self.depth):
                node = self.nodes[at]
                left = features[rows, node[:, 0].astype(int)] <= node[:, 1]
                at = np.where(left, node[:, 2], node[:, 3]).astype(int)
            total += self.nodes[at, 4]
        return 1 / (1 + np.exp(-2 * total))


def train(samples: DataFrame, trees: int = 10, depth: int = 4) -> BoostedTrees | None:
    """Fit on (features array<double>, label double); None unless both classes occur.

    With a column ``n``, a row stands for so many equal ones.
    """
    if len(samples.select("label").distinct().take(2)) < 2:
        return None
    n = F.col("n") if "n" in samples.columns else F.lit(1)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=7, weightCol="n").fit(
        samples.select(array_to_vector("features").alias("features"), "label", n.cast("double").alias("n")))
    nodes: list[list[float]] = []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0.0, 0.0, at, at, weight * node.prediction()])  # a leaf leads to itself
        if node.subtreeDepth():
            split = node.split()
            left, right = add(node.leftChild(), weight), add(node.rightChild(), weight)
            nodes[at][:4] = [split.featureIndex(), split.threshold(), left, right]
        return at

    roots = [add(tree._java_obj.rootNode(), weight)
             for tree, weight in zip(model.trees, model.treeWeights)]
    return BoostedTrees(np.array(nodes), roots, depth)
