"""Gradient-boosted trees for binary classification, with training and inference in Spark SQL.

Each tree level requires one aggregation, which sums the gradients of the logistic loss per leaf,
feature and bin (Chen and Guestrin, 2016). The fitted model is a single SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from squadledger.llm.execution import materialize_table

# Features are integers below this limit, which bounds the histograms collected to the driver.
N_BINS = 64

_L2_PENALTY = 1.0
_MIN_GAIN = 4.0

# Clip the Newton step, which overshoots on rare labels because the Hessian is tiny.
_MAX_STEP = 4.0


@dataclass(eq=False)
class TreeNode:
    """A leaf that adds ``value`` to the log odds, or a split on ``feature <= cut``."""

    value: float = 0.0
    feature: str | None = None
    cut: int = 0
    children: tuple[TreeNode, ...] = ()

    def sql(self, leaf_fn: Callable[[TreeNode], object]) -> str:
        """Build a SQL expression that routes a row to its leaf and returns ``leaf_fn(leaf)``."""
        if not self.children:
            return str(leaf_fn(self))
        left, right = (child.sql(leaf_fn) for child in self.children)
        return f"IF(`{self.feature}` <= {self.cut}, {left}, {right})"


def bin_feature(value: Column, width: float = 1.0) -> Column:
    """Assign a non-negative value to a fixed-width bin. The last bin has no upper bound."""
    return F.least(F.floor(value / width), F.lit(N_BINS - 1)).cast("int")


def predict_probability(trees: Sequence[TreeNode]) -> Column:
    """Predict the positive-class probability from a row's feature columns."""
    log_odds = " + ".join(tree.sql(lambda leaf: f"{leaf.value:.6e}") for tree in trees)
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int,
    max_depth: int,
    learning_rate: float = 0.5,
) -> list[TreeNode]:
    """Fit boosted trees on all rows, using ``bin_feature`` features and a non-null boolean label.

    The first tree is the smoothed prior, which is 0.5 for empty input. Training stops early when no
    split exceeds the minimum gain. Ties are broken by feature order, then by lowest threshold.
    """
    aggs = [F.count("*").alias("n_rows"), F.count_if(label).alias("n_positive")]
    counts = materialize_table(df.groupBy(*features).agg(*aggs))
    n_rows, n_positive = (
        n or 0 for n in counts.agg(F.sum("n_rows"), F.sum("n_positive")).first()
    )
    trees = [TreeNode(math.log((n_positive + 1) / (n_rows - n_positive + 1)))]
    for _ in range(n_trees):
        root = TreeNode()
        leaves = [root]
        for _ in range(max_depth):
            histograms = (
                _compute_histograms(counts, features, trees, root, leaves)
                if leaves
                else []
            )
            for leaf_index, bins in groupby(histograms, attrgetter("leaf")):
                _split_leaf(leaves[leaf_index], list(bins), features, learning_rate)
            leaves = [child for leaf in leaves for child in leaf.children]
        if not root.children:
            break
        trees.append(root)
    return trees


def _compute_histograms(
    counts: DataFrame,
    features: Sequence[str],
    trees: list[TreeNode],
    root: TreeNode,
    leaves: list[TreeNode],
) -> list[Row]:
    """Collect gradient and Hessian sums, sorted by leaf index, feature index and bin."""
    leaf_index = F.expr(
        root.sql(lambda node: leaves.index(node) if node in leaves else -1)
    )
    expected_positives = F.col("n_rows") * F.col("p")
    histograms = (
        counts.withColumns({"leaf": leaf_index, "p": predict_probability(trees)})
        .filter(F.col("leaf") >= 0)
        .select("*", F.posexplode(F.array(*features)).alias("feature", "bin"))
        .groupBy("leaf", "feature", "bin")
        .agg(
            F.sum(expected_positives - F.col("n_positive")).alias("gradient"),
            F.sum(expected_positives * (1 - F.col("p"))).alias("curvature"),
        )
    )
    return sorted(histograms.collect())


def _split_leaf(
    leaf: TreeNode, bins: list[Row], features: Sequence[str], learning_rate: float
) -> None:
    """Apply the best split to a leaf in place, if its gain exceeds ``_MIN_GAIN``."""
    best_gain = _MIN_GAIN
    for feature_index, histogram in groupby(bins, attrgetter("feature")):
        histogram = list(histogram)
        gradient = sum(row.gradient for row in histogram)
        hessian = sum(row.curvature for row in histogram)
        left_gradient = left_hessian = 0.0
        for row in histogram[:-1]:
            left_gradient = left_gradient + row.gradient
            left_hessian = left_hessian + row.curvature
            right_sums = (gradient - left_gradient, hessian - left_hessian)
            child_sums = [(left_gradient, left_hessian), right_sums]
            # Round so that Spark's floating-point summation order does not affect tie-breaking.
            gain = round(
                sum(_gain(*sums) for sums in child_sums) - _gain(gradient, hessian), 6
            )
            if gain > best_gain:
                best_gain, leaf.feature, leaf.cut = (
                    gain,
                    features[feature_index],
                    row.bin,
                )
                leaf.children = tuple(
                    TreeNode(learning_rate * _step(*sums)) for sums in child_sums
                )


def _gain(gradient: float, hessian: float) -> float:
    return gradient**2 / (hessian + _L2_PENALTY)


def _step(gradient: float, hessian: float) -> float:
    return max(-_MAX_STEP, min(_MAX_STEP, -gradient / (hessian + _L2_PENALTY)))
