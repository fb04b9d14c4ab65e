"""Inspect the nodes of fitted trees and compute per-feature contributions to predictions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airlag.functions.constants import typed_literal
from airlag.models.trees import TreeModel
from airlag.operators.encoding import TreeFeatures
from airlag.sources.scratch import create_scratch_folder

_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


@dataclass(frozen=True)
class Node:
    """A tree node with the mean target of its training rows and, for internal nodes, the split.

    Values up to and including `threshold`, or in `left_values`, go left. Both use the modelling
    table's original values.
    """

    value: float
    feature: str | None = None
    threshold: float | None = None
    left_values: list[float] | None = None
    children: tuple[Node, ...] = ()
    # Sort key that reproduces MLlib's leaf index order. Set only on leaves.
    leaf_order: int | None = None

    def numbered(self, node_id: int = 1) -> Iterator[tuple[int, Node]]:
        """Yield (ID, node) pairs in preorder. The children of node n are 2n and 2n + 1."""
        yield node_id, self
        for side, child in enumerate(self.children):
            yield from child.numbered(2 * node_id + side)

    def paths(self) -> Iterator[tuple[Node, ...]]:
        """Yield the path from this node to each leaf, from left to right."""
        if not self.children:
            yield (self,)
        for child in self.children:
            yield from ((self, *path) for path in child.paths())


def read_trees(spark: SparkSession, model: TreeModel) -> list[Node]:
    """Return each tree's root. PySpark exposes nodes only through a saved model's node table."""
    path = f"{create_scratch_folder(spark)}/model"
    model.ensemble.save(path)
    trees: dict[int, dict[int, Row]] = {}
    for tree_id, node in (
        spark.read.schema(_SAVED_NODES_SCHEMA).parquet(f"{path}/data").collect()
    ):
        trees.setdefault(tree_id, {})[node.id] = node
    return [
        _decode_node(trees[tree_id], 0, model.features) for tree_id in sorted(trees)
    ]


def _decode_node(
    nodes: Mapping[int, Row], node_id: int, features: TreeFeatures
) -> Node:
    node = nodes[node_id]
    if node.leftChild < 0:
        return Node(node.prediction, leaf_order=node_id)
    children = tuple(
        _decode_node(nodes, child, features)
        for child in (node.leftChild, node.rightChild)
    )
    slot, split_values = node.split
    if slot >= len(features.columns):
        # A split on a carrier's indicator sends all other carriers left, including unseen ones.
        carrier_indices = range(features.carrier_indicators + 2)
        others = [
            float(i) for i in carrier_indices if i != slot - len(features.columns)
        ]
        return Node(
            node.prediction, "uniquecarrierint", left_values=others, children=children
        )
    name = features.columns[slot]
    if name not in features.categories:
        return Node(node.prediction, name, threshold=split_values[0], children=children)
    # Values not in `left_values` go right, so swap the children if MLlib sends unseen values left.
    left_indices = set(split_values)
    swapped = features.unknown_position(name) in left_indices
    categories = enumerate(features.categories[name])
    left_values = sorted(
        value for index, value in categories if (index in left_indices) != swapped
    )
    children = children[::-1] if swapped else children
    return Node(node.prediction, name, left_values=left_values, children=children)


def _sum_over_trees(
    df: DataFrame,
    model: TreeModel,
    output_cols: Sequence[str],
    evaluate_path: Callable[[Sequence[Node]], Sequence[float]],
) -> DataFrame:
    """Add `prediction` and the tree-weighted sums of `evaluate_path` over a row's decision paths.

    A leaf identifies its path, so the values are precomputed per leaf and looked up for each row.
    """

    def get_sorted_paths(root: Node) -> list[tuple[Node, ...]]:
        return sorted(root.paths(), key=lambda path: path[-1].leaf_order)

    trees = zip(read_trees(df.sparkSession, model), model.tree_weights, strict=True)
    values_by_leaf = [
        [
            [weight * value for value in evaluate_path(path)]
            for path in get_sorted_paths(root)
        ]
        for root, weight in trees
    ]
    row_leaf_values = F.zip_with(
        typed_literal(values_by_leaf, "array<array<array<double>>>"),
        vector_to_array("_leaves"),
        lambda tree, leaf: tree[leaf.cast("int")],
    )
    sums = {
        name: F.expr(f"aggregate(_reached, 0D, (total, tree) -> total + tree[{index}])")
        for index, name in enumerate(output_cols)
    }
    scored_df = model.score(df, leaves="_leaves").withColumn(
        "_reached", row_leaf_values
    )
    return scored_df.withColumns(sums).drop("_leaves", "_reached")


def with_contributions(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add `prediction`, `base_value` and a `FEATURE_contribution` column for each feature.

    At each split on the decision path, the change in mean from parent to child is attributed to
    the split feature. The base value and the contributions sum to the prediction.
    """

    def compute_contributions(path: Sequence[Node]) -> list[float]:
        contributions = dict.fromkeys(model.features.columns, 0.0)
        for parent, child in pairwise(path):
            contributions[parent.feature] += child.value - parent.value
        return [path[0].value, *contributions.values()]

    output_cols = [
        "base_value",
        *(f"{name}_contribution" for name in model.features.columns),
    ]
    return _sum_over_trees(df, model, output_cols, compute_contributions)


def with_depth_predictions(
    df: DataFrame, forest: TreeModel, depths: Sequence[int]
) -> DataFrame:
    """Add `depth_N` for each depth N: the forest's prediction with its trees truncated at N."""

    def predict_at_depths(path: Sequence[Node]) -> list[float]:
        return [path[: depth + 1][-1].value for depth in depths]

    return _sum_over_trees(
        df, forest, [f"depth_{depth}" for depth in depths], predict_at_depths
    )
