"""A decision tree over an array of numeric features, evaluated as a column expression."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_repeat, get, lit, when

from classmill.functions.arrays import constant_array
from classmill.sources.tables import create_small_dataframe

ROOT = "T"

NODE_SCHEMA = (
    "node_path string, feature int, threshold double, label int, "
    "row_count bigint, correct bigint, gain double"
)


class Node(NamedTuple):
    """A tree node identified by its path: ``T`` is the root, and each child appends ``L`` or ``R``.

    Rows whose ``feature`` is at most ``threshold`` go left. ``label`` is the predicted class,
    ``row_count`` the number of training rows at the node, and ``correct`` the number in that class.
    """

    node_path: str
    feature: int | None
    threshold: float | None
    label: int
    row_count: int | None = None
    correct: int | None = None
    gain: float | None = None

    @property
    def depth(self) -> int:
        return len(self.node_path) - 1


class TreeSummary(NamedTuple):
    """Size and training accuracy of a fitted tree."""

    depth: int
    leaves: int
    train_rows: int
    correct: int

    @property
    def train_accuracy(self) -> float | None:
        return self.correct / self.train_rows if self.train_rows else None


class _Step(NamedTuple):
    """A node's split condition and child indices. Terminal branches point to the node itself."""

    feature: int
    threshold: float
    left: int
    right: int


class DecisionTree:
    """An in-memory decision tree; see ``tree_table`` for larger trees.

    The tree may be incomplete: traversal stops where a split is invalid or a child is missing.
    """

    def __init__(self, nodes: Iterable[Node], width: int):
        self.nodes = sorted(nodes, key=lambda node: node.node_path)
        self.width = width

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node and one column per ``Node`` field."""
        return create_small_dataframe(spark, self.nodes, NODE_SCHEMA)

    @property
    def depth(self) -> int:
        return max((node.depth for node in self.nodes), default=0)

    def summary(self) -> TreeSummary:
        """Summarize the tree from its leaf counts, without rescanning the training data."""
        leaves = [node for node in self.nodes if node.feature is None]
        num_rows = sum(leaf.row_count for leaf in leaves)
        num_correct = sum(leaf.correct for leaf in leaves)
        return TreeSummary(self.depth, len(leaves), num_rows, num_correct)

    def cut(self, max_depth: int) -> Self:
        """Return the tree pruned to ``max_depth``, equivalent to training with that depth limit."""
        nodes = (
            (
                node._replace(feature=None, threshold=None, gain=None)
                if node.depth == max_depth
                else node
            )
            for node in self.nodes
            if node.depth <= max_depth
        )
        return DecisionTree(nodes, self.width)

    def transform(
        self, df: DataFrame, features: Column | str, is_valid: Column | bool = True
    ) -> DataFrame:
        """Add the ``node_path`` and ``prediction`` of each row's terminal node.

        Both are null if the tree has no root or the row does not satisfy ``is_valid``.
        """
        root_index, steps = self._layout(0)
        terminal_index = _traverse(
            steps, features, lit(root_index).cast("int"), lit(self.depth)
        )
        paths = constant_array((node.node_path for node in self.nodes), "string")
        labels = constant_array((node.label for node in self.nodes), "int")
        return (
            df.withColumn("_stop", when(lit(is_valid), terminal_index))
            .withColumns(
                {"node_path": get(paths, "_stop"), "prediction": get(labels, "_stop")}
            )
            .drop("_stop")
        )

    def _layout(self, offset: int) -> tuple[int | None, list[_Step]]:
        """Return the root index and one ``_Step`` per node, with indices starting at ``offset``."""
        index_by_path = {
            node.node_path: index for index, node in enumerate(self.nodes, start=offset)
        }
        steps = []
        for index, node in enumerate(self.nodes, start=offset):
            if self._can_test(node):
                left, right = (
                    index_by_path.get(node.node_path + side, index) for side in "LR"
                )
                steps.append(_Step(node.feature, node.threshold, left, right))
            else:
                steps.append(_Step(0, 0.0, index, index))
        return index_by_path.get(ROOT), steps

    def _can_test(self, node: Node) -> bool:
        if node.feature is None or node.threshold is None:
            return False
        return 0 <= node.feature < self.width and math.isfinite(node.threshold)


def predict_each(trees: Iterable[DecisionTree], features: Column | str) -> Column:
    """Return an array of per-tree predictions, using one expression for any number of trees."""
    tree_specs, steps, labels = [], [], []
    for tree in trees:
        root_index, tree_steps = tree._layout(len(steps))
        tree_specs.append({"root": root_index, "depth": tree.depth})
        steps += tree_steps
        labels += (node.label for node in tree.nodes)

    def predict(spec: Column) -> Column:
        return get(
            constant_array(labels, "int"),
            _traverse(steps, features, spec.root, spec.depth),
        )

    return F.transform(
        constant_array(tree_specs, "struct<root: int, depth: int>"), predict
    )


def _traverse(
    steps: Sequence[_Step], features: Column | str, root_index: Column, depth: Column
) -> Column:
    """Return the index of each row's terminal node.

    The steps are stored in four constant arrays and traversed with a fold, one step per level.
    Unlike nested CASE branches, the expression does not grow with the number of nodes.
    """
    feature_indices = constant_array((step.feature for step in steps), "int")
    thresholds = constant_array((step.threshold for step in steps), "double")
    left_children = constant_array((step.left for step in steps), "int")
    right_children = constant_array((step.right for step in steps), "int")

    def select_child(index: Column, _level: Column) -> Column:
        goes_left = get(features, get(feature_indices, index)) <= get(thresholds, index)
        return when(goes_left, get(left_children, index)).otherwise(
            get(right_children, index)
        )

    return aggregate(array_repeat(lit(0), depth), root_index, select_child)
