"""Table-backed trees of any size. Only the top levels are kept in memory.

Scoring first traverses the top levels, which are embedded in the query plan as literals. Rows that
have not reached a leaf are joined to the *branch* rooted at their current node (a few levels packed
into one row of arrays) and traverse it. This repeats for the remaining levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    conv,
    count,
    get,
    isnull,
    length,
    lit,
    size,
    struct,
    substr,
    substring,
    translate,
    when,
)
from pyspark.sql.types import StructType

from classmill.functions.missing import finite_or_null
from classmill.models.tree import (
    NODE_SCHEMA,
    DecisionTree,
    Node,
    TreeSummary,
    predict_each,
)
from classmill.operators.joins import Lookup

# Trees with up to this many nodes are kept fully in memory. Affects the query plan, not results.
HELD_NODES = 8_191
_BRANCH_DEPTH = 6


@dataclass(frozen=True)
class StoredTree:
    """A tree with all nodes in ``table`` and an in-memory copy of its first levels in ``top``."""

    top: DecisionTree
    table: DataFrame
    depth: int

    @property
    def width(self) -> int:
        return self.top.width

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with the fields of ``Node``."""
        return self.table

    def summary(self) -> TreeSummary:
        leaves_df = self.table.filter(isnull("feature"))
        totals = leaves_df.agg(count("*"), F.sum("row_count"), F.sum("correct")).first()
        return TreeSummary(self.depth, *totals)

    def cut(self, depth: int) -> "Tree":
        """Truncate the tree to ``depth``, which is equivalent to training with that depth limit."""
        if depth <= self.top.depth:
            return self.top.cut(depth)
        is_internal = node_depth() < depth
        split_cols = {
            name: when(is_internal, col(name))
            for name in ("feature", "threshold", "gain")
        }
        truncated_df = self.table.filter(node_depth() <= depth).withColumns(split_cols)
        return StoredTree(self.top, truncated_df, min(depth, self.depth))

    def transform(
        self, df: DataFrame, features: Column | str, is_valid: Column | bool = True
    ) -> DataFrame:
        """Add ``node_path`` and ``prediction``, exactly as ``DecisionTree.transform`` does."""
        scored_df = self.top.transform(df, features, is_valid)
        for depth in range(self.top.depth, self.depth, _BRANCH_DEPTH):
            branches_df = self._branches(depth)
            if scored_df.isStreaming:
                joined_df = scored_df.join(branches_df, "node_path", "left")
            else:
                joined_df = Lookup(branches_df, ["node_path"]).join(scored_df)
            scored_df = _traverse_branch(joined_df, features).select(*scored_df.columns)
        return scored_df

    def _branches(self, depth: int) -> DataFrame:
        """Build one branch row per internal node at ``depth``.

        Nodes use binary heap indexing: the root is 1 and the children of p are 2p and 2p + 1.
        """
        subpath = substring("node_path", depth + 2, _BRANCH_DEPTH)
        heap_idx = conv(concat(lit("1"), translate(subpath, "LR", "01")), 2, 10).cast(
            "int"
        )
        has_valid_split = (
            col("feature").between(0, self.width - 1)
            & finite_or_null("threshold").isNotNull()
        )
        fields = {
            "_places": heap_idx,
            "_features": when(has_valid_split, col("feature")),
            "_thresholds": col("threshold"),
            "_labels": col("label"),
        }
        node = struct(*(value.alias(name) for name, value in fields.items()))
        is_in_branch = node_depth().between(
            depth, depth + _BRANCH_DEPTH
        ) & subpath.rlike(r"\A[LR]*\z")
        return (
            self.table.filter(is_in_branch)
            .groupBy(substring("node_path", 1, depth + 1).alias("node_path"))
            .agg(collect_list(node).alias("nodes"))
            .filter(size("nodes") > 1)
            .select("node_path", *(f"nodes.{name}" for name in fields))
        )


Tree = DecisionTree | StoredTree


class TreeEvaluation(NamedTuple):
    """The row count, accuracy and elapsed time of a tree's evaluation."""

    rows: int
    accuracy: float | None
    seconds: float


def load_tree(nodes_df: DataFrame, width: int) -> Tree:
    """Load a tree from a DataFrame that has at least the first four fields of ``Node``."""
    missing_cols = dict.fromkeys(set(Node._fields) - set(nodes_df.columns), lit(None))
    typed_cols = (
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(NODE_SCHEMA)
    )
    typed_df = nodes_df.withColumns(missing_cols).select(*typed_cols)
    head_rows = typed_df.limit(HELD_NODES + 1).collect()
    if len(head_rows) <= HELD_NODES:
        return DecisionTree(map(Node._make, head_rows), width)
    depth_counts = sorted(
        typed_df.groupBy(node_depth().alias("depth")).count().dropna().collect()
    )
    depths, node_counts = zip(*depth_counts, strict=True)
    top_depths = (
        depth
        for depth, total in zip(depths, accumulate(node_counts))
        if total <= HELD_NODES
    )
    top_rows = typed_df.filter(node_depth() <= max(top_depths, default=0)).collect()
    return StoredTree(
        DecisionTree(map(Node._make, top_rows), width), typed_df, depths[-1]
    )


def complete_trees(
    top_trees: Sequence[DecisionTree],
    subtrees_df: DataFrame,
    subtree_node_counts: Sequence[int],
) -> list[Tree]:
    """Merge each tree's top levels with its subtrees. Column ``tree`` indexes ``top_trees``."""
    in_memory_nodes = {
        tree_id: list(top.nodes)
        for tree_id, top in enumerate(top_trees)
        if len(top.nodes) + subtree_node_counts[tree_id] <= HELD_NODES
    }
    for tree_id, *fields in subtrees_df.filter(
        col("tree").isin(list(in_memory_nodes))
    ).collect():
        in_memory_nodes[tree_id].append(Node(*fields))

    def assemble_tree(tree_id: int, top: DecisionTree) -> Tree:
        if tree_id in in_memory_nodes:
            return DecisionTree(in_memory_nodes[tree_id], top.width)
        nodes_df = subtrees_df.filter(col("tree") == tree_id).drop("tree")
        return load_tree(
            top.to_frame(subtrees_df.sparkSession).unionByName(nodes_df), top.width
        )

    return [assemble_tree(tree_id, top) for tree_id, top in enumerate(top_trees)]


def evaluate_trees(
    trees: Sequence[Tree], examples_df: DataFrame, features: str
) -> list[TreeEvaluation]:
    """Compute each tree's accuracy on a DataFrame with a ``label`` column.

    All in-memory trees are scored in one pass, whose time is apportioned by their traversal depth.
    """

    def evaluate(
        predictions_df: DataFrame, depths: Sequence[int], start_time: float
    ) -> list[TreeEvaluation]:
        accuracy_exprs = (
            f"avg(int(answers[{i}] <=> label))" for i in range(len(depths))
        )
        rows, *accuracies = (
            predictions_df.toDF("label", "answers")
            .selectExpr("count(*)", *accuracy_exprs)
            .first()
        )
        step_seconds = (perf_counter() - start_time) / (sum(depths) + len(depths))
        return [
            TreeEvaluation(rows, accuracy, step_seconds * (depth + 1))
            for accuracy, depth in zip(accuracies, depths)
        ]

    results = {}
    if in_memory := {
        i: tree for i, tree in enumerate(trees) if isinstance(tree, DecisionTree)
    }:
        start_time = perf_counter()
        predictions_df = examples_df.select(
            "label", predict_each(in_memory.values(), features)
        )
        results = dict(
            zip(
                in_memory,
                evaluate(
                    predictions_df,
                    [tree.depth for tree in in_memory.values()],
                    start_time,
                ),
            )
        )
    for i in set(range(len(trees))) - set(in_memory):
        start_time = perf_counter()
        predictions_df = (
            trees[i]
            .transform(examples_df, features)
            .select("label", array("prediction"))
        )
        (results[i],) = evaluate(predictions_df, [trees[i].depth], start_time)
    return [results[i] for i in range(len(trees))]


def node_depth() -> Column:
    """Return the node's depth from the ``node_path`` column. The root has depth 0."""
    return length("node_path") - 1


def _traverse_branch(joined_df: DataFrame, features: Column | str) -> DataFrame:
    """Update ``node_path`` and ``prediction`` by traversing each row's branch, if it has one."""

    def get_node_field(name: str, heap_idx: Column) -> Column:
        return get(name, array_position("_places", heap_idx).cast("int") - 1)

    def descend(heap_idx: Column, _level: Column) -> Column:
        split_feature = get_node_field("_features", heap_idx)
        goes_left = get(features, split_feature) <= get_node_field(
            "_thresholds", heap_idx
        )
        child_idx = when(goes_left, 2 * heap_idx).otherwise(2 * heap_idx + 1)
        can_descend = split_feature.isNotNull() & array_contains("_places", child_idx)
        return when(can_descend, child_idx).otherwise(heap_idx)

    final_idx = col("_stop")
    subpath = translate(substr(F.bin(final_idx), lit(2)), "01", "LR")
    updated_cols = {
        "node_path": concat("node_path", subpath),
        "prediction": when(
            final_idx > 1, get_node_field("_labels", final_idx)
        ).otherwise(col("prediction")),
    }
    traversal = aggregate(array_repeat(lit(0), _BRANCH_DEPTH), lit(1), descend)
    return joined_df.withColumn("_stop", traversal).withColumns(updated_cols)
