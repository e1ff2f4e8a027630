"""Train multiple classification trees at once on Spark, with identical results on any cluster.

The method follows PLANET (Panda, Herbach, Basu and Bayardo, 2009). Large nodes are split level by
level: every partition emits a class histogram per node, the histograms are shuffled by node and
summed, and each node's task selects its split. For a small node the histogram would be larger than
the rows, so the rows are shuffled instead and one task grows the entire subtree. Subtrees are
written to a table rather than collected to the driver, so a tree can have any number of nodes.

Spark's built-in ``DecisionTreeClassifier`` derives its thresholds from a sample that depends on the
partitioning, and trains one tree per run. Here thresholds are exact quantiles, counts are integers,
ties are broken deterministically, and all trees in a hyperparameter search share the same passes.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from time import perf_counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from classmill.models.blocks import (
    Batches,
    Block,
    Blocks,
    BlockTrainer,
    Sums,
    coalesce_blocks,
    pack,
    repack,
    small_batches,
    unpack,
)
from classmill.models.tree_growth import GrowingTree
from classmill.models.tree_passes import SUBTREE_SCHEMA, TreePass
from classmill.models.tree_splits import Candidates, SplitSearch, to_levels
from classmill.models.tree_table import Tree, complete_trees
from classmill.operators.binning import IMPURITIES, compute_exact_thresholds
from classmill.session import new_scratch_path
from classmill.sources.store import Progress
from classmill.sources.tables import create_small_dataframe, repartition_if_needed

# A subtree is grown in a single task only if it is below both this value count and row fraction.
SUBTREE_VALUES = 1 << 26
SUBTREE_SHARE = 1 / 4

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters: impurity measure, maximum depth (root is 0) and bins per feature."""

    impurity: str = "entropy"
    max_depth: int = 5
    max_bins: int = 5

    def __post_init__(self):
        if self.impurity not in IMPURITIES or self.max_depth < 0 or self.max_bins < 2:
            raise ValueError(
                f"need gini or entropy, a depth from 0 and at least 2 bins: {self}"
            )


class GrownTree(NamedTuple):
    """A tree and its training time: a share of binning, plus each pass prorated by rows searched."""

    tree: Tree
    seconds: float


def fit_tree(
    examples_df: DataFrame,
    features: str,
    width: int,
    classes: int,
    settings: TreeSettings = TreeSettings(),
) -> Tree:
    """Train one tree on all rows of a DataFrame with a feature array and an integer ``label``."""
    with TreeTrainer(
        examples_df, features, width, classes, [settings.max_bins]
    ) as trainer:
        return trainer.grow([settings])[0].tree


class TreeTrainer(BlockTrainer):
    """Bins and caches labeled rows once, then trains trees with any of the bin counts in ``bins``.

    ``features`` names an array column of length ``width``; ``label`` is from 0 to ``classes - 1``.
    """

    def __init__(
        self,
        examples_df: DataFrame,
        features: str,
        width: int,
        classes: int,
        bins: Iterable[int],
    ):
        start_time = perf_counter()
        self.width = width
        self.classes = classes
        self._spark = examples_df.sparkSession
        train_df = examples_df.select(
            col(features).alias("x"), col("label").cast("int")
        )
        with small_batches(self._spark), Blocks(
            pack(repartition_if_needed(train_df))
        ) as raw_blocks:
            thresholds = _find_thresholds(raw_blocks.frame, width, sorted(set(bins)))
            all_thresholds = [
                np.unique(np.concatenate(edges))
                for edges in zip(*thresholds.values(), strict=True)
            ]
            self.blocks = Blocks(
                repack(raw_blocks.frame, "x", lambda x: to_levels(x, all_thresholds))
            )
            self._totals = _count_classes(self.blocks, classes)
        self._candidates = {
            num_bins: Candidates(thresholds[num_bins], all_thresholds)
            for num_bins in thresholds
        }
        self._binning_seconds = perf_counter() - start_time

    def grow(
        self, settings: Sequence[TreeSettings], checkpoint: Progress | None = None
    ) -> list[GrownTree]:
        """Train one tree per entry in ``settings``, sharing passes over the data.

        Entries that differ only in depth are trained as one tree, which is then truncated. With
        ``checkpoint``, state is saved after each pass and training resumes from any saved state.
        """
        sorted_settings = sorted(settings, key=lambda config: config.max_depth)
        max_depths = {
            (config.impurity, config.max_bins): config.max_depth
            for config in sorted_settings
        }
        growing_trees = {}
        for tree_id, ((impurity, num_bins), depth) in enumerate(max_depths.items()):
            search = SplitSearch(self._candidates[num_bins], impurity, self.classes)
            growing_trees[impurity, num_bins] = GrowingTree(
                tree_id, search, depth, self._totals
            )

        trees = list(growing_trees.values())
        with small_batches(self._spark):
            subtrees_df = self._grow_together(trees, checkpoint)
        top_trees = [tree.top(self.width) for tree in trees]
        full_trees = complete_trees(
            top_trees, subtrees_df, [tree.stored_nodes for tree in trees]
        )

        def truncate_tree(config: TreeSettings) -> GrownTree:
            tree = growing_trees[config.impurity, config.max_bins]
            seconds = self._binning_seconds / len(trees) + tree.seconds_to(
                config.max_depth
            )
            return GrownTree(full_trees[tree.number].cut(config.max_depth), seconds)

        return list(map(truncate_tree, settings))

    def _grow_together(
        self, trees: Sequence[GrowingTree], checkpoint: Progress | None
    ) -> DataFrame:
        """Split large nodes until none remain, then grow and return the remaining subtrees."""
        subtrees_path = None
        if saved_state := checkpoint and checkpoint.load():
            subtrees_path = saved_state["subtrees"]
            for tree, tree_state in zip(trees, saved_state["trees"], strict=True):
                tree.restore(tree_state)

        subtree_row_limit = min(
            SUBTREE_VALUES / self.width, SUBTREE_SHARE * sum(self._totals)
        )
        while not subtrees_path and (
            nodes := [node for tree in trees for node in tree.open_nodes()]
        ):
            logger.info("open tree nodes: %d", len(nodes))
            start_time = perf_counter()
            if large_nodes := [
                node for node in nodes if node.rows >= subtree_row_limit
            ]:
                work_counts = TreePass(self.blocks, large_nodes).split_nodes()
            else:
                subtrees_path = (
                    checkpoint.new_folder()
                    if checkpoint
                    else new_scratch_path(self._spark)
                )
                work_counts = TreePass(self.blocks, nodes).finish_subtrees(
                    subtrees_path
                )
            seconds_per_row = (perf_counter() - start_time) / work_counts.total()
            for (tree, depth), row_count in work_counts.items():
                tree.seconds[depth] += seconds_per_row * row_count
            if checkpoint:
                checkpoint.save(
                    {
                        "trees": [tree.to_document() for tree in trees],
                        "subtrees": subtrees_path,
                    }
                )

        if not subtrees_path:
            return create_small_dataframe(self._spark, [], SUBTREE_SCHEMA)
        return self._spark.read.schema(SUBTREE_SCHEMA).parquet(subtrees_path)


def _find_thresholds(
    packed_df: DataFrame, width: int, bins: Sequence[int]
) -> dict[int, list]:
    """Map each bin count b to one sorted array of at most b - 1 thresholds per feature."""

    def count_values(batches: Batches) -> Batches:
        for block in coalesce_blocks(unpack(batches)):
            if block["x"].shape[1] != width or not np.isfinite(block["x"]).all():
                raise ValueError(f"feature arrays must hold {width} finite values")
            value_counts = (
                np.unique(column, return_counts=True) for column in block["x"].T.copy()
            )
            values, counts = zip(*value_counts, strict=True)
            features = np.repeat(np.arange(width), list(map(len, values)))
            columns = [
                features,
                np.concatenate(values, dtype=float),
                np.concatenate(counts),
            ]
            yield pa.record_batch(columns, ["feature", "value", "rows"])

    partial_counts_df = packed_df.mapInArrow(
        count_values, "feature bigint, value double, rows bigint"
    )
    counts_df = partial_counts_df.groupBy("feature", "value").agg(
        F.sum("rows").alias("rows")
    )
    thresholds_pdf = (
        compute_exact_thresholds(counts_df, bins)
        .toArrow()
        .sort_by("threshold")
        .to_pandas()
    )
    edges = {
        key: group.to_numpy()
        for key, group in thresholds_pdf.groupby(["bins", "feature"])["threshold"]
    }
    return {
        num_bins: [edges.get((num_bins, i), np.empty(0)) for i in range(width)]
        for num_bins in bins
    }


def _count_classes(blocks: Blocks, classes: int) -> list[int]:
    def count_labels(block: Block) -> Sums:
        return {"rows": np.bincount(block["label"], minlength=classes)}

    return blocks.sum(count_labels, rows=classes)["rows"].astype(int).tolist()
