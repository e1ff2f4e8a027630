"""Decision tree training state: the splits chosen so far and the nodes pending a split."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from classmill.models.tree import ROOT, DecisionTree
from classmill.models.tree_splits import Split, SplitSearch

# Takes binned feature rows and yields each node ID with the indices of the rows routed to it.
Router = Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]


class GrowingTree:
    """A partially trained tree. Starts as a root with ``class_counts``, or empty if there are no rows.

    Nodes still pending after the last pass are stored in a subtree table keyed by the tree's
    ``number``; ``stored_nodes`` is its row count in that table. ``seconds`` tracks time per depth.
    """

    def __init__(
        self, number: int, search: SplitSearch, max_depth: int, class_counts: list[int]
    ):
        self.number = number
        self.search = search
        self.max_depth = max_depth
        self.counts: dict[str, list[int]] = {}
        self.splits: dict[str, tuple[int, float]] = {}
        self.waiting: set[str] = set()
        self.stored_nodes = 0
        self.seconds: Counter[int] = Counter()
        if any(class_counts):
            self._add_node(ROOT, class_counts)

    def to_document(self) -> dict:
        """Serialize the current training state to a dict."""
        return {
            "counts": self.counts,
            "splits": self.splits,
            "waiting": sorted(self.waiting),
            "stored_nodes": self.stored_nodes,
            "seconds": sorted(self.seconds.items()),
        }

    def restore(self, document: dict) -> None:
        """Restore state from ``to_document`` output. The data and settings must be the same."""
        self.counts, self.splits = document["counts"], document["splits"]
        self.waiting = set(document["waiting"])
        self.stored_nodes = document["stored_nodes"]
        self.seconds = Counter(dict(document["seconds"]))

    def open_nodes(self) -> list["OpenNode"]:
        """Return the nodes that still need a split search."""
        return [
            OpenNode(self, path, sum(self.counts[path]))
            for path in sorted(self.waiting)
        ]

    def add(self, path: str, split: Split) -> None:
        """Record a node's split and add its two children."""
        self.splits[path] = split.candidate, split.gain
        self._add_node(path + "L", split.left)
        self._add_node(path + "R", split.right)

    def router(self, node_id_by_path: Mapping[str, int]) -> Router:
        """Build a function that routes rows through the current splits to the given leaves."""
        index_by_path = {path: index for index, path in enumerate(sorted(self.counts))}
        node_splits = np.array(
            [
                self.splits[path][0] if path in self.splits else -1
                for path in index_by_path
            ]
        )
        children = np.array(
            [
                [index_by_path.get(path + side, -1) for side in "LR"]
                for path in index_by_path
            ]
        )
        node_ids = np.array([node_id_by_path.get(path, -1) for path in index_by_path])
        split_features = self.search.candidates.feature
        split_bins = self.search.candidates.level

        def route(binned_rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            node_indices = np.zeros(len(binned_rows), int)
            while len(active_rows := np.flatnonzero(node_splits[node_indices] >= 0)):
                split_indices = node_splits[node_indices[active_rows]]
                goes_right = (
                    binned_rows[active_rows, split_features[split_indices]]
                    > split_bins[split_indices]
                )
                node_indices[active_rows] = children[
                    node_indices[active_rows], goes_right.astype(int)
                ]
            order = np.argsort(node_ids[node_indices], kind="stable")
            reached_ids, offsets = np.unique(
                node_ids[node_indices][order], return_index=True
            )
            for node_id, row_indices in zip(
                reached_ids.tolist(), np.split(order, offsets[1:]), strict=True
            ):
                if node_id >= 0:
                    yield node_id, row_indices

        return route

    def top(self, width: int) -> DecisionTree:
        """Build a ``DecisionTree`` from the finalized nodes, excluding pending ones."""
        nodes = (
            self.search.node(path, class_counts, *self.splits.get(path, ()))
            for path, class_counts in self.counts.items()
            if path not in self.waiting
        )
        return DecisionTree(nodes, width)

    def seconds_to(self, max_depth: int) -> float:
        """Return the time spent growing the tree to ``max_depth``, in seconds."""
        return sum(
            seconds for depth, seconds in self.seconds.items() if depth < max_depth
        )

    def _add_node(self, path: str, class_counts: list[int]) -> None:
        self.counts[path] = class_counts
        if max(class_counts) < sum(class_counts) and len(path) - 1 < self.max_depth:
            self.waiting.add(path)


class OpenNode(NamedTuple):
    """A node pending a split, with the number of rows that reach it."""

    tree: GrowingTree
    path: str
    rows: int
