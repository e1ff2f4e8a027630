"""Task-level tree training: build a node's histogram and select its best split.

Feature values are binned into *levels*: the number of the feature's thresholds below the value.
Thresholds are pooled across all bin counts in use, so all trees share one cached copy of the data.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from classmill.models.blocks import Block
from classmill.models.tree import Node
from classmill.operators.binning import GAIN_TOLERANCE

_VALUES_AT_ONCE = 1 << 20


def to_levels(values: np.ndarray, all_thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Replace each value with the number of its feature's thresholds that are below it."""
    levels = np.empty(values.T.shape, np.min_scalar_type(max(map(len, all_thresholds))))
    for feature, column in enumerate(values.T.copy()):
        levels[feature] = np.searchsorted(all_thresholds[feature], column)
    return levels.T.copy()


class Split(NamedTuple):
    """A selected split candidate, its gain, and the class counts of its left and right children."""

    candidate: int
    gain: float
    left: list[int]
    right: list[int]


class Candidates:
    """The candidate splits for one tree, indexed in (feature, threshold) order.

    ``tree_thresholds`` and ``all_thresholds`` hold one sorted array per feature. Candidate c routes
    a row right if the row's level for ``feature[c]`` exceeds ``level[c]``.
    """

    def __init__(
        self,
        tree_thresholds: Sequence[np.ndarray],
        all_thresholds: Sequence[np.ndarray],
    ):
        levels = [
            np.searchsorted(edges, values)
            for edges, values in zip(all_thresholds, tree_thresholds, strict=True)
        ]
        self.feature = np.repeat(
            np.arange(len(tree_thresholds), dtype=np.int32),
            list(map(len, tree_thresholds)),
        )
        self.threshold = np.concatenate(tree_thresholds)
        self.level = np.concatenate(levels, dtype=np.int32)
        self._offset = np.cumsum([0, *(len(edges) + 1 for edges in all_thresholds)])
        self._passed = np.full(self._offset[-1], -1, np.int32)
        for candidate, (feature, level) in enumerate(
            zip(self.feature, self.level, strict=True)
        ):
            self._passed[
                self._offset[feature] + level + 1 : self._offset[feature + 1]
            ] = candidate

    def highest_passed(self, features: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the highest candidate whose threshold each value exceeds, or -1 if none."""
        return self._passed[self._offset[features] + levels]

    def shrink(self, levels: np.ndarray) -> Block:
        """Compress rows for the shuffle, keeping only what is needed to evaluate these candidates.

        ``marks`` is a bitmask with one bit per feature that has a candidate. For each set bit,
        ``bins`` holds the number of that feature's candidates that route the row right.
        """
        used_features, offsets = np.unique(self.feature, return_index=True)
        nonzero_indices = np.flatnonzero(
            used_levels := levels.take(used_features, axis=1)
        )
        columns = nonzero_indices % max(len(used_features), 1)
        candidate_ids = self.highest_passed(
            used_features[columns], used_levels.ravel()[nonzero_indices]
        )
        mask = np.zeros(used_levels.shape, bool)
        mask.ravel()[nonzero_indices] = candidate_ids >= 0
        bins = (candidate_ids - offsets[columns] + 1)[candidate_ids >= 0]
        return {"marks": np.packbits(mask, axis=1), "bins": bins}

    def expand(self, compressed: Block) -> np.ndarray:
        """Decompress ``shrink`` output into levels that split the same way as the originals."""
        used_features, offsets = np.unique(self.feature, return_index=True)
        rows, columns = np.nonzero(np.unpackbits(compressed["marks"], axis=1))
        levels = self.zero_levels(len(compressed["marks"]))
        levels[rows, used_features[columns]] = (
            self.level[offsets[columns] + compressed["bins"] - 1] + 1
        )
        return levels

    def zero_levels(self, rows: int) -> np.ndarray:
        """Allocate a zeroed level matrix with the smallest dtype that fits ``expand`` output."""
        shape = rows, len(self._offset) - 1
        return np.zeros(shape, np.min_scalar_type(self.level.max(initial=0) + 1))


@dataclass(frozen=True)
class SplitSearch:
    """The search for the best of some candidates, under gini or entropy.

    A *histogram* lists ascending ``cells`` and their ``counts``. The first ``classes`` cells count
    the node's rows by label. Each candidate then has as many for the values that pass it last.
    """

    candidates: Candidates
    impurity: str
    classes: int

    def histogram(
        self, levels: np.ndarray, labels: np.ndarray, rows: np.ndarray | None = None
    ) -> Block:
        """Build a histogram for the indices ``rows`` (default all), copying one chunk at a time."""
        rows = np.arange(len(labels)) if rows is None else rows
        chunk_size = max(_VALUES_AT_ONCE // levels.shape[1], 1)
        if len(rows) <= chunk_size:
            return self._count(levels[rows], labels[rows])
        chunks = (
            rows[start : start + chunk_size]
            for start in range(0, len(rows), chunk_size)
        )
        return self.add(self._count(levels[chunk], labels[chunk]) for chunk in chunks)

    def _count(self, levels: np.ndarray, labels: np.ndarray) -> Block:
        """Build one chunk's histogram, skipping level-0 values, which dominate sparse data."""
        nonzero_indices = np.flatnonzero(levels != 0)
        rows = nonzero_indices // levels.shape[1]
        features = nonzero_indices - rows * levels.shape[1]
        candidate_ids = self.candidates.highest_passed(
            features, levels.ravel()[nonzero_indices]
        )
        cells = ((candidate_ids + 1) * self.classes + labels[rows])[candidate_ids >= 0]
        cells, counts = np.unique(np.concatenate([labels, cells]), return_counts=True)
        return {"cells": cells, "counts": counts}

    def add(self, histograms: Iterable[Block]) -> Block:
        """Merge histograms by summing their counts."""
        counts = np.zeros((len(self.candidates.feature) + 1) * self.classes, np.int64)
        for histogram in histograms:
            counts[histogram["cells"]] += histogram["counts"]
        cells = np.flatnonzero(counts)
        return {"cells": cells, "counts": counts[cells]}

    def best_split(self, histogram: Block) -> Split | None:
        """Return the highest-gain split (lowest candidate on ties), or None if there is no gain."""
        slots, labels = np.divmod(histogram["cells"], self.classes)
        is_new_slot = np.diff(slots, prepend=-1) > 0
        class_counts = np.zeros((np.count_nonzero(is_new_slot), self.classes), np.int64)
        class_counts[np.cumsum(is_new_slot) - 1, labels] = histogram["counts"]
        totals = class_counts[0]
        counts = class_counts[1:]
        candidate_ids = slots[is_new_slot][1:] - 1

        # A candidate's right child includes its own bin and all higher bins of the same feature.
        features = self.candidates.feature[candidate_ids]
        cumulative = np.cumsum(counts, axis=0)
        right_counts = (
            cumulative[np.searchsorted(features, features, side="right") - 1]
            - cumulative
            + counts
        )
        parent = totals[totals > 0]
        right = right_counts[:, totals > 0]
        gains = (
            self._mass(parent) - self._mass(parent - right) - self._mass(right)
        ) / totals.sum()
        if gains.max(initial=0) <= GAIN_TOLERANCE:
            return None

        best_idx = np.argmax(gains >= gains.max() - GAIN_TOLERANCE)
        # Immediately preceding candidates with empty bins give the same split, so use the lowest.
        feature_offset = np.searchsorted(self.candidates.feature, features[best_idx])
        lowest_candidate = max(
            feature_offset, candidate_ids[best_idx - 1] + 1 if best_idx else 0
        )
        child_counts = (totals - right_counts[best_idx]).tolist(), right_counts[
            best_idx
        ].tolist()
        return Split(int(lowest_candidate), float(gains[best_idx]), *child_counts)

    def subtree(
        self, levels: np.ndarray, labels: np.ndarray, path: str, max_depth: int
    ) -> Iterator[Node]:
        """Grow the subtree rooted at ``path`` from that node's rows and yield all of its nodes."""
        stack = [(path, np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            counts = np.bincount(labels[rows]).tolist()
            can_split = len(path) - 1 < max_depth and max(counts) < len(rows)
            split = can_split and self.best_split(self.histogram(levels, labels, rows))
            if not split:
                yield self.node(path, counts)
                continue
            yield self.node(path, counts, split.candidate, split.gain)
            feature_levels = levels[rows, self.candidates.feature[split.candidate]]
            goes_right = feature_levels > self.candidates.level[split.candidate]
            stack += [(path + "L", rows[~goes_right]), (path + "R", rows[goes_right])]

    def node(
        self,
        path: str,
        counts: list[int],
        candidate: int | None = None,
        gain: float | None = None,
    ) -> Node:
        """Build a node that predicts the majority class in ``counts`` (lowest label on ties)."""
        feature = threshold = None
        if candidate is not None:
            feature = int(self.candidates.feature[candidate])
            threshold = float(self.candidates.threshold[candidate])
        correct = max(counts)
        return Node(
            path, feature, threshold, counts.index(correct), sum(counts), correct, gain
        )

    def _mass(self, counts: np.ndarray) -> np.ndarray:
        """Compute impurity weighted by row count, from class counts along the last axis."""
        counts = counts.astype(float)
        total = counts.sum(axis=-1)
        if self.impurity == "gini":
            return total - (counts * counts).sum(axis=-1) / np.maximum(total, 1)
        weighted_log_sum = (counts * np.log2(np.maximum(counts, 1))).sum(axis=-1)
        return total * np.log2(np.maximum(total, 1)) - weighted_log_sum
