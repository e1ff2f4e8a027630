"""Exact top-k inner product search over a bounded block of vectors, using pivot-based pruning."""

import math
from functools import cache
from typing import NamedTuple

import numpy as np

# Initial and maximum batch size for scoring candidates. The size doubles up to the maximum.
_FIRST_BATCH, _LAST_BATCH = 64, 1_024
# Bounds are quantized (rounding up) to this many levels so they can be radix sorted.
_QUANTIZATION_LEVELS = (1 << 16) - 1
# Bounds are computed from rounded distances. This tolerance, relative to the largest distance,
# keeps them conservative.
_TOLERANCE = 1e-6


class Vectors(NamedTuple):
    """Integer vectors with their ids and pivot distances, indexed as ``[vector, pivot]``."""

    ids: np.ndarray
    values: np.ndarray
    distances: np.ndarray


def select_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-first traversal, starting with the origin."""
    points = sample.astype(np.float64)
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot."""
    points = vectors.astype(np.float64)
    columns = [np.linalg.norm(points - pivot, axis=1) for pivot in pivots]
    return np.stack(columns, axis=1).astype(np.float32)


class PivotTable:
    """Index that scans candidates by descending upper bound (Mico, Oncina and Vidal, 1994).

    By the triangle inequality, the distance between a query and a candidate is at least the
    difference of their distances to any pivot. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, the
    largest such difference gives an upper bound on the inner product.
    """

    def __init__(self, candidates: Vectors):
        self._ids = candidates.ids
        self._values_as = cache(candidates.values.astype)
        self._by_pivot = np.ascontiguousarray(candidates.distances.T)
        self._squares = np.square(candidates.values, dtype=np.float64).sum(axis=1)
        self._longest = math.sqrt(self._squares.max())
        self._reach = float(self._by_pivot.max())
        self.evaluated = 0

    def search(
        self, query: np.ndarray, query_distances: np.ndarray, k: int, without_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, excluding ``without_id``. Smaller ids win ties."""
        order, bounds = _sort_bounds_descending(
            self._upper_bounds(query, query_distances)
        )
        exact_dtype = _select_exact_dtype(self._longest * np.linalg.norm(query))
        values = self._values_as(exact_dtype)
        query = query.astype(exact_dtype)
        ids, scores = np.zeros((2, 0), np.int64)
        n_scored, min_score = 0, -math.inf
        while n_scored < len(order) and bounds[order[n_scored]] >= min_score:
            batch = order[
                n_scored : n_scored + min(max(n_scored, k, _FIRST_BATCH), _LAST_BATCH)
            ]
            n_scored += len(batch)
            batch_scores = values.take(batch, axis=0) @ query
            if len(hits := np.flatnonzero(batch_scores >= min_score)):
                hits = hits[self._ids[batch[hits]] != without_id]
                ids = np.concatenate([ids, self._ids[batch[hits]]])
                scores = np.concatenate([scores, batch_scores[hits].astype(np.int64)])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(ids) == k else min_score
        self.evaluated += n_scored
        return ids, scores

    def _upper_bounds(
        self, query: np.ndarray, query_distances: np.ndarray
    ) -> np.ndarray:
        max_diff, diff = np.zeros((2, len(self._ids)), np.float32)
        for query_dist, candidate_dists in zip(query_distances, self._by_pivot):
            np.maximum(
                max_diff,
                np.abs(np.subtract(candidate_dists, query_dist, out=diff), out=diff),
                out=max_diff,
            )
        tolerance = _TOLERANCE * max(self._reach, float(query_distances.max()))
        min_distances = np.maximum(max_diff.astype(np.float64) - tolerance, 0.0)
        query_sq_norm = np.square(query, dtype=np.float64).sum()
        return (query_sq_norm + self._squares - min_distances**2) / 2 + tolerance**2


def _sort_bounds_descending(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize the bounds, rounding up, and return their descending sort order and new values."""
    max_bound = bounds.max()
    step = max((max_bound - bounds.min()) / _QUANTIZATION_LEVELS, 1.0)
    levels = ((max_bound - bounds) / step).astype(np.uint16)
    return np.argsort(levels, kind="stable"), max_bound - step * levels


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents integer sums up to ``max_sum`` exactly."""
    if max_sum < 1 << 23:
        return np.float32
    return np.float64 if max_sum < 1 << 52 else np.int64
