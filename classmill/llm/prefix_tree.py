"""Set-similarity join of two bounded blocks of sets, using a single prefix tree traversal."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from classmill.llm.arrays import run_start_mask, distinct, sizes_to_offsets, segment_ids


class SetBlock(NamedTuple):
    """Sets as sorted arrays of their potentially shared elements; ``sizes`` counts all elements."""

    elements: Sequence[np.ndarray]
    sizes: np.ndarray


def find_similar_sets(
    build_side: SetBlock,
    probe_side: SetBlock,
    threshold: Fraction,
    owned_elements: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched build-side set with the probe sets that meet the Jaccard threshold.

    All probes traverse the prefix tree of the build-side sets together. Their overlap with a prefix
    is computed once and reused for every set in its subtree. A probe is pruned from a subtree when
    its overlap, plus the most the remaining elements could add, is too low for the smallest set
    in that subtree.

    Only pairs whose first common element is in ``owned_elements`` are returned, so callers that
    partition the elements find each pair exactly once.
    """
    alphabet = distinct(np.concatenate([*build_side.elements, *probe_side.elements]))
    is_owned = np.zeros(len(alphabet), bool)
    is_owned[np.searchsorted(alphabet, owned_elements)] = True
    tree = _PrefixTree(
        [np.searchsorted(alphabet, elements) for elements in build_side.elements]
    )
    probes = _ProbeBitsets(
        [np.searchsorted(alphabet, elements) for elements in probe_side.elements],
        len(alphabet),
    )
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator

    probe_ids = np.arange(len(probe_side.sizes))
    stack = [(node, probe_ids, np.zeros_like(probe_ids)) for node in tree.top()]
    while stack:
        node, active_ids, overlap = stack.pop()
        subtree_sets = tree.sets_below(node)
        edge = tree.edge_into(node)
        max_gain = 0
        owns_pair = True
        if len(edge):
            edge_overlap, first_common = probes.overlap_with(edge, active_ids)
            owns_pair = (overlap > 0) | (edge_overlap == 0) | is_owned[first_common]
            overlap = overlap + edge_overlap
            max_gain = np.minimum(
                probes.count_after(edge[-1], active_ids), tree.longest_rest(node)
            )
        min_total_size = (
            probe_side.sizes[active_ids] + build_side.sizes[subtree_sets].min()
        )
        keep = owns_pair & (
            overlap_weight * (overlap + max_gain) >= size_weight * min_total_size
        )
        if not keep.any():
            continue
        if len(subtree_sets) == 1:
            yield int(subtree_sets[0]), active_ids[keep]
        else:
            stack.extend(
                (child, active_ids[keep], overlap[keep])
                for child in tree.children(node)
            )


class _Node(NamedTuple):
    """Trie node covering sorted paths ``[first, last)``, which share ``depth`` leading elements."""

    first: int
    last: int
    parent_depth: int
    depth: int


class _PrefixTree:
    """A path-compressed trie, stored as sorted paths and a longest common prefix (LCP) array."""

    def __init__(self, paths: Sequence[np.ndarray]):
        order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self._order = np.array(order)
        self._paths = [paths[i] for i in order]
        self._lengths = np.array([len(path) for path in self._paths])
        self._common = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )

    def top(self) -> list[_Node]:
        return self.children(_Node(0, len(self._paths), 0, 0))

    def children(self, node: _Node) -> list[_Node]:
        is_split = self._common[node.first : node.last - 1] == node.depth
        boundaries = [
            node.first,
            *(np.flatnonzero(is_split) + node.first + 1).tolist(),
            node.last,
        ]
        return [
            _Node(a, b, node.depth, self._depth_of(a, b))
            for a, b in pairwise(boundaries)
        ]

    def edge_into(self, node: _Node) -> np.ndarray:
        return self._paths[node.first][node.parent_depth : node.depth]

    def sets_below(self, node: _Node) -> np.ndarray:
        return self._order[node.first : node.last]

    def longest_rest(self, node: _Node) -> int:
        return self._lengths[node.first : node.last].max() - node.depth

    def _depth_of(self, first: int, last: int) -> int:
        return (
            self._lengths[first]
            if last - first == 1
            else self._common[first : last - 1].min()
        )


class _ProbeBitsets:
    """Probe sets stored as bitsets, so an edge can be matched 64 elements at a time."""

    def __init__(self, sets: Sequence[np.ndarray], alphabet_size: int):
        lengths = np.array([len(elements) for elements in sets])
        self._stride = -(-alphabet_size // 64) * 64
        self._places = segment_ids(lengths) * self._stride + np.concatenate(sets)
        self._ends = sizes_to_offsets(lengths)[1:]
        self._bits = np.zeros((len(sets), self._stride // 64), np.uint64)
        word_indices, masks = _bit_words(self._places)
        self._bits.reshape(-1)[word_indices] = masks

    def overlap_with(
        self, edge: np.ndarray, probe_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's overlap with the edge and their first common element (0 if none)."""
        word_indices, masks = _bit_words(edge)
        intersection = self._bits[probe_ids[:, None], word_indices] & masks
        counts = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
        first_word = (intersection != 0).argmax(axis=1)
        word = intersection[np.arange(len(probe_ids)), first_word]
        trailing_zeros = np.bitwise_count(~word & (word - np.uint64(1)))
        return counts, np.where(
            counts > 0, 64 * word_indices[first_word] + trailing_zeros, 0
        )

    def count_after(self, element: int, probe_ids: np.ndarray) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._places, probe_ids * self._stride + element, "right"
        )
        return self._ends[probe_ids] - suffix_starts


def _bit_words(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert sorted bit positions to 64-bit word indices and a bitmask for each word."""
    run_starts = np.flatnonzero(run_start_mask(positions >> 6))
    bits = np.uint64(1) << (positions & 63).view(np.uint64)
    return positions[run_starts] >> 6, np.bitwise_or.reduceat(bits, run_starts)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
