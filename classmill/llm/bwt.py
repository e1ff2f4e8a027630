"""Find repeated substrings in a bounded string collection using the Burrows-Wheeler transform."""

from collections.abc import Sequence

import numpy as np

from classmill.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)

# A symbol is a byte value plus one; 0 is reserved for the string terminator.
_SYMBOL_BITS = 9
_INITIAL_DEPTH = 4


class StringIndex:
    """Suffix array and Burrows-Wheeler transform (BWT) of a collection of terminated strings.

    Positions index into the concatenated strings, including their terminators. Terminators are
    ordered by position, so no common prefix crosses a string boundary.
    """

    def __init__(self, strings: Sequence[bytes]):
        sizes = np.array([len(string) + 1 for string in strings])
        self.offsets = sizes_to_offsets(sizes)
        ends = self.offsets[1:] - 1
        symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint16(1)
        symbols[ends] = 0
        self.remaining = (np.repeat(ends, sizes) - np.arange(len(symbols))).astype(
            np.int32
        )
        self.suffixes = _sort_suffixes(symbols, self.remaining)
        self.transform = symbols[self.suffixes - 1]

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the longest common prefix (LCP) array, with values capped at ``limit``.

        Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013).
        Suffixes that share a prefix of ``n + 1`` symbols form an interval. If the LCP value just
        after that interval is still unset, it is ``n``, and only those intervals are extended
        backward by another symbol. Values are therefore computed in ascending order, so the search
        can stop at the limit without traversing long repeats in full.
        """
        n_strings = len(self.offsets) - 1
        counts = np.bincount(self.transform)[1:]
        bounds = sizes_to_offsets(
            np.concatenate([np.ones(n_strings, np.int64), counts[counts > 0]])
        )
        lcp = np.full(len(self.transform) + 1, limit, np.int32)
        lcp[bounds] = 0
        runs = _RunLengthBwt(self.transform)
        low, high = bounds[:-1], bounds[1:]
        for length in range(1, limit):
            low, high = runs.extend(low, high)
            unvisited = np.flatnonzero(lcp[high] == limit)
            if not len(unvisited):
                break
            low, high = low[unvisited], high[unvisited]
            lcp[high] = length
        return lcp[:-1]


class _RunLengthBwt:
    """Run-length encoded BWT. Repetitive text has few runs, making backward extension cheap."""

    def __init__(self, bwt: np.ndarray):
        is_run_start = run_start_mask(bwt)
        self._run_at = np.cumsum(is_run_start) - 1
        self._heads = np.flatnonzero(is_run_start)
        self._tails = np.append(self._heads[1:], len(bwt))
        symbols = bwt[self._heads]
        order = np.argsort(symbols, kind="stable")
        # LF mapping: a row plus its run's shift is the row of the suffix that is one symbol longer.
        self._shift = np.empty_like(order)
        self._shift[order] = sizes_to_offsets((self._tails - self._heads)[order])[:-1]
        self._shift -= self._heads
        same_symbol = np.flatnonzero(~run_start_mask(symbols[order]))
        self._previous = np.full(len(order), -1)
        self._previous[order[same_symbol]] = order[same_symbol - 1]
        self._next = np.full(len(order), len(order))
        self._next[order[same_symbol - 1]] = order[same_symbol]

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the backward extensions of disjoint intervals, one per distinct symbol in each."""
        first = self._run_at[low]
        last = self._run_at[high - 1]
        interval = segment_ids(last - first + 1)
        run = concat_ranges(first, last - first + 1)
        low_idx = np.flatnonzero(self._previous[run] < first[interval])
        high_idx = np.flatnonzero(self._next[run] > last[interval])
        low_run, high_run = run[low_idx], run[high_idx]
        lows = (
            np.maximum(self._heads[low_run], low[interval[low_idx]])
            + self._shift[low_run]
        )
        highs = (
            np.minimum(self._tails[high_run], high[interval[high_idx]])
            + self._shift[high_run]
        )
        # The extensions are also disjoint, so sorting aligns their lower and upper bounds.
        return np.sort(lows), np.sort(highs)


def _sort_suffixes(symbols: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Suffixes that are equal up to their terminators are ordered by position.
    """
    size, max_length = len(symbols), remaining.max()
    rank_bits = size.bit_length()
    keys = symbols.astype(np.uint64)
    for step in range(1, _INITIAL_DEPTH):
        keys <<= _SYMBOL_BITS
        keys[:-step] |= symbols[step:] * (remaining[:-step] >= step)
    positions = np.arange(size, dtype=np.uint64)
    ranks = np.empty(size, np.uint32)
    depth = _INITIAL_DEPTH
    while True:
        order, keys = _stable_sort(keys, positions, rank_bits)
        if depth >= max_length:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys), dtype=np.uint32)
        keys = ranks.astype(np.uint64) << rank_bits
        keys[:-depth] |= ranks[depth:] * (remaining[:-depth] >= depth)
        depth *= 2


def _stable_sort(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and the sorted keys.

    When a key and its position fit in 64 bits, sorting packed values is much faster than argsort.
    """
    if 3 * position_bits > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = (keys << position_bits) | positions
    packed.sort()
    return (packed & ((1 << position_bits) - 1)).view(np.int64), packed >> position_bits
