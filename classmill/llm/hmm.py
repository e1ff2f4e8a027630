"""Scaled forward-backward algorithm for a hidden Markov model, vectorized across sequences."""

from typing import NamedTuple

import numpy as np

from classmill.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums


class Hmm(NamedTuple):
    """HMM parameters: ``start[state]``, ``transition[state, next]``, ``emission[symbol, state]``.

    The same three arrays hold either probabilities or expected counts.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def normalized(self) -> "Hmm":
        """Normalize the counts to probabilities."""
        return Hmm(
            self.start / self.start.sum(),
            self.transition / self.transition.sum(axis=1, keepdims=True),
            self.emission / self.emission.sum(axis=0),
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def like(self, flat: np.ndarray) -> "Hmm":
        """Reshape a flat array into an ``Hmm`` with this model's shapes (inverse of ``flat``)."""
        parts = np.split(flat, sizes_to_offsets([param.size for param in self])[1:-1])
        return Hmm(*(part.reshape(param.shape) for part, param in zip(parts, self)))

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, summed over all state paths."""
        steps = _Steps(symbols, lengths)
        _, scales = self._forward(steps, self.emission.take(steps.symbols, axis=0))
        return segment_sums(np.log10(scales)[steps.places], sizes_to_offsets(lengths))

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple["Hmm", float]:
        """Return the Baum-Welch expected counts and total log10 likelihood of the sequences."""
        steps = _Steps(symbols, lengths)
        weighted_beta = self.emission.take(steps.symbols, axis=0)
        probs, scales = self._forward(steps, weighted_beta)
        weighted_beta /= scales[:, None]
        xi_sum = np.zeros_like(self.transition)
        transition_t = np.ascontiguousarray(self.transition.T)
        for prev, curr in reversed(steps.pairs):
            xi_sum += probs[prev].T @ weighted_beta[curr]
            beta = weighted_beta[curr] @ transition_t
            weighted_beta[prev] *= beta
            probs[curr] = (probs[prev] @ self.transition) * weighted_beta[curr]
        probs[steps.first] = self.start * weighted_beta[steps.first]
        emitted = [
            np.bincount(steps.symbols, gamma, len(self.emission)) for gamma in probs.T
        ]
        counts = Hmm(
            probs[steps.first].sum(axis=0),
            xi_sum * self.transition,
            np.array(emitted).T,
        )
        return counts, float(np.log10(scales).sum())

    def _forward(
        self, steps: "_Steps", emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distributions and each symbol's conditional probability."""
        alpha = np.empty_like(emissions)
        scales = np.empty(len(emissions))
        ones = np.ones(len(self.start))
        for prev, curr in [(None, steps.first), *steps.pairs]:
            prior = self.start if prev is None else alpha[prev] @ self.transition
            joint = prior * emissions[curr]
            scales[curr] = scale = joint @ ones
            np.divide(joint, scale[:, None], out=alpha[curr])
        return alpha, scales


class _Steps:
    """Non-empty sequences packed in time-major order, so one array operation advances them all.

    Step ``t`` holds symbol ``t`` of every sequence that has one, ordered by descending length.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = sizes_to_offsets(step_sizes)
        self.places = starts[
            concat_ranges(np.zeros_like(lengths), lengths)
        ] + np.repeat(rank, lengths)
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols
        self.first = slice(0, len(lengths))
        bounds = starts.tolist()
        # For each step after the first: (previous rows of the still-active sequences, current rows).
        self.pairs = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
        ]
