"""Linear SVMs: hinge loss, L2 penalty, no intercept, full-batch subgradient descent.

Given signed labels z = +1 or -1, the weights w start at zero and iteration t computes::

    rate = step / sqrt(t)
    w = w * (1 - rate * regularization) + rate / n * sum(z * x where z * (w . x) < 1)

Training stops early when an iteration t > 1 changes w by less than 0.001 * max(|w|, 1). There is no
sampling, so training is deterministic. While ``rate * regularization`` exceeds 2, the weights flip
sign and grow; this follows from the update rule, and they are not clipped.

``fit_svm`` trains one model on a few columns. Use ``svm_trainer`` for many models at once or for
wide feature vectors, and ``svm_groups`` for one model per group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from classmill.functions.arrays import weighted_sum

CONVERGENCE_TOLERANCE = 0.001

# A single running sum accumulates rounding error, which large weights amplify in margins near 0.
_PARTIAL_SUMS = 64


@dataclass(frozen=True)
class SvmSettings:
    """SVM hyperparameters: maximum iterations, initial step size and L2 regularization strength."""

    iterations: int = 3
    step: float = 50.0
    regularization: float = 1.0

    def __post_init__(self):
        if self.iterations < 0 or self.step <= 0 or self.regularization < 0:
            raise ValueError(f"the step must be positive and nothing negative: {self}")

    def rate(self, iteration: int) -> float:
        """Return the step size for a 1-based iteration number."""
        return self.step / math.sqrt(iteration)


@dataclass(frozen=True)
class HingeStats:
    """Hinge loss statistics for given weights. ``pull`` sums z * x over margin violations."""

    pull: np.ndarray
    violations: int
    rows: int

    def loss(self, weights: Sequence[float]) -> float | None:
        """Compute the mean hinge loss from the sums; each violation contributes 1 - z * (w . x)."""
        if not self.rows:
            return None
        return float(self.violations - np.dot(weights, self.pull)) / self.rows


@dataclass(frozen=True)
class SvmState:
    """A model's current weights, convergence status and share of the training time."""

    weights: list[float]
    iteration: int = 0
    change_length: float = 0.0
    converged: bool = False
    rows: int = 0
    seconds: float = 0.0

    @classmethod
    def initial(cls, width: int) -> Self:
        """Return the initial state, with all weights set to zero."""
        return cls([0.0] * width)

    @property
    def weight_length(self) -> float:
        return math.hypot(*self.weights)

    def is_final(self, settings: SvmSettings) -> bool:
        """Return whether training has converged or reached the iteration limit."""
        return self.converged or self.iteration >= settings.iterations

    def advance(
        self, settings: SvmSettings, stats: HingeStats, seconds: float = 0.0
    ) -> Self:
        """Return the next state, given hinge statistics for the current weights."""
        iteration = self.iteration + 1
        rate = settings.rate(iteration)
        old_weights = np.array(self.weights)
        new_weights = (
            old_weights * (1 - rate * settings.regularization)
            + rate / max(stats.rows, 1) * stats.pull
        )
        update_norm = math.hypot(*(new_weights - old_weights))
        converged = iteration > 1 and update_norm < CONVERGENCE_TOLERANCE * max(
            math.hypot(*new_weights), 1.0
        )
        seconds += self.seconds
        return SvmState(
            new_weights.tolist(), iteration, update_norm, converged, stats.rows, seconds
        )


def fit_svm(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    settings: SvmSettings = SvmSettings(),
    start: Sequence[float] | None = None,
) -> SvmState:
    """Train one SVM on all rows of a DataFrame with non-null feature columns and a 0/1 ``label``.

    The products z * x are cached, and each iteration runs one aggregation over them in the JVM.
    ``start`` optionally provides the initial weights.
    """
    signed_df = train_df.selectExpr(
        *(f"(2 * label - 1) * `{name}` AS `{name}`" for name in feature_cols)
    )
    state = SvmState(list(start)) if start else SvmState.initial(len(feature_cols))
    signed_df.persist()
    try:
        while not state.is_final(settings):
            state = state.advance(
                settings, _compute_hinge_stats(signed_df, state.weights)
            )
    finally:
        signed_df.unpersist()
    return state


def predict_svm(
    df: DataFrame, feature_cols: Sequence[str], weights: Sequence[float]
) -> DataFrame:
    """Add ``margin`` and ``prediction`` columns computed from ``feature_cols``."""
    return with_margin(df, weighted_sum(feature_cols, weights))


def with_margin(df: DataFrame, margin: Column) -> DataFrame:
    """Add the given ``margin`` and a ``prediction`` of 1 if the margin is positive, else 0."""
    scored_df = df.withColumn("margin", margin)
    return scored_df.withColumn("prediction", (col("margin") > 0).cast("int"))


def _compute_hinge_stats(signed_df: DataFrame, weights: Sequence[float]) -> HingeStats:
    """Compute hinge statistics in one pass over a DataFrame of z * x products."""
    feature_cols = signed_df.columns
    agg_exprs = [
        "count(*)",
        "count_if(_violates)",
        *(f"sum(if(_violates, `{c}`, 0))" for c in feature_cols),
    ]
    partial_sums_df = (
        signed_df.withColumn("_violates", weighted_sum(feature_cols, weights) < 1)
        .groupBy(pmod(F.hash(*feature_cols), lit(_PARTIAL_SUMS)))
        .agg(*map(expr, agg_exprs))
    )
    totals = sum(
        (np.array(row[1:], float) for row in partial_sums_df.collect()),
        np.zeros(len(agg_exprs)),
    )
    return HingeStats(pull=totals[2:], violations=int(totals[1]), rows=int(totals[0]))
