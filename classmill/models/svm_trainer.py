"""Train and evaluate many linear SVMs at once, using the update rule in ``classmill.models.svm``.

For each block, one matrix product computes the margins of all models and another their subgradients.
A parameter grid, ten folds or ten classes therefore take about as many passes as a single model.
"""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, when

from classmill.models.blocks import Block, Blocks, BlockTrainer, Sums, pack, to_numpy
from classmill.models.svm import HingeStats, SvmSettings, SvmState
from classmill.operators.metrics import CONFUSION_CELLS, Confusion

# A (weights, target name) pair to evaluate.
EvaluationCase = tuple[Sequence[float], Hashable]

# A projection matrix, stored as tuples so that runs can be compared; see ``SvmRun``.
FeatureProjection = tuple[tuple[float, ...], ...]


def target(
    row_filter: Column | bool = True, is_positive: Column | None = None
) -> Column:
    """Return the signed label z where ``row_filter`` holds, else 0. Label 1 is positive by default."""
    is_positive = col("label") == 1 if is_positive is None else is_positive
    return (
        when(lit(row_filter), when(is_positive, 1).otherwise(-1))
        .otherwise(0)
        .cast("tinyint")
    )


@dataclass(frozen=True)
class SvmRun:
    """Configuration for one model: its settings, target name and optional feature projection.

    Each row of ``view`` defines one model feature as a linear combination of the cached features.
    This lets models with different feature scaling or selection share one cache.
    """

    settings: SvmSettings = SvmSettings()
    target: Hashable = "train"
    view: FeatureProjection | None = None

    def cached_weights(self, state: SvmState) -> Sequence[float]:
        """Map the model's weights to the cached feature space, preserving its margins."""
        return np.dot(state.weights, self.view) if self.view else state.weights

    def advance(
        self, state: SvmState, stats: HingeStats, seconds: float = 0.0
    ) -> SvmState:
        """Return the next state, given hinge statistics computed on the cached features."""
        if self.view:
            stats = replace(stats, pull=np.dot(self.view, stats.pull))
        return state.advance(self.settings, stats, seconds)


class SvmTrainer(BlockTrainer):
    """Trains and evaluates any number of SVMs on one cached DataFrame.

    ``features`` is an array column of length ``width``, scaled by ``1 / divisor``. ``targets``
    maps names to the signed label columns (see ``target``) used for training or evaluation.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Column,
        width: int,
        targets: Mapping[Hashable, Column],
        divisor: float = 1.0,
    ):
        self.width = width
        self._divisor = divisor
        self._targets = list(targets)
        signed_labels = array(*targets.values())
        self.blocks = Blocks(
            pack(df.select(features.alias("x"), signed_labels.alias("z")))
        )

    def fit(self, runs: Sequence[SvmRun]) -> list[SvmState]:
        """Return each run's final state as if trained alone, in as many passes as the longest run.

        Runs that differ only in their iteration limit take the same steps, so they share updates.
        """
        run_keys = [
            replace(run, settings=replace(run.settings, iterations=0)) for run in runs
        ]
        states = [
            SvmState.initial(len(run.view) if run.view else self.width) for run in runs
        ]
        while active_indices := [
            i for i, run in enumerate(runs) if not states[i].is_final(run.settings)
        ]:
            next_states = self._advance(
                {run_keys[i]: states[i] for i in active_indices}
            )
            for i in active_indices:
                states[i] = next_states[run_keys[i]]
        return states

    def descend(
        self, settings: SvmSettings, state: SvmState
    ) -> Iterator[tuple[SvmState, HingeStats]]:
        """Resume training on the ``train`` target, yielding each new state and its hinge statistics."""
        if state.is_final(settings):
            return
        (stats,) = self._hinges([(state.weights, "train")])
        while not state.is_final(settings):
            state = state.advance(settings, stats)
            (stats,) = self._hinges([(state.weights, "train")])
            yield state, stats

    def evaluate(self, cases: Sequence[EvaluationCase]) -> list[Confusion]:
        """Compute a confusion matrix for each (weights, target) pair in a single pass."""
        weights, target_indices = self._arrange(cases)

        def compute_confusion_counts(block: Block) -> Sums:
            z = block["z"].T[target_indices]
            predictions = weights @ block["x"].T.astype(float, copy=False) > 0
            return {
                cell: np.count_nonzero(
                    (z == 2 * label - 1) & (predictions == bool(predicted_label)),
                    axis=1,
                )
                for cell, (label, predicted_label) in CONFUSION_CELLS.items()
            }

        counts = self.blocks.sum(
            compute_confusion_counts, **dict.fromkeys(CONFUSION_CELLS, len(cases))
        )
        return [
            Confusion(*map(int, cells)) for cells in zip(*counts.values(), strict=True)
        ]

    def evaluate_each(
        self, model_weights: Sequence[Sequence[float]], targets: Sequence[Hashable]
    ) -> list[dict[Hashable, Confusion]]:
        """Compute a confusion matrix for every model on every target in a single pass."""
        results = iter(
            self.evaluate(
                [(weights, name) for weights in model_weights for name in targets]
            )
        )
        return [{name: next(results) for name in targets} for _ in model_weights]

    def _advance(self, states: Mapping[SvmRun, SvmState]) -> dict[SvmRun, SvmState]:
        start_time = perf_counter()
        hinge_stats = self._hinges(
            [(run.cached_weights(states[run]), run.target) for run in states]
        )
        seconds_per_run = (perf_counter() - start_time) / len(states)
        run_stats = zip(states, hinge_stats, strict=True)
        return {
            run: run.advance(states[run], stats, seconds_per_run)
            for run, stats in run_stats
        }

    def _hinges(self, cases: Sequence[EvaluationCase]) -> list[HingeStats]:
        weights, target_indices = self._arrange(cases)

        def sum_hinge_terms(block: Block) -> Sums:
            x = block["x"].astype(float, copy=False)
            z = block["z"].T[target_indices]
            violation_signs = z * (z * (weights @ x.T) < 1)
            return {
                "pull": violation_signs.astype(float) @ x,
                "violations": np.count_nonzero(violation_signs, axis=1),
                "rows": np.count_nonzero(z, axis=1),
            }

        sums = self.blocks.sum(
            sum_hinge_terms, pull=weights.shape, violations=len(cases), rows=len(cases)
        )
        return [
            HingeStats(
                neg_subgradient / self._divisor, int(num_violations), int(num_rows)
            )
            for neg_subgradient, num_violations, num_rows in zip(
                *sums.values(), strict=True
            )
        ]

    def _arrange(self, cases: Sequence[EvaluationCase]) -> tuple[np.ndarray, list[int]]:
        weights = np.array([weights for weights, _ in cases], float).reshape(
            -1, self.width
        )
        return weights / self._divisor, [self._targets.index(name) for _, name in cases]


def predict_one_vs_rest(df: DataFrame, features: str, weights: np.ndarray) -> DataFrame:
    """Add the ``prediction`` and ``margin`` of the highest-scoring class.

    ``weights`` has one row per class. Ties resolve to the lowest class index.
    """

    @arrow_udf("prediction int, margin double")
    def predict_class(vectors: pa.Array) -> pa.Array:
        margins = to_numpy(vectors).astype(float) @ weights.T
        # Adding zero normalizes the -0.0 margin of an all-zero vector to 0.0.
        columns = [margins.argmax(axis=1).astype(np.int32), margins.max(axis=1) + 0.0]
        return pa.StructArray.from_arrays(columns, ["prediction", "margin"])

    return df.withColumn("_best", predict_class(features)).select(
        *df.columns, "_best.*"
    )
