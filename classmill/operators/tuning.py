"""Hyperparameter tuning: trial generation and model selection."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import Any, Literal, Self, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

Mode = Literal["default", "sweep", "grid"]


@dataclass(frozen=True)
class Trial:
    """A dataclass of hyperparameters to evaluate and, in a sweep, the varied parameter's name."""

    settings: Any
    parameter: str | None = None


def sweep(base_settings, parameter: str, values: Sequence) -> list[Trial]:
    """Build trials that vary one parameter of ``base_settings`` and hold the others fixed."""
    return [
        Trial(replace(base_settings, **{parameter: value}), parameter)
        for value in values
    ]


def build_sweep_trials(base_settings, **values: Sequence) -> list[Trial]:
    """Build trials that vary the given parameters one at a time."""
    return [
        trial
        for name, candidates in values.items()
        for trial in sweep(base_settings, name, candidates)
    ]


def resolve_search_space(overrides, defaults) -> dict[str, Sequence]:
    """Return the fields of the ``overrides`` dataclass, using ``defaults`` for empty ones."""
    return {
        name: candidates or getattr(defaults, name)
        for name, candidates in asdict(overrides).items()
    }


def grid(base_settings, **values: Sequence) -> list[Trial]:
    """Build a trial for every combination of values, with the last parameter varying fastest."""
    return [
        Trial(replace(base_settings, **dict(zip(values, combination, strict=True))))
        for combination in product(*values.values())
    ]


@dataclass(frozen=True)
class TrialPlan:
    """The trials a job reports and the one for its final model; ``kept=None`` selects the best."""

    reported: Sequence[Trial]
    kept: Trial | None

    @classmethod
    def for_mode(
        cls,
        mode: Mode,
        default_trial: Trial,
        sweep_trials: Sequence[Trial],
        grid_trials: Sequence[Trial],
    ) -> Self:
        """Build the plan for a mode.

        A sweep is informational and keeps the default model; a grid search selects the best one.
        """
        if mode not in get_args(Mode):
            raise ValueError(
                f"mode must be one of {', '.join(get_args(Mode))}, not {mode!r}"
            )
        if mode == "grid":
            return cls(grid_trials, None)
        return cls(sweep_trials if mode == "sweep" else [default_trial], default_trial)

    @property
    def fitted(self) -> list[Trial]:
        """All trials to fit: the reported ones, followed by ``kept`` if not already included."""
        is_extra = self.kept is not None and self.kept not in self.reported
        return [*self.reported, self.kept] if is_extra else list(self.reported)

    def choose(self, metrics: Sequence[float | None], tolerance: float = 0.0) -> int:
        """Return the index in ``fitted`` of the selected model, given each trial's metric."""
        return (
            self.fitted.index(self.kept)
            if self.kept
            else find_best_index(metrics, tolerance)
        )

    def describe(self) -> list[dict]:
        """Return the 1-based ``trial`` number, ``parameter`` and settings of each fitted trial."""
        return [
            {"trial": number, "parameter": trial.parameter, **asdict(trial.settings)}
            for number, trial in enumerate(self.fitted, start=1)
        ]


def find_best_index(metrics: Sequence[float | None], tolerance: float = 0.0) -> int:
    """Return the first index with a metric within ``tolerance`` of the maximum, or 0 if none."""
    valid_metrics = {
        index: metric for index, metric in enumerate(metrics) if metric is not None
    }
    best_metric = max(valid_metrics.values(), default=0.0)
    return next(
        (
            index
            for index in valid_metrics
            if best_metric - valid_metrics[index] <= tolerance
        ),
        0,
    )


def select_best_trial(trials_df: DataFrame, metric_col: str) -> DataFrame:
    """Return the row with the highest metric, breaking ties by lowest ``trial`` number."""
    return trials_df.orderBy(desc_nulls_last(metric_col), "trial").limit(1)
