from dataclasses import astuple
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql.functions import array, col

from classmill.models import blocks
from classmill.models.svm import SvmSettings, SvmState, fit_svm, predict_svm
from classmill.models.svm_groups import fit_svm_per_group
from classmill.models.svm_trainer import SvmRun, SvmTrainer, predict_one_vs_rest, target
from classmill.operators.metrics import Confusion
from classmill.sources.tables import create_small_dataframe
from tests.brute_force import fit_svm_weights
from tests.support import simulate_executor_loss, collect_sorted_tuples

FEATURE_NAMES = ["a", "b", "c"]
RNG = np.random.default_rng(3)
X = RNG.normal(size=(300, 3))
LABELS = (X @ [1.0, -2.0, 0.0] + RNG.normal(size=300) > 0).astype(int)
GROUPS = np.array([0] * 200 + [1] * 99 + [2])

EARLY_CONVERGENCE_SETTINGS = SvmSettings(iterations=100, step=1.0, regularization=1.0)
DIVERGENT_SETTINGS = SvmSettings(iterations=12, step=200.0, regularization=1.0)


@pytest.fixture(scope="module")
def examples(spark):
    rows = zip(GROUPS.tolist(), LABELS.tolist(), *X.T.tolist(), strict=True)
    return create_small_dataframe(
        spark, rows, "part int, label int, a double, b double, c double"
    )


@pytest.fixture(scope="module")
def trainer(examples):
    targets = {
        "train": target(),
        "first": target(col("part") == 0),
        "none": target(False),
    }
    with SvmTrainer(examples, array(*FEATURE_NAMES), 3, targets) as trainer:
        yield trainer


def approx_reference_weights(settings: SvmSettings, rows=slice(None), x=X):
    return pytest.approx(
        fit_svm_weights(x[rows], LABELS[rows], *astuple(settings)), rel=1e-9
    )


@pytest.mark.parametrize("settings", [SvmSettings(), EARLY_CONVERGENCE_SETTINGS])
def test_weights_match_mllib(spark, examples, settings):
    points_rdd = spark.sparkContext.parallelize(list(map(LabeledPoint, LABELS, X)), 1)
    expected = SVMWithSGD.train(points_rdd, *astuple(settings)).weights.toArray()
    state = fit_svm(examples, FEATURE_NAMES, settings)
    assert state.weights == pytest.approx(expected, rel=1e-9)
    assert (state.iteration < settings.iterations) == (
        settings is EARLY_CONVERGENCE_SETTINGS
    )


def test_empty_input_yields_zero_weights(examples):
    assert fit_svm(examples.limit(0), FEATURE_NAMES).weights == [0, 0, 0]


def test_zero_margin_predicts_class_zero(spark):
    df = create_small_dataframe(
        spark, [(1.0, 2.0), (1.0, 1.0), (0.0, 1.0)], "a double, b double"
    )
    scored_df = predict_svm(df, ["a", "b"], [2.0, -1.0]).select("margin", "prediction")
    assert collect_sorted_tuples(scored_df) == [(-1.0, 0), (0.0, 0), (1.0, 1)]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="step"):
        SvmSettings(step=0.0)


def test_models_sharing_passes_match_independently_trained_models(trainer):
    short_run_settings = SvmSettings(iterations=2, step=200.0)
    runs = [
        SvmRun(DIVERGENT_SETTINGS),
        SvmRun(short_run_settings),
        SvmRun(EARLY_CONVERGENCE_SETTINGS),
        SvmRun(target="first"),
        SvmRun(view=((2.0, 0.0, 0.0), (0.0, 1.0, -1.0))),
        SvmRun(target="none"),
    ]
    with patch.object(trainer.blocks, "sum", wraps=trainer.blocks.sum) as sum_spy:
        actual = [state.weights for state in trainer.fit(runs)]
    assert actual == [
        approx_reference_weights(DIVERGENT_SETTINGS),
        approx_reference_weights(short_run_settings),
        approx_reference_weights(EARLY_CONVERGENCE_SETTINGS),
        approx_reference_weights(SvmSettings(), rows=GROUPS == 0),
        approx_reference_weights(
            SvmSettings(), x=np.column_stack([2 * X[:, 0], X[:, 1] - X[:, 2]])
        ),
        [0, 0, 0],
    ]
    assert sum_spy.call_count == DIVERGENT_SETTINGS.iterations


def test_shared_evaluation_matches_column_expression(examples, trainer):
    weights = [1.0, -1.0, 0.5]
    expected = Confusion.count(
        predict_svm(examples.filter("part = 0"), FEATURE_NAMES, weights)
    )
    assert trainer.evaluate([(weights, "first"), (weights, "none")]) == [
        expected,
        Confusion(),
    ]


def test_weights_match_reference_when_partial_sums_are_shuffled(trainer, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 0)
    assert trainer.fit([SvmRun()])[0].weights == approx_reference_weights(SvmSettings())


def test_gradient_descent_recovers_from_cache_loss(spark, trainer):
    for state, hinge in trainer.descend(SvmSettings(), SvmState.initial(3)):
        losses = np.maximum(1 - (2 * LABELS - 1) * (X @ state.weights), 0)
        assert hinge.loss(state.weights) == pytest.approx(losses.mean())
        simulate_executor_loss(spark)
    assert state.weights == approx_reference_weights(SvmSettings())


@pytest.mark.parametrize(
    ("vectors", "complaint"),
    [([[1.0, None]], "must not be null"), ([[1.0, 2.0], [1.0]], "same length")],
)
def test_rejects_invalid_feature_vectors(spark, vectors, complaint):
    df = create_small_dataframe(
        spark, [(1, x) for x in vectors], "label int, x array<double>"
    ).coalesce(1)
    with (
        pytest.raises(Exception, match=complaint),
        SvmTrainer(df, col("x"), 2, {"train": target()}) as trainer,
    ):
        trainer.fit([SvmRun()])


def test_weights_and_early_stopping_are_independent_per_group(examples):
    settings = SvmSettings(iterations=6, step=1.0, regularization=1.0)
    assert collect_sorted_tuples(
        fit_svm_per_group(examples, ["part"], FEATURE_NAMES, settings)
    ) == [
        (
            group,
            sum(GROUPS == group),
            approx_reference_weights(settings, rows=GROUPS == group),
        )
        for group in range(3)
    ]


def test_one_vs_rest_breaks_ties_by_lowest_class(spark):
    df = create_small_dataframe(spark, zip([[0, 0], [0, 2], [3, 0]]), "x array<int>")
    scored_df = predict_one_vs_rest(
        df, "x", np.array([[-1.0, -1.0], [0.5, 1.0], [1.0, 1.0]])
    )
    assert collect_sorted_tuples(scored_df) == [
        ([0, 0], 0, 0.0),
        ([0, 2], 1, 2.0),
        ([3, 0], 2, 3.0),
    ]
