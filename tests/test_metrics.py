"""Tests for evaluation metrics, curves and hyperparameter tuning."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from classmill.models.svm import SvmSettings
from classmill.operators import curves, metrics, tuning
from classmill.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import collect_sorted_tuples

PREDICTION_SCHEMA = "label int, prediction int"


class TestHardPredictions:
    def test_auc_equals_mean_recall_and_matches_spark_evaluator(self, spark):
        rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
        scored_df = create_small_dataframe(spark, rows, PREDICTION_SCHEMA)
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(
            scored_df.withColumn("score", col("prediction").cast("double"))
        )
        assert auc == pytest.approx(0.708333, abs=1e-6)
        assert collect_sorted_tuples(metrics.binary_metrics(scored_df, [])) == [
            (3, 2, 4, 1, 0.7, pytest.approx(auc))
        ]
        confusion_matrix = metrics.Confusion.count(scored_df)
        assert (confusion_matrix.accuracy, confusion_matrix.auc) == pytest.approx(
            (0.7, auc)
        )

    def test_auc_is_null_without_both_classes(self, spark):
        scored_df = create_small_dataframe(spark, [(1, 1), (1, 0)], PREDICTION_SCHEMA)
        assert metrics.binary_metrics(scored_df, []).first().auc is None
        assert metrics.Confusion(tp=1, fn=1).auc is metrics.Confusion().accuracy is None

    def test_null_prediction_counts_as_incorrect(self, spark):
        scored_df = create_small_dataframe(
            spark, [(7, 7), (7, 1), (3, None), (0, 0)], PREDICTION_SCHEMA
        )
        assert collect_sorted_tuples(metrics.multiclass_accuracy(scored_df, [])) == [
            (4, 2, 0.5)
        ]


def test_cross_entropy_clips_probabilities_to_keep_loss_finite(spark):
    rows = [(1, 0.5), (0, 0.5), (1, 0.0), (0, 1.0), (1, 1.0)]
    scored_df = create_small_dataframe(spark, rows, "label int, probability double")
    losses_df = scored_df.select(metrics.cross_entropy())
    expected = [math.log(2), math.log(2), -math.log(1e-7), -math.log(1e-7), 1e-7]
    assert [row[0] for row in losses_df.collect()] == pytest.approx(expected, rel=1e-6)


@pytest.mark.usefixtures("many_slices")
class TestScores:
    @pytest.fixture(params=["spread", "tied", "clustered"])
    def labels_and_scores(self, request):
        rng = np.random.default_rng(2)
        labels = (rng.random(5_000) < 0.2).astype(int)
        scores = labels + rng.normal(size=len(labels))
        if request.param == "tied":
            scores = np.floor(scores)
        elif request.param == "clustered":
            scores = np.exp(scores * 40 - 200)
        return labels.tolist(), scores.tolist()

    def test_auc_matches_pairwise_reference(self, spark, labels_and_scores):
        scored_df = create_small_dataframe(
            spark, zip(*labels_and_scores, strict=True), "label int, score double"
        )
        num_positives = sum(labels_and_scores[0])
        auc = brute_force.pairwise_auc(*labels_and_scores)
        for auc_fn, tolerance in (
            (curves.ranking_auc, 1e-12),
            (curves.approximate_auc, 0.0012),
        ):
            expected = (
                num_positives,
                5_000 - num_positives,
                pytest.approx(auc, abs=tolerance),
            )
            assert collect_sorted_tuples(auc_fn(scored_df, [], "score")) == [expected]

    def test_roc_curve_has_one_point_per_distinct_score(self, spark):
        rows = [(1, 3.0), (1, 0.0), (0, -0.0), (0, -1.0)]
        curve_df = curves.roc_curve(
            create_small_dataframe(spark, rows, "label int, score double"), [], "score"
        )
        assert collect_sorted_tuples(curve_df) == [
            (1, 3.0, 1, 0, 0.5, 0.0, 1.0),
            (2, 0.0, 2, 1, 1.0, 0.5, 2 / 3),
            (3, -1.0, 2, 2, 1.0, 1.0, 0.5),
        ]

    def test_positive_prediction_requires_probability_above_threshold(self, spark):
        scored_df = create_small_dataframe(
            spark, [(1, 0.5), (0, 0.25)], "label int, probability double"
        )
        assert collect_sorted_tuples(
            curves.threshold_sweep(scored_df, [], [50, 25, 5])
        ) == [
            (5, 1, 1, 0, 0, 0.5, 0.5, 1.0),
            (25, 1, 0, 1, 0, 1.0, 1.0, 1.0),
            (50, 0, 0, 1, 1, 0.5, None, 0.0),
        ]


class TestTuning:
    default = tuning.Trial(SvmSettings())
    sweep = tuning.sweep(SvmSettings(), "step", [1.0, 50.0])
    grid = tuning.grid(SvmSettings(), iterations=[1, 2], step=[1.0, 2.0])

    def plan(self, mode):
        return tuning.TrialPlan.for_mode(mode, self.default, self.sweep, self.grid)

    def test_grid_varies_last_parameter_fastest(self):
        combinations = [
            (row["iterations"], row["step"]) for row in self.plan("grid").describe()
        ]
        assert combinations == [(1, 1.0), (1, 2.0), (2, 1.0), (2, 2.0)]

    def test_sweep_selects_default_trial_and_grid_selects_best(self):
        assert self.plan("default").fitted == [self.default]
        assert self.plan("sweep").fitted == [*self.sweep, self.default]
        assert self.plan("sweep").choose([0.9, 0.8, 0.1]) == 2
        assert self.plan("grid").choose([0.7, None, 0.9, 0.8]) == 2

    def test_rejects_unknown_mode(self):
        with pytest.raises(ValueError, match="default, sweep, grid"):
            self.plan("fast")

    def test_ties_resolve_to_earliest_trial(self, spark):
        assert tuning.find_best_index([0.7, 0.9, 0.9 + 1e-13], tolerance=1e-12) == 1
        assert tuning.find_best_index([None, None]) == 0
        trials_df = create_small_dataframe(
            spark, enumerate([None, 0.7, 0.9, 0.9]), "trial int, auc double"
        )
        assert collect_sorted_tuples(tuning.select_best_trial(trials_df, "auc")) == [
            (2, 0.9)
        ]
