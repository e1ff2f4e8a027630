"""Tests for classifier integration with Spark ML pipelines, tuners and evaluators."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import array

from classmill.models.stages import NetworkClassifier, SvmClassifier, TreeClassifier
from classmill.sources.tables import create_small_dataframe
from tests.brute_force import fit_svm_weights
from tests.support import collect_sorted_tuples

X = np.random.default_rng(8).normal(size=(400, 2))
LABELS = (X[:, 0] > X[:, 1]).astype(int)


@pytest.fixture(scope="module")
def examples(spark):
    rows = zip(LABELS.astype(float).tolist(), *X.T.tolist(), strict=True)
    return create_small_dataframe(spark, rows, "y double, a double, b double")


@pytest.mark.parametrize(
    ("kind", "params"),
    [
        (SvmClassifier, {}),
        (TreeClassifier, {"max_depth": 3, "max_bins": 16}),
        (NetworkClassifier, {"hidden": [8], "epochs": 2, "rate": 0.05}),
    ],
)
def test_pipeline_predictions_match_after_save_and_load(
    examples, tmp_path, kind, params
):
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="x")
    classifier = kind(featuresCol="x", labelCol="y", **params)
    model = Pipeline(stages=[assembler, classifier]).fit(examples)
    model.save(f"{tmp_path}/model")
    scored_df = model.transform(examples).drop("x")
    rescored_df = PipelineModel.load(f"{tmp_path}/model").transform(examples).drop("x")
    assert collect_sorted_tuples(rescored_df) == collect_sorted_tuples(scored_df)
    assert scored_df.filter("prediction = y").count() > 0.85 * len(X)


def test_fit_multiple_trains_one_model_per_param_map(examples):
    svm = SvmClassifier(labelCol="y", regularization=0.1)
    grid = (
        ParamGridBuilder()
        .addGrid(svm.iterations, [1, 3])
        .addGrid(svm.step, [1.0, 9.0])
        .build()
    )
    for index, model in svm.fitMultiple(
        examples.withColumn("features", array("a", "b")), grid
    ):
        expected = fit_svm_weights(
            X, LABELS, grid[index][svm.iterations], grid[index][svm.step], 0.1
        )
        assert model.getOrDefault("weights") == pytest.approx(expected)


def test_train_validation_split_selects_deeper_tree(examples):
    tree = TreeClassifier(labelCol="y", max_bins=16)
    tuner = TrainValidationSplit(
        estimator=tree,
        estimatorParamMaps=ParamGridBuilder().addGrid(tree.max_depth, [0, 3]).build(),
        evaluator=MulticlassClassificationEvaluator(
            labelCol="y", metricName="accuracy"
        ),
        seed=1,
    )
    best_model = tuner.fit(examples.withColumn("features", array("a", "b"))).bestModel
    assert best_model.tree.depth == 3


def test_fit_raises_on_empty_input(examples):
    with pytest.raises(ValueError, match="without rows"):
        SvmClassifier(labelCol="y").fit(
            examples.limit(0).withColumn("features", array("a"))
        )


def test_network_weights_are_independent_of_partitioning(examples):
    network = NetworkClassifier(labelCol="y", hidden=[4], epochs=1, shard_rows=200)
    train_df = examples.union(examples.filter("a > 1")).withColumn(
        "features", array("a", "b")
    )
    coalesced_model, repartitioned_model = (
        network.fit(df) for df in (train_df.coalesce(1), train_df.repartition(4, "b"))
    )
    assert coalesced_model.getOrDefault("weights") == repartitioned_model.getOrDefault(
        "weights"
    )
