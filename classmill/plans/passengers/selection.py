"""Survival models as ``pyspark.ml`` pipelines with preprocessing fitted on the train split only.

The other passenger jobs standardize over all labeled rows before splitting. These pipelines avoid
data leakage from held-out rows, and the saved ``PipelineModel`` loads into any Spark application.
"""

from time import perf_counter

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from classmill.models.stages import NetworkClassifier, SvmClassifier, TreeClassifier
from classmill.operators.metrics import Confusion, binary_metrics
from classmill.operators.splits import THREE_WAY_WEIGHTS, in_split, split_by_key
from classmill.operators.tuning import select_best_trial
from classmill.plans.passengers.model import FEATURES, encode, read_labeled
from classmill.session import checkpoint
from classmill.sources.store import Store
from classmill.sources.tables import (
    LIGHT_TASK_BYTES,
    create_small_dataframe,
    repartition_if_needed,
)

_TRIAL_SCHEMA = "trial int, model string, validation_auc double, seconds double"


def passenger_svm_holdout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the imputer, scaler and default SVM on the train split and return metrics per split."""
    examples_df = _read_split_records(spark, data_dir)
    model = _build_feature_pipeline(SvmClassifier()).fit(
        examples_df.filter(in_split("train"))
    )
    _save_pipeline_model(model, Store(spark, output))
    return binary_metrics(model.transform(examples_df), ["split"])


def passenger_model_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an SVM, a tree and a network, save the best by validation AUC, and test it once."""
    examples_df = _read_split_records(spark, data_dir)
    preprocessor = _build_feature_pipeline().fit(examples_df.filter(in_split("train")))
    features_col = vector_to_array(col("features")).alias("features")
    features_df = checkpoint(
        preprocessor.transform(examples_df).select("split", "label", features_col)
    )
    train_df, validation_df, test_df = (
        features_df.filter(in_split(split)) for split in THREE_WAY_WEIGHTS
    )
    candidates = {
        "svm": SvmClassifier(),
        "tree": TreeClassifier(),
        "network": NetworkClassifier(epochs=5, batch_size=256, rate=0.01),
    }
    models, rows = {}, []
    for trial, (name, classifier) in enumerate(candidates.items(), start=1):
        start_time = perf_counter()
        models[name] = classifier.fit(train_df)
        auc = Confusion.count(models[name].transform(validation_df)).auc
        rows.append((trial, name, auc, perf_counter() - start_time))

    trials_df = create_small_dataframe(spark, rows, _TRIAL_SCHEMA)
    best_model_name = select_best_trial(trials_df, "validation_auc").first().model
    _save_pipeline_model(
        PipelineModel([*preprocessor.stages, models[best_model_name]]),
        Store(spark, output),
    )
    test_auc = lit(
        Confusion.count(models[best_model_name].transform(test_df)).auc
    ).cast("double")
    is_best = col("model") == best_model_name
    return trials_df.withColumns(
        {"is_best": is_best, "test_auc": when(is_best, test_auc)}
    )


def _read_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = split_by_key(encode(read_labeled(spark, data_dir)), "passenger_id")
    return repartition_if_needed(
        examples_df.select("split", "label", *FEATURES), LIGHT_TASK_BYTES
    )


def _build_feature_pipeline(*extra_stages: Estimator) -> Pipeline:
    """Build a pipeline that converts ``encode`` output into a standardized ``features`` vector."""
    input_cols = ["filled_age" if name == "age" else name for name in FEATURES]
    return Pipeline(
        stages=[
            Imputer(strategy="mean", inputCol="age", outputCol="filled_age"),
            VectorAssembler(inputCols=input_cols, outputCol="unscaled"),
            StandardScaler(
                withMean=True, withStd=True, inputCol="unscaled", outputCol="features"
            ),
            *extra_stages,
        ]
    )


def _save_pipeline_model(model: PipelineModel, store: Store) -> None:
    with store.publishing("pipeline_model") as version:
        model.save(version.path)
