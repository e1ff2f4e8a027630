"""Experiments that train multiple survival models, sharing data passes within each experiment."""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import batched, product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    get,
    transform,
    zeroifnull,
)

from classmill.functions.arrays import constant_array, l2_norm, weighted_sum
from classmill.functions.keys import uniform
from classmill.models.svm import predict_svm
from classmill.models.svm_groups import fit_svm_per_group, predict_per_group
from classmill.models.svm_trainer import SvmRun, SvmTrainer, target
from classmill.operators.metrics import confusion_counts, hard_auc
from classmill.operators.splits import THREE_WAY_WEIGHTS, in_split, assign_split
from classmill.operators.statistics import compute_moments_by_key
from classmill.operators.tuning import Trial, find_best_index
from classmill.plans.passengers.evaluation import with_segments
from classmill.plans.passengers.job import GRID
from classmill.plans.passengers.model import (
    AUC_TOLERANCE,
    FEATURES,
    RAW_WIDTH,
    Examples,
    PassengerPreprocessor,
    encode,
    raw_vector,
    read_labeled,
)
from classmill.sources.store import Store
from classmill.sources.tables import create_small_dataframe, repartition_if_needed

_CROSS_VALIDATION_SCHEMA = (
    "trial int, iterations int, step double, regularization double, folds int, "
    "mean_auc double, min_auc double, max_auc double, is_best boolean"
)
_SPLIT_STABILITY_SCHEMA = (
    "seed int, train_rows bigint, validation_rows bigint, test_rows bigint, "
    "validation_auc double, test_auc double"
)
_LEARNING_CURVE_SCHEMA = (
    "percent int, train_rows bigint, train_auc double, validation_auc double"
)
_ABLATION_SCHEMA = (
    "left_out string, weight_length double, validation_auc double, changed bigint"
)


def passenger_svm_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5, trials: Sequence[Trial] = GRID
) -> DataFrame:
    """Cross-validate SVM hyperparameters, fitting the preprocessor separately for each fold.

    Moments for all folds are computed in one pass, and each fold's preprocessor merges the moments
    of the other folds. All folds and trials then train together, with one pass per iteration of
    the longest trial. A fold that is missing a class has no AUC and is skipped.
    """
    fold_id = floor(uniform("passenger_id") * folds)
    encoded_df = encode(read_labeled(spark, data_dir)).withColumn("fold", fold_id)
    moments = compute_moments_by_key(encoded_df, "fold", FEATURES)
    views, targets = {}, {}
    for fold in range(folds):
        views[fold] = PassengerPreprocessor.from_parts(
            moments[key] for key in moments if key != fold
        ).view()
        targets["train", fold] = target(col("fold") != fold)
        targets["held out", fold] = target(col("fold") == fold)
    trial_folds = list(product(trials, range(folds)))
    runs = [
        SvmRun(trial.settings, ("train", fold), views[fold])
        for trial, fold in trial_folds
    ]

    with SvmTrainer(
        repartition_if_needed(encoded_df), raw_vector(), RAW_WIDTH, targets
    ) as trainer:
        weights = map(SvmRun.cached_weights, runs, trainer.fit(runs))
        holdout_keys = (("held out", fold) for _, fold in trial_folds)
        results = trainer.evaluate(list(zip(weights, holdout_keys, strict=True)))

    rows = []
    for trial, fold_results in zip(trials, batched(results, folds), strict=True):
        aucs = [result.auc for result in fold_results if result.auc is not None]
        row = {"trial": len(rows) + 1, **asdict(trial.settings), "folds": len(aucs)}
        if aucs:
            row.update(mean_auc=fmean(aucs), min_auc=min(aucs), max_auc=max(aucs))
        rows.append({**row, "is_best": False})
    rows[find_best_index([row.get("mean_auc") for row in rows], AUC_TOLERANCE)][
        "is_best"
    ] = True
    return create_small_dataframe(spark, rows, _CROSS_VALIDATION_SCHEMA)


def passenger_svm_split_stability(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = range(1, 11)
) -> DataFrame:
    """Split, train and evaluate once per seed to measure sensitivity to the random split."""
    draws = transform(
        constant_array(seeds, "bigint"), lambda seed: uniform("passenger_id", seed)
    )
    splits = transform(draws, lambda u: assign_split(u, THREE_WAY_WEIGHTS))
    examples_df = repartition_if_needed(Examples.read(spark, data_dir).rows).withColumn(
        "splits", splits
    )
    targets = {
        (seed, split): target(get("splits", seed_index) == split)
        for seed_index, seed in enumerate(seeds)
        for split in THREE_WAY_WEIGHTS
    }
    with SvmTrainer(examples_df, array(*FEATURES), len(FEATURES), targets) as trainer:
        states = trainer.fit([SvmRun(target=(seed, "train")) for seed in seeds])
        weights = {
            seed: state.weights for seed, state in zip(seeds, states, strict=True)
        }
        results = trainer.evaluate(
            [(weights[seed], (seed, split)) for seed, split in targets]
        )
    rows = (
        (seed, train.rows, validation.rows, test.rows, validation.auc, test.auc)
        for seed, (train, validation, test) in zip(
            weights, batched(results, 3), strict=True
        )
    )
    return create_small_dataframe(spark, rows, _SPLIT_STABILITY_SCHEMA)


def passenger_svm_learning_curve(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 5, 10, 20, 40, 80)
) -> DataFrame:
    """Train on growing, nested subsets of the labeled rows to check whether more data helps."""
    targets = {"validation": target(in_split("validation"))}
    for percent in percents:
        targets[percent] = target(in_split("train") & (col("u") < percent / 100))
    with Examples.read(spark, data_dir).trainer(targets) as trainer:
        states = trainer.fit([SvmRun(target=percent) for percent in percents])
        results = trainer.evaluate_each(
            [state.weights for state in states], list(targets)
        )
    rows = (
        (percent, result[percent].rows, result[percent].auc, result["validation"].auc)
        for percent, result in zip(percents, results, strict=True)
    )
    return create_small_dataframe(spark, rows, _LEARNING_CURVE_SCHEMA)


def passenger_svm_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without each feature in turn, and count the validation predictions that change."""
    examples = Examples.read(spark, data_dir)
    ablations = ["none", *FEATURES]
    basis_vectors = {
        name: tuple(float(other == name) for other in FEATURES) for name in FEATURES
    }
    runs = [
        SvmRun(
            view=tuple(
                basis_vectors[name] for name in FEATURES if name != omitted_feature
            )
        )
        for omitted_feature in ablations
    ]
    targets = {split: target(in_split(split)) for split in ("train", "validation")}
    with examples.trainer(targets) as trainer:
        states = trainer.fit(runs)
        weights = [
            run.cached_weights(state) for run, state in zip(runs, states, strict=True)
        ]
        results = trainer.evaluate(
            [(run_weights, "validation") for run_weights in weights]
        )

    preds = [weighted_sum(FEATURES, run_weights) > 0 for run_weights in weights]
    validation_df = examples.rows.filter(in_split("validation"))
    changes = validation_df.agg(*(count_if(pred != preds[0]) for pred in preds)).first()
    rows = (
        (name, state.weight_length, result.auc, n_changed)
        for name, state, result, n_changed in zip(
            ablations, states, results, changes, strict=True
        )
    )
    return create_small_dataframe(spark, rows, _ABLATION_SCHEMA)


def passenger_svm_per_segment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save one SVM per travel class and port, and compare each with the overall model."""
    segment_keys = ["class_group", "port"]
    examples = Examples.of(with_segments(read_labeled(spark, data_dir)))
    fitted_df = fit_svm_per_group(
        examples.rows.filter(in_split("train")), segment_keys, FEATURES
    )
    models_df = Store(spark, output).write("segment_weights", fitted_df)

    holdout_df = examples.rows.filter(~in_split("train"))
    scored_df = predict_svm(holdout_df, FEATURES, examples.fit().weights)
    overall_df = scored_df.withColumnRenamed("prediction", "overall")
    metrics_df = (
        predict_per_group(overall_df, models_df, segment_keys, FEATURES)
        .groupBy(*segment_keys)
        .agg(
            count("*").alias("held_out_rows"),
            hard_auc(*confusion_counts()).alias("segment_auc"),
            hard_auc(*confusion_counts("overall")).alias("overall_auc"),
        )
    )
    return models_df.join(metrics_df, segment_keys, "left").select(
        col("class_group").alias("pclass"),
        "port",
        "train_rows",
        zeroifnull("held_out_rows").alias("held_out_rows"),
        l2_norm("weights").alias("weight_length"),
        "segment_auc",
        "overall_auc",
    )
