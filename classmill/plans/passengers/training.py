"""Jobs for training, resuming and retraining the survival model."""

from dataclasses import asdict
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from classmill.functions.keys import digest
from classmill.models.svm import SvmSettings, SvmState
from classmill.models.svm_trainer import SvmRun, SvmTrainer, target
from classmill.operators.splits import in_split, split_by_key
from classmill.operators.statistics import compute_moments_by_key
from classmill.plans.passengers.model import (
    AUC_TOLERANCE,
    FEATURES,
    RAW_WIDTH,
    Examples,
    PassengerPreprocessor,
    SurvivalModel,
    encode,
    filter_labeled,
    raw_vector,
    read_labeled,
)
from classmill.plans.passengers.outcomes import to_labeled_records, read_outcomes
from classmill.sources.schemas import PASSENGERS_SCHEMA
from classmill.sources.store import Progress, Store
from classmill.sources.tables import read_table, create_small_dataframe

CONVERGENCE_SETTINGS = SvmSettings(iterations=100, step=1.0, regularization=0.01)

_ITERATION_SCHEMA = (
    "iteration int, weight_length double, change_length double, hinge_loss double, "
    "violations bigint, converged boolean"
)
_COMPARISON_SCHEMA = "model string, train_rows bigint, validation_auc double, test_auc double, is_chosen boolean"


def passenger_svm_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SvmSettings = SvmSettings(),
) -> DataFrame:
    """Train the survival SVM, save it with its preprocessor, and return its weights."""
    model = Examples.read(spark, data_dir).fit(settings)
    model.save(Store(spark, output))
    return model.weight_table(spark)


def passenger_svm_converge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: SvmSettings = CONVERGENCE_SETTINGS,
    stop_after: int | None = None,
) -> DataFrame:
    """Train until the weights converge, and return metrics for each iteration.

    The state is checkpointed after every iteration. A later call with the same output directory,
    records and settings resumes from the checkpoint. ``stop_after`` limits this call's iterations.
    """
    store = Store(spark, output)
    labeled_df = read_labeled(spark, data_dir)
    examples = Examples.of(labeled_df)
    (rows_digest,) = (
        encode(labeled_df).agg(digest(["passenger_id", "label", *FEATURES])).first()
    )
    checkpoint = Progress(store, settings, rows_digest)
    state = SvmState.initial(len(FEATURES))
    history = []
    if saved := checkpoint.load():
        state = SvmState(**saved["svm"])
        history = saved["history"]

    with examples.trainer({"train": target(in_split("train"))}) as trainer:
        iterations = islice(trainer.descend(settings, state), stop_after)
        for state, hinge_stats in iterations:
            norms = state.weight_length, state.change_length
            loss_metrics = hinge_stats.loss(state.weights), hinge_stats.violations
            history.append((state.iteration, *norms, *loss_metrics, state.converged))
            checkpoint.save({"svm": asdict(state), "history": history})
    SurvivalModel(examples.preparation, state.weights).save(store)
    return create_small_dataframe(spark, history, _ITERATION_SCHEMA)


def passenger_svm_retrain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with newly labeled arrivals and select the model with the higher validation AUC.

    Each run appends labeled arrivals not yet in ``training_table``, then trains on ``passengers``
    plus that whole table. Both models are saved under their names. The selected model is recorded
    in the ``model_in_use`` document and also saved as the output directory's ``model`` for scoring.
    """
    store = Store(spark, output)
    encoded_df = split_by_key(
        encode(filter_labeled(_accumulate_training_records(data_dir, store))),
        "passenger_id",
    )
    moments = compute_moments_by_key(encoded_df, "is_new", FEATURES)
    preprocessors = {
        "current": PassengerPreprocessor.from_parts(
            moments[is_new] for is_new in moments if not is_new
        ),
        "retrained": PassengerPreprocessor.from_parts(moments.values()),
    }
    targets = {
        "current": target(in_split("train") & ~col("is_new")),
        "retrained": target(in_split("train")),
        "validation": target(in_split("validation")),
        "test": target(in_split("test")),
    }
    runs = [
        SvmRun(target=name, view=preproc.view())
        for name, preproc in preprocessors.items()
    ]
    with SvmTrainer(encoded_df, raw_vector(), RAW_WIDTH, targets) as trainer:
        states = trainer.fit(runs)
        weights = [
            run.cached_weights(state) for run, state in zip(runs, states, strict=True)
        ]
        results = trainer.evaluate_each(weights, ["validation", "test"])

    old_auc, new_auc = (result["validation"].auc for result in results)
    chosen = (
        "retrained"
        if new_auc is not None and new_auc - old_auc > AUC_TOLERANCE
        else "current"
    )
    models, rows = {}, []
    for name, state, result in zip(preprocessors, states, results, strict=True):
        models[name] = SurvivalModel(preprocessors[name], state.weights)
        models[name].save(store, name)
        aucs = result["validation"].auc, result["test"].auc
        rows.append((name, state.rows, *aucs, name == chosen))
    models[chosen].save(store)
    store.save("model_in_use", {"model": chosen})
    return create_small_dataframe(spark, rows, _COMPARISON_SCHEMA)


def _accumulate_training_records(data_dir: str, store: Store) -> DataFrame:
    """Return the labeled passengers plus labeled arrivals from all runs, flagged ``is_new``.

    Arrivals are matched by content before being appended to ``training_table``, so duplicates
    within a batch are preserved but replays are idempotent. A currently reported outcome overrides
    the stored one.
    """
    spark = store.spark
    outcomes = read_outcomes(spark, data_dir)
    arrivals_df = read_table(spark, data_dir, "passenger_arrivals")
    if store.has("training_table"):
        arrivals_df = arrivals_df.exceptAll(
            store.read_all("training_table").select(*arrivals_df.columns)
        )
    store.write("training_table", to_labeled_records(outcomes.join(arrivals_df)))

    stored_df = store.read_all("training_table").withColumnRenamed(
        "survived", "first_outcome"
    )
    added_df = outcomes.join(stored_df).withColumn(
        "survived", coalesce("survived", "first_outcome")
    )
    base_df = read_labeled(spark, data_dir).select(
        *PASSENGERS_SCHEMA.names, lit(False).alias("is_new")
    )
    return base_df.union(added_df.select(*PASSENGERS_SCHEMA.names, lit(True)))
